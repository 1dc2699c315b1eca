"""Text quality classifier: a byte-level convolutional network implemented in NumPy.

A text's bytes are split into overlapping chunks, so the filters cover every position in the text. Each filter is
max-pooled within each chunk. The maximum across chunks indicates whether a pattern occurs at all, and the mean
indicates how widespread it is and how varied the chunks are. One hidden layer combines both into a probability.

The network is trained on a bounded sample. Scoring is a row-wise map.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName
from spark_explain.llm.labelled import sample_labelled_docs, prior_log_odds, probability
from spark_explain.llm.texts import apply_arrow_udf, to_utf8_bytes
from spark_explain.plans.bounded import create_local_df

CHUNK_POSITIONS = 64
CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Network architecture and training hyperparameters.

    Training uses untruncated texts, limited to ``rows_per_class`` and ``bytes_per_class`` for each class. Adam runs
    for ``steps`` steps, each on ``batch_per_class`` texts from each class.
    """

    rows_per_class: int = 3000
    bytes_per_class: int = 16 << 20
    n_filters: int = 32
    filter_bytes: int = 4
    n_hidden: int = 16
    steps: int = 500
    batch_per_class: int = 8
    learning_rate: float = 0.01
    seed: int = 0


class QualityModel(NamedTuple):
    """Network weights. ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that a text is high quality, assuming balanced classes."""
        chunks = split_into_chunks(text, len(self.filters))
        maxima = np.concatenate(
            [
                activations.max(axis=0)
                for activations in _convolve_chunks(self.filters, chunks)
            ]
        )
        pooled = np.concatenate([maxima.mean(axis=0, dtype=float), maxima.max(axis=0)])
        return probability(
            np.tanh(pooled @ self.hidden + self.hidden_bias) @ self.output
            + self.output_bias
        ).item()

    def score(self, text: ColumnOrName) -> Column:
        """Apply :meth:`probability` to a text column. A null or empty text is scored as one chunk of padding.

        Texts are never truncated. The score depends on no other column, so duplicate texts get the same score.
        """
        return apply_arrow_udf(self.probability, pa.float64(), to_utf8_bytes(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the texts whose ``key`` has a ``label`` of 0 or 1; see :func:`sample_labelled_docs` for edge cases.

    If either class has no examples, as with empty input, the model predicts the smoothed positive rate for every text.
    """
    sample = sample_labelled_docs(
        docs, labels, key, text, label, training.rows_per_class, training.seed
    )
    class_texts = _texts_by_class(sample, training.bytes_per_class)
    rng = np.random.default_rng(training.seed)
    model = _init_model(training, rng)
    if not all(class_texts):
        return model._replace(
            output=0 * model.output,
            output_bias=np.array([prior_log_odds(*map(len, class_texts))]),
        )
    return _train(model, class_texts, training, rng)


def split_into_chunks(text: bytes, filter_bytes: int) -> np.ndarray:
    """Split a text into chunks that overlap by ``filter_bytes - 1`` bytes.

    The last chunk is aligned to the end of the text, and a text shorter than one chunk is zero-padded.
    """
    length = CHUNK_POSITIONS + filter_bytes - 1
    data = np.frombuffer(text.ljust(length, b"\0"), np.uint8)
    starts = np.arange(0, len(data) - filter_bytes + 1, CHUNK_POSITIONS)
    return sliding_window_view(data, length)[np.minimum(starts, len(data) - length)]


def _convolve_chunks(filters: np.ndarray, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield activations indexed by position, chunk and filter, in batches small enough to fit in the CPU cache."""
    for start in range(0, len(chunks), CHUNKS_PER_BATCH):
        batch = chunks[start : start + CHUNKS_PER_BATCH].T.astype(np.intp, order="C")
        activations = filters[0].take(batch[:CHUNK_POSITIONS], axis=0)
        for offset in range(1, len(filters)):
            activations += filters[offset].take(
                batch[offset : offset + CHUNK_POSITIONS], axis=0
            )
        yield activations


def _texts_by_class(sample: DataFrame, max_bytes: int) -> list[list[bytes]]:
    """Collect each class's texts in sampling order, skipping any that would exceed its ``max_bytes`` budget."""
    df = sample.select(
        "draw",
        F.xxhash64("text").alias("digest"),
        "label",
        to_utf8_bytes("text").alias("text"),
    )
    remaining_bytes = [max_bytes, max_bytes]
    selected_keys = []
    for sort_key, digest, label, size in sorted(
        df.withColumn("text", F.length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append((sort_key, digest))
    keys_df = create_local_df(
        sample.sparkSession, selected_keys, "draw long, digest long"
    )
    rows = sorted(df.join(F.broadcast(keys_df), ["draw", "digest"]).collect())
    return [[bytes(row.text) for row in rows if row.label == label] for label in (0, 1)]


def _init_model(
    training: QualityTrainingConfig, rng: np.random.Generator
) -> QualityModel:
    n_filters = training.n_filters
    n_hidden = training.n_hidden
    filters = rng.normal(0, 0.3, (training.filter_bytes, 256, n_filters)).astype(
        np.float32
    )
    hidden = rng.normal(0, 0.2 / np.sqrt(2 * n_filters), (2 * n_filters, n_hidden))
    # Repetitive chunks have low max activations for any filters. Initializing the hidden units to sum those
    # activations lets them learn this from few examples.
    hidden[:n_filters] += 8 / n_filters
    return QualityModel(
        filters, hidden, np.zeros(n_hidden), rng.normal(0, 0.1, n_hidden), np.zeros(1)
    )


class Pooling:
    """Computes the ``pooled`` features for a batch of texts and backpropagates their gradient to the filters."""

    def __init__(self, filters: np.ndarray, texts: Sequence[bytes]):
        chunks_by_text = [split_into_chunks(text, len(filters)) for text in texts]
        self._shape = filters.shape
        self._chunks = np.concatenate(chunks_by_text)
        self._counts = np.array([len(chunks) for chunks in chunks_by_text])
        self._starts = self._counts.cumsum() - self._counts
        maxima, positions = [], []
        for activations in _convolve_chunks(filters, self._chunks):
            maxima.append(activations.max(axis=0))
            positions.append(
                (activations == maxima[-1]).argmax(axis=0).astype(np.uint8)
            )
        maxima = np.concatenate(maxima)
        self._places = np.concatenate(positions)
        text_maxima = np.maximum.reduceat(maxima, self._starts)
        self._is_greatest = maxima == text_maxima.repeat(self._counts, axis=0)
        self.pooled = np.hstack(
            [np.add.reduceat(maxima, self._starts) / self._counts[:, None], text_maxima]
        )

    def filter_gradient(self, pooled_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the pooled gradient to the filter weights that produced each chunk's max activation."""
        (width, n_values, n_filters), (grad_mean, grad_max) = self._shape, np.hsplit(
            pooled_gradient, 2
        )
        grad_max = grad_max / np.add.reduceat(self._is_greatest, self._starts)
        grad_chunks = (grad_mean / self._counts[:, None]).repeat(self._counts, axis=0)
        grad_chunks += self._is_greatest * grad_max.repeat(self._counts, axis=0)
        gradient = []
        for offset in range(width):
            byte_values = np.take_along_axis(
                self._chunks[:, offset:], self._places, axis=1
            ).astype(np.intp)
            flat_indices = byte_values * n_filters + np.arange(n_filters)
            gradient.append(
                np.bincount(
                    flat_indices.ravel(), grad_chunks.ravel(), n_values * n_filters
                )
            )
        return np.reshape(gradient, self._shape)


def loss_gradient(
    model: QualityModel, pooling: Pooling, feature_mean: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute the gradient of a batch's mean log loss, with the pooled features centred on ``feature_mean``."""
    features = pooling.pooled - feature_mean
    hidden = np.tanh(features @ model.hidden + model.hidden_bias)
    errors = (probability(hidden @ model.output + model.output_bias) - labels) / len(
        labels
    )
    grad_hidden = np.outer(errors, model.output) * (1 - hidden**2)
    grad_filters = pooling.filter_gradient(grad_hidden @ model.hidden.T)
    return QualityModel(
        grad_filters,
        features.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        errors @ hidden,
        errors.sum(),
    )


def _train(
    model: QualityModel,
    class_texts: list[list[bytes]],
    training: QualityTrainingConfig,
    rng: np.random.Generator,
) -> QualityModel:
    """Train with Adam on features centred on their running mean.

    The learning rate decays linearly to 0 over the second half of training.
    """
    labels = np.repeat([0, 1], training.batch_per_class)
    feature_mean = None
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in model] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch = [
            texts[i]
            for texts in class_texts
            for i in rng.integers(len(texts), size=training.batch_per_class)
        ]
        pooling = Pooling(model.filters, batch)
        batch_mean = pooling.pooled.mean(axis=0)
        feature_mean = (
            batch_mean
            if feature_mean is None
            else 0.9 * feature_mean + 0.1 * batch_mean
        )
        learning_rate = training.learning_rate * min(1.0, 2 - 2 * step / training.steps)
        gradients = loss_gradient(model, pooling, feature_mean, labels)
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model._replace(hidden_bias=model.hidden_bias - feature_mean @ model.hidden)
