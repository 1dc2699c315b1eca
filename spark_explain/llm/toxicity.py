"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Spark counts the n-grams of the labelled sample by class
and selects the most discriminative ones. Each n-gram yields two features: presence, which detects a few words in a
long text, and density, which distinguishes repeated use from an incidental substring match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col
from spark_explain.llm.labelled import sample_labelled_docs, prior_log_odds, probability
from spark_explain.llm.texts import apply_arrow_udf, text_or_empty
from spark_explain.plans.batches import Batches

PRESENCE = 0.5
# Density is measured per DENSITY_CHARS characters. EXTRA_CHARS is added to the length to smooth short texts.
DENSITY_CHARS, EXTRA_CHARS = 2000, 500
CHARS_AT_ONCE = 1 << 17
HASHES_PER_BATCH = 1 << 21

_HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity classifier.

    Training uses up to ``rows_per_class`` untruncated texts per class. N-grams span ``shortest`` to ``longest``
    characters of one lower-cased, space-padded word. Feature selection keeps at least the top ``min_grams`` by
    chi-square, and up to ``max_grams`` that reach ``min_chi_square``. ``penalty`` is the L2 regularisation strength.
    """

    rows_per_class: int = 4000
    shortest: int = 3
    longest: int = 9
    min_grams: int = 128
    max_grams: int = 2048
    min_chi_square: float = 24.0
    penalty: float = 3.0
    seed: int = 0


class NgramFeatures:
    """Feature extractor for a vocabulary given as a sorted array of n-gram ``hashes``."""

    def __init__(self, hashes: np.ndarray, lengths: range):
        self.hashes, self.lengths = hashes, lengths
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices and densities of the n-grams found anywhere in ``text``."""
        counts = np.zeros(len(self.hashes), np.int64)
        for ngram_hashes in iter_ngram_hashes(text, self.lengths):
            candidates = ngram_hashes[self._sieve[ngram_hashes >> 64 - _PREFILTER_BITS]]
            indices = self.hashes.searchsorted(candidates)
            counts += np.bincount(
                indices[self.hashes.take(indices, mode="clip") == candidates],
                minlength=len(counts),
            )
        present = np.flatnonzero(counts)
        return present, np.log1p(
            counts[present] * DENSITY_CHARS / (len(text) + EXTRA_CHARS)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` has a row for presence and one for density, and applies to scaled features."""

    features: NgramFeatures
    log_count_ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        """Return the probability that the full text is toxic, assuming equal class priors."""
        present, density = self.features(text)
        presence_weights, density_weights = (
            self.weights[:, present] * self.log_count_ratios[present]
        )
        return float(
            probability(
                self.bias
                + PRESENCE * presence_weights.sum()
                + density @ density_weights
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return :meth:`probability` as a column. Null or empty text has no features, so only the bias applies.

        Text is never truncated. No other column is read, so duplicate texts get identical scores.
        """
        return apply_arrow_udf(self.probability, pa.float64(), text_or_empty(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the texts whose ``key`` has a ``label`` of 0 or 1; see :func:`sample_labelled_docs` for edge cases.

    If either class has no examples (e.g. empty inputs), every text scores the smoothed fraction of toxic examples.
    """
    sample = sample_labelled_docs(
        docs, labels, key, text, label, training.rows_per_class, training.seed
    )
    sizes = dict(sample.groupBy("label").count().collect())
    lengths = range(training.shortest, training.longest + 1)
    if len(sizes) < 2:
        bias = prior_log_odds(sizes.get(0, 0), sizes.get(1, 0))
        return ToxicityModel(
            NgramFeatures(np.zeros(0, np.int64), lengths),
            np.zeros(0),
            np.zeros((2, 0)),
            bias,
        )

    ngrams = _select_informative_ngrams(
        _count_document_frequencies(sample, lengths), sizes[0], sizes[1], training
    )
    features = NgramFeatures(ngrams["gram"].to_numpy(), lengths)
    ratios = ngrams["ratio"].to_numpy()
    sparse_row_type = pa.struct(
        {"present": pa.list_(pa.int32()), "density": pa.list_(pa.float64())}
    )
    features_df = sample.select(
        "draw",
        "label",
        apply_arrow_udf(features, sparse_row_type, col("text")).alias("row"),
    )
    design = features_df.select("draw", "label", "row.*").toArrow().sort_by("draw")
    return ToxicityModel(
        features, ratios, *_fit_logistic_regression(design, ratios, training.penalty)
    )


def iter_ngram_hashes(text: str, lengths: range) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of all n-grams in ``text``, including duplicates, in arrays of bounded size."""
    padded = f" {' '.join(text.lower().split())} "
    for start in range(0, len(padded), CHARS_AT_ONCE):
        chunk = padded[start : start + CHARS_AT_ONCE + lengths[-1] - 1]
        chars = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
        is_non_space = chars != ord(" ")
        in_word = np.ones(len(chars), bool)
        hashes = (chars + 1) * _HASH_MULTIPLIER
        chunk_hashes = []
        for length in range(1, lengths.stop):
            if length > 1:
                hashes = (hashes[:-1] + chars[length - 1 :]) * _HASH_MULTIPLIER
                in_word = (
                    in_word[:-1] & is_non_space[length - 2 : -1]
                    if length > 2
                    else in_word[:-1]
                )
            if length in lengths:
                chunk_hashes.append(hashes.compress(in_word[:CHARS_AT_ONCE]))
        yield np.concatenate(chunk_hashes)


def _count_document_frequencies(sample: DataFrame, lengths: range) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each n-gram."""

    def to_count_batch(label: int, ngrams: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        return pa.record_batch(
            {"gram": hashes, "clean": counts * (1 - label), "toxic": counts * label}
        )

    def count_partition(batches: Batches) -> Batches:
        pending, n_pending = ([], []), [0, 0]
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                chunks = [
                    np.unique_counts(chunk).values
                    for chunk in iter_ngram_hashes(text.as_py(), lengths)
                ]
                pending[label].append(
                    np.unique(np.concatenate(chunks)) if chunks[1:] else chunks[0]
                )
                n_pending[label] += len(pending[label][-1])
                if n_pending[label] > HASHES_PER_BATCH:
                    yield to_count_batch(label, pending[label])
                    pending[label].clear()
                    n_pending[label] = 0
        yield from (
            to_count_batch(label, ngrams)
            for label, ngrams in enumerate(pending)
            if ngrams
        )

    partial_counts = sample.mapInArrow(
        count_partition, "gram long, clean long, toxic long"
    )
    return partial_counts.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_informative_ngrams(
    counts: DataFrame, n_clean: int, n_toxic: int, training: ToxicityTrainingConfig
) -> pa.Table:
    """Return the top n-grams by chi-square, sorted by hash, with a log-count ``ratio`` smoothed by two pseudocounts."""
    clean = col("clean")
    toxic = col("toxic")
    n_texts = n_clean + n_toxic
    ratio = F.log(toxic / n_toxic + 2 / n_texts) - F.log(clean / n_clean + 2 / n_texts)
    pooled_rate = (clean + toxic) / n_texts
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_clean + 1 / n_toxic)
    chi_square = F.zeroifnull(
        F.try_divide((toxic / n_toxic - clean / n_clean) ** 2, variance)
    )
    scored = counts.select("gram", ratio.alias("ratio"), chi_square.alias("chi_square"))
    sort_order = F.desc("chi_square"), "gram"
    significant = scored.filter(col("chi_square") >= training.min_chi_square)
    selected = significant.orderBy(*sort_order).limit(training.max_grams).toArrow()
    if selected.num_rows < training.min_grams:
        selected = scored.orderBy(*sort_order).limit(training.min_grams).toArrow()
    return selected.sort_by("gram")


def _fit_logistic_regression(
    design: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression on a sparse design matrix, with balanced class weights."""
    labels = design["label"].to_numpy()
    present = design["present"].combine_chunks()
    rows = present.value_parent_indices().to_numpy()
    columns = present.flatten().to_numpy()
    density = design["density"].combine_chunks().flatten().to_numpy()
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        presence_weights, density_weights = coefs[:-1].reshape(2, -1) * ratios
        terms = (
            PRESENCE * presence_weights[columns] + density * density_weights[columns]
        )
        log_odds = np.bincount(rows, terms, len(labels)) + coefs[-1]
        errors = sample_weights * (probability(log_odds) - labels)
        gradients = [
            ratios * np.bincount(columns, errors[rows] * value, len(ratios))
            for value in (PRESENCE, density)
        ]
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty / 2 * coefs[:-1] @ coefs[:-1]
        )
        return loss, np.append(
            np.concatenate(gradients) + penalty * coefs[:-1], errors.sum()
        )

    solution = _minimise(loss_and_gradient, np.zeros(2 * len(ratios) + 1))
    return solution[:-1].reshape(2, -1), float(solution[-1])


def _minimise(
    objective: Callable, point: np.ndarray, max_iter: int = 200, history_size: int = 10
) -> np.ndarray:
    """Use L-BFGS to minimise a strictly convex ``objective`` that returns its value and gradient."""
    (value, gradient), history = objective(point), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = direction + step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 4
        if math.isclose(trial[0], value, rel_tol=1e-6):
            break
        history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        point, (value, gradient) = point + direction, trial
    return point
