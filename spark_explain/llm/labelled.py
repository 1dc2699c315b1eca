"""Build a bounded sample of labelled texts for training a classifier."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.functions.keyed import hash64
from spark_explain.llm.texts import text_or_empty
from spark_explain.plans.layout import cut_lineage

MAX_ROWS_PER_CLASS = 500_000


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    rows_per_class: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents for each of the labels 0 and 1.

    Returns ``text``, ``label`` and ``draw``, the seeded hash used for sampling. Other labels, null ids and labels
    with no matching document are ignored. If an id has conflicting labels, 1 takes precedence. Texts are
    deduplicated within each class. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    if not 0 < rows_per_class <= MAX_ROWS_PER_CLASS:
        raise ValueError(f"rows_per_class must be from 1 to {MAX_ROWS_PER_CLASS:,}.")
    texts = docs.select(col(key).alias("doc_id"), text_or_empty(text).alias("text"))
    numeric_labels = labels.select(
        col(key).alias("doc_id"), col(label).try_cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    valid_labels = cut_lineage(
        valid_labels.withColumn("draw", hash64("doc_id", f"labelled/{seed}"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        _take_lowest_draws(
            valid_labels.filter(col("label") == value),
            class_counts.get(value, 0),
            rows_per_class,
        )
        for value in (0, 1)
    )
    sampled_docs = texts.join(F.broadcast(negatives.union(positives)), "doc_id")
    return cut_lineage(
        sampled_docs.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    )


def _take_lowest_draws(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest ``draw``.

    Draws are uniform, so a prefilter reduces the input to a small multiple of ``sample_size`` before the sort,
    regardless of the partition count.
    """
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    candidates = (
        df.filter(col("draw") < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates.orderBy("draw").limit(sample_size)


def prior_log_odds(n_negative: int, n_positive: int) -> float:
    """Return the smoothed prior log-odds, the fallback prediction when a class is empty (0 if both are empty)."""
    return math.log((n_positive + 1) / (n_negative + 1))


def probability(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe logistic function."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
