"""Permutation importance: the drop in score when one raw column is permuted, without refitting.

Rows are hashed into small random buckets once. Within a bucket, each feature and repeat uses a random
cyclic permutation in which every row takes the next row's value. This permutes the whole column with
each source row equally likely, and needs a single Spark shuffle for all features and repeats.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import keyed
from spark_explain.functions.columns import col, cols, finite_or_null, first_match
from spark_explain.functions.metrics import is_non_constant
from spark_explain.models.base import Model, class_index, require_inputs
from spark_explain.models.linear import LinearModel
from spark_explain.operators.decision_table import (
    DecisionTable,
    optimize_for_permutations,
)
from spark_explain.plans.batches import Columns, to_arrays
from spark_explain.plans.bounded import collect_bounded
from spark_explain.plans.layout import shuffle_partitions

BUCKET_ROWS = 2048
TARGET_BUCKETS = 8
MAX_BUCKET_CELLS = 1 << 22
# Minimum row count at which a decision table for a large forest is worth the two jobs needed to build it.
MIN_TABULATED_ROWS = 1 << 17

_BUCKET_SCHEMA = (
    "side string, feature string, repeat_no long, n long, loss double, rise double"
)


class Metric(StrEnum):
    """Metrics of the form ``1 - weighted loss``, so that losses can be summed across buckets."""

    ACCURACY = "accuracy"
    BALANCED_ACCURACY = "balanced_accuracy"
    R2 = "r2"


@dataclass(frozen=True)
class _SplitWeights:
    """A split's row count and per-row loss weights, keyed by class (or by None for a uniform weight)."""

    n_rows: int
    weights: dict[float | None, float]

    def row_weights(self, truth: np.ndarray) -> np.ndarray:
        if None in self.weights:
            return np.full(len(truth), self.weights[None])
        return sum(weight * (truth == label) for label, weight in self.weights.items())


def permutation_importance(
    model: Model,
    df: DataFrame,
    key: str,
    target: str,
    metric: Metric,
    repeats: int = 5,
    seed: int = 0,
    by: str | None = None,
    max_groups: int = 10_000,
) -> DataFrame:
    """Return one ``(feature, repeat_no, n_rows, baseline, importance)`` row per feature and repeat.

    If ``by`` is set (e.g. to a split column), up to ``max_groups`` groups are permuted and scored independently.
    Rows with a missing target are excluded, and labels outside the model's classes raise an error. R-squared is
    null if the target is constant.
    """
    require_inputs(df, model.inputs)
    labeled_df = df.select(
        (col(by) if by else F.lit(0)).cast("string").alias("side"),
        keyed.hash64(key, f"shuffle/{seed}").alias("draw"),
        (
            finite_or_null(target)
            if metric == Metric.R2
            else class_index(target, model.classes)
        ).alias("truth"),
        *(value.alias(f"input_{i}") for i, value in enumerate(model.input_columns())),
    ).filter("truth IS NOT NULL")
    splits = _compute_split_weights(
        labeled_df, metric, max_groups * max(len(model.classes), 1)
    )
    features = model.features
    if (
        metric != Metric.R2
        and sum(split.n_rows for split in splits.values()) >= MIN_TABULATED_ROWS
    ):
        scorer = optimize_for_permutations(
            model, labeled_df, labeled_df.columns[-len(features) :], repeats
        )
    else:
        scorer = model.for_tasks()

    def score_bucket(bucket: pa.Table) -> pa.Table:
        split_name = bucket["side"][0].as_py()
        size = len(features) * repeats
        hashes, truth, *columns = to_arrays(
            bucket.drop_columns(["side", "bucket"]).sort_by("draw").columns
        )
        rng = np.random.default_rng(int(hashes[0]) % 2**64)
        baseline_losses, permuted_losses = _shuffled_losses(
            scorer, metric, columns, truth, repeats, rng
        )
        weights = splits[split_name].row_weights(truth)
        return pa.table(
            {
                "side": pa.array([split_name] * size, pa.string()),
                "feature": np.repeat(features, repeats),
                "repeat_no": np.tile(np.arange(repeats), len(features)),
                "n": np.full(size, len(truth)),
                "loss": np.full(size, weights @ baseline_losses[:, 0]),
                "rise": np.concatenate(
                    [weights @ (losses - baseline_losses) for losses in permuted_losses]
                ),
            }
        )

    bucket_counts = {
        name: _bucket_count(split.n_rows, len(features) * repeats)
        for name, split in splits.items()
    }
    n_buckets = first_match(
        (
            (col("side").eqNullSafe(name), count)
            for name, count in bucket_counts.items()
        ),
        1,
    )
    n_tasks = min(max(bucket_counts.values(), default=1), shuffle_partitions(df))
    bucketed_df = labeled_df.withColumn(
        "bucket", F.pmod("draw", n_buckets).cast("int")
    ).repartitionById(n_tasks, "bucket")
    null_score = F.lit(None).cast("double")
    importances_df = (
        bucketed_df.groupBy("side", "bucket")
        .applyInArrow(score_bucket, _BUCKET_SCHEMA)
        .groupBy("side", "feature", "repeat_no")
        .agg(
            F.sum("n").alias("n_rows"),
            F.nanvl(1 - F.sum("loss"), null_score).alias("baseline"),
            F.nanvl(F.sum("rise"), null_score).alias("importance"),
        )
    )
    return (
        importances_df.withColumnRenamed("side", by)
        if by
        else importances_df.drop("side")
    )


def _bucket_count(n_rows: int, n_permutations: int) -> int:
    """Return the number of hash buckets to use for a split.

    Buckets are as large as task memory allows, since duplicate rows within a bucket share predictions.
    The count depends only on the data, not the cluster, so the permutations are reproducible.
    """
    max_rows = max(BUCKET_ROWS, MAX_BUCKET_CELLS // n_permutations)
    return min(
        1 + n_rows // BUCKET_ROWS,
        TARGET_BUCKETS * math.ceil(n_rows / (TARGET_BUCKETS * max_rows)),
    )


def _compute_split_weights(
    df: DataFrame, metric: Metric, max_strata: int
) -> dict[str, _SplitWeights]:
    """Compute each split's per-row loss weights for ``metric`` in a single aggregation."""
    stratum = (
        col("truth")
        if metric == Metric.BALANCED_ACCURACY
        else F.lit(None).cast("double")
    )
    scale = (
        F.when(is_non_constant("truth"), F.var_pop("truth")).otherwise(np.nan)
        if metric == Metric.R2
        else F.lit(1.0)
    )
    summary_df = df.groupBy("side", stratum.alias("stratum")).agg(
        F.count("*").alias("n"), scale.alias("scale"), F.min("truth").alias("least")
    )
    strata = defaultdict(list)
    for row in collect_bounded(summary_df, max_strata, "groups and classes"):
        if metric != Metric.R2 and row.least < 0:
            raise ValueError(
                "Some labels are no class of the model; leave their rows out, or set them to null."
            )
        strata[row.side].append(row)
    return {
        split: _SplitWeights(
            sum(row.n for row in rows),
            {row.stratum: 1 / (row.n * row.scale * len(rows)) for row in rows},
        )
        for split, rows in strata.items()
    }


def _shuffled_losses(
    model: Model,
    metric: Metric,
    columns: Columns,
    truth: np.ndarray,
    repeats: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the baseline loss per row and, for each permuted feature, the loss per row and repeat."""

    def loss_fn(predictions: np.ndarray) -> np.ndarray:
        if metric == Metric.R2:
            return np.square(predictions[0] - truth[:, None])
        return (model.most_probable(predictions) != truth[:, None]).astype(float)

    replacements, value_indices = {}, {}
    for i, column in enumerate(columns):
        source_indices = _random_cycles(len(column), repeats, rng)
        if (
            not isinstance(model, DecisionTable)
            and len(distinct := np.unique(column)) < repeats
        ):
            # Scoring each distinct value once is cheaper than scoring every repeat, except with a
            # decision table, which may not cover rare values.
            replacements[i], value_indices[i] = (
                distinct[None],
                np.searchsorted(distinct, column)[source_indices],
            )
        else:
            replacements[i] = column[source_indices]
    permuted_losses = [
        (
            np.take_along_axis(loss_fn(preds), value_indices[i], axis=1)
            if i in value_indices
            else loss_fn(preds)
        )
        for i, preds in model.predict_varied(columns, replacements).items()
    ]
    return loss_fn(model.predict(columns)[..., None]), permuted_losses


def _random_cycles(size: int, repeats: int, rng: np.random.Generator) -> np.ndarray:
    """Return each row's successor index in a random cyclic permutation, with shape ``(size, repeats)``."""
    cycles = rng.permuted(np.tile(np.arange(size), (repeats, 1)), axis=1).T
    source_indices = np.empty_like(cycles)
    np.put_along_axis(source_indices, cycles, np.roll(cycles, -1, axis=0), axis=0)
    return source_indices


def linear_importances(model: LinearModel, df: DataFrame, target: str) -> DataFrame:
    """Return ``(method, feature, importance)`` rows measuring each raw feature's effect on a linear score.

    ``coefficient`` is the effect's sample standard deviation and ``shapley`` is its mean absolute deviation.
    ``permutation`` is the drop in the score's R-squared, averaged over all permutations in closed form.
    """
    require_inputs(df, model.inputs)
    effects = cols(model.features)
    effects_df = df.select(
        *(
            F.expr(model.effect_sql(model_input)).alias(model_input.feature)
            for model_input in model.inputs
        ),
        model.link.to_score(col(target)).alias("_truth"),
    ).withColumn("_residual", col("_truth") - sum(effects))
    means = effects_df.agg(*map(F.avg, effects)).first()
    centered = [
        (effect - mean).alias(name)
        for name, effect, mean in zip(model.features, effects, means)
    ]

    mse_increase = 2 * (F.var_pop("effect") + F.covar_pop("effect", "_residual"))
    methods = {
        "coefficient": F.stddev_samp("effect"),
        "shapley": F.when(is_non_constant("effect"), F.avg(F.abs("effect"))).otherwise(
            0.0
        ),
        "permutation": F.when(
            is_non_constant("_truth"), F.try_divide(mse_increase, F.var_pop("_truth"))
        ),
    }
    return (
        effects_df.unpivot(["_truth", "_residual"], centered, "feature", "effect")
        .groupBy("feature")
        .agg(*(importance.alias(method) for method, importance in methods.items()))
        .unpivot("feature", list(methods), "method", "importance")
        .select("method", "feature", "importance")
    )
