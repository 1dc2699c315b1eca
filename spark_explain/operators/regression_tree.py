"""Regression tree with exact split finding: every midpoint between adjacent values is a candidate threshold.

Low-cardinality features are searched using histograms with one bin per value. Otherwise, each level
runs a distributed sort of the distinct values and computes running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols, finite_or_error
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.growth import (
    ROUNDING_TOLERANCE,
    TIE_TOLERANCE,
    Binning,
    TreeBuilder,
    Splits,
)
from spark_explain.plans.batches import Columns, to_arrays
from spark_explain.plans.blocks import Block, RowBlocks
from spark_explain.plans.bounded import collect_arrow_if_small, create_local_df
from spark_explain.plans.layout import cached, cut_lineage
from spark_explain.plans.ordering import running_totals, slice_by_range

MAX_HISTOGRAM_CELLS = 1 << 18

_SUMS = ("n", "total", "squares")


@dataclass(frozen=True)
class RegressionTree:
    """A fitted tree with the population variance of the target in each node."""

    model: TreeEnsemble
    impurity: np.ndarray

    @classmethod
    def of(
        cls, features: Sequence[str], builder: TreeBuilder, origin: float
    ) -> RegressionTree:
        """Create a tree from a builder holding sums of ``[1, y, y**2]``, where ``y`` is the target minus ``origin``."""
        variance = builder.sums[:, 2] / builder.sums[:, 0] - np.square(builder.means)
        model = TreeEnsemble(
            tuple(map(Input, features)), (builder.to_tree(offset=origin),)
        )
        return cls(model, np.where(variance < ZERO_TOLERANCE, 0, variance))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``path`` is ``T`` for the root, followed by ``L`` or ``R`` for each branch taken."""
        (tree,) = self.model.trees
        paths, rows = {0: "T"}, []
        for node, feature in enumerate(tree.feature):
            split_rule = (None, None)
            if feature >= 0:
                split_rule = (self.model.features[feature], tree.threshold[node])
                paths |= {
                    tree.left[node]: paths[node] + "L",
                    tree.right[node]: paths[node] + "R",
                }
            rows.append(
                (
                    paths[node],
                    *split_rule,
                    int(tree.cover[node]),
                    tree.value[node],
                    self.impurity[node],
                )
            )
        schema = "path string, feature string, threshold double, n_rows long, mean double, impurity double"
        return create_local_df(spark, rows, schema)


def fit_regression_tree(
    df: DataFrame, features: Sequence[str], target: str, max_depth: int
) -> RegressionTree:
    """Fit a tree that minimizes squared error at each split. Ties go to the first feature, then the lower threshold."""
    require_inputs(df, map(Input, [*features, target]))
    feature_cols = [f"x_{i}" for i in range(len(features))]
    train_df = df.select(*map(finite_or_error, [*features, target])).toDF(
        *feature_cols, "y"
    )
    first_row = train_df.first()
    if first_row is None:
        raise ValueError("There are no rows to fit.")
    # Shift the target by an arbitrary observed value to avoid catastrophic cancellation in the variance.
    y = col("y") - first_row.y
    stats_df = cut_lineage(
        train_df.groupBy(*feature_cols)
        .agg(F.sum(F.lit(1.0)), F.sum(y), F.sum(y * y))
        .toDF(*feature_cols, *_SUMS)
    )
    exploded_features = F.posexplode(F.array(*feature_cols)).alias("feature", "value")

    builder = TreeBuilder(len(features), len(_SUMS))
    distinct_values = collect_arrow_if_small(
        stats_df.select(exploded_features).distinct(),
        MAX_HISTOGRAM_CELLS >> max(max_depth - 1, 0),
    )
    if distinct_values is None:
        while builder.depth < max_depth and len(builder.open):
            routed_df = stats_df.select(
                _leaf_id_column(builder, feature_cols).alias("node"),
                exploded_features,
                *_SUMS,
            )
            builder.grow(
                _find_exact_splits(
                    routed_df.filter(col("node") >= int(builder.open[0]))
                )
            )
    else:
        feature_ids, values = to_arrays(distinct_values.columns)
        sorted_values = [
            np.sort(values[feature_ids == i]) for i in range(len(features))
        ]
        _grow_from_histograms(
            stats_df,
            builder,
            Binning([v[:-1] for v in sorted_values], sorted_values),
            max_depth,
        )
    return RegressionTree.of(features, builder, first_row.y)


def _grow_from_histograms(
    stats_df: DataFrame, builder: TreeBuilder, binning: Binning, max_depth: int
) -> None:
    def prepare_block(columns: Columns) -> Block:
        return binning.apply(columns[: -len(_SUMS)]), np.array(columns[-len(_SUMS) :])

    def build_histogram(block: Block) -> Block:
        bins, sums = block
        return [builder.histogram(bins, builder.route(bins), sums, binning.sizes)]

    with RowBlocks(stats_df, stats_df.columns, prepare_block) as blocks:
        while builder.depth < max_depth and len(builder.open):
            builder.grow(
                builder.best_splits(
                    blocks.total(build_histogram)[0], binning, min_leaf=1
                )
            )


def _leaf_id_column(
    builder: TreeBuilder, names: Sequence[str], node: int = 0
) -> Column:
    if builder.feature[node] < 0:
        return F.lit(int(node))
    left, right = (
        _leaf_id_column(builder, names, builder.left[node] + side) for side in (0, 1)
    )
    return F.when(
        col(names[builder.feature[node]]) <= float(builder.threshold[node]), left
    ).otherwise(right)


def _find_exact_splits(stats_df: DataFrame) -> Splits:
    """Find each open node's best split by scoring a candidate just below every distinct value of every feature."""
    group_keys = ["node", "feature", "value"]
    sums_df = stats_df.groupBy(*group_keys).sum(*_SUMS).toDF(*group_keys, *_SUMS)
    totals_df = running_totals(
        slice_by_range(sums_df, group_keys), ["node", "feature"], ["value"], _SUMS
    )
    left, parent = (
        cols(f"{name}_{suffix}" for name in _SUMS) for suffix in ("before", "total")
    )
    left_mean = F.try_divide(left[1], left[0])
    mean_diff = left_mean - (parent[1] - left[1]) / (parent[0] - left[0])
    gain = F.when(
        F.abs(mean_diff) > ROUNDING_TOLERANCE * F.abs(left_mean),
        mean_diff * mean_diff * left[0] * (1 - left[0] / parent[0]),
    )
    split = F.struct(
        "feature",
        "value",
        "gain",
        F.array(*left).alias("left"),
        F.array(*parent).alias("whole"),
    )

    with cached(totals_df.withColumn("gain", F.zeroifnull(gain))) as scored_df:
        # The broadcast tables have one row per open node, so they are bounded by the size of the tree.
        max_gain_df = scored_df.groupBy("node").agg(F.max("gain").alias("top"))
        tied_df = scored_df.join(F.broadcast(max_gain_df), "node").filter(
            col("gain") >= col("top") * (1 - TIE_TOLERANCE)
        )
        best_df = tied_df.groupBy("node").agg(F.min(split).alias("best"))
        is_below_split = (col("feature") == col("best")["feature"]) & (
            col("value") < col("best")["value"]
        )
        max_left_value = F.max(F.when(is_below_split, col("value"))).alias("below")
        split_rows = (
            scored_df.join(F.broadcast(best_df), "node")
            .groupBy("node", "best")
            .agg(max_left_value)
            .collect()
        )
    split_rows.sort(key=lambda row: row.node)
    return Splits(
        feature=np.array(
            [row.best.feature if row.best.gain > 0 else -1 for row in split_rows]
        ),
        cut=np.zeros(len(split_rows), dtype=int),
        threshold=np.array(
            [
                (row.below + row.best.value) / 2 if row.best.gain > 0 else 0
                for row in split_rows
            ]
        ),
        gain=np.array([row.best.gain for row in split_rows]),
        left_sums=np.array([row.best.left for row in split_rows]),
        sums=np.array([row.best.whole for row in split_rows]),
    )
