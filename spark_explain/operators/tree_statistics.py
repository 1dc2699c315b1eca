"""Per-node statistics of fitted trees over a DataFrame, and impurity-based feature importance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spark_explain.functions.columns import all_finite
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.models.base import require_inputs
from spark_explain.models.trees import TreeEnsemble
from spark_explain.plans.batches import Columns, sum_batches
from spark_explain.plans.bounded import create_local_df

# Maximum number of leaves that a task aggregates in one pass.
MAX_PASS_LEAVES = 1 << 19


def compute_node_sums(
    model: TreeEnsemble, df: DataFrame, target: str, origin: float = 0.0
) -> list[np.ndarray]:
    """Sum ``[1, y, y**2]`` over the rows that reach each node of each tree, where ``y`` is ``target - origin``.

    Rows are aggregated by leaf on the map side, so only a few values per leaf and task are shuffled.
    A large forest needs one pass over the data for every ``MAX_PASS_LEAVES`` leaves.
    """
    require_inputs(df, model.inputs)
    valid_df = df.filter(all_finite([target]))
    return [
        sums
        for chunk in _chunk_trees_by_leaves(model)
        for sums in _compute_chunk_node_sums(chunk, valid_df, target, origin)
    ]


def _chunk_trees_by_leaves(model: TreeEnsemble) -> Iterator[TreeEnsemble]:
    """Group consecutive trees into chunks of at most ``MAX_PASS_LEAVES`` leaves. A larger tree gets its own chunk."""
    chunks, remaining_capacity = [], 0
    for tree in model.trees:
        n_leaves = np.count_nonzero(tree.feature < 0)
        if n_leaves > remaining_capacity:
            chunks.append([])
            remaining_capacity = MAX_PASS_LEAVES
        chunks[-1].append(tree)
        remaining_capacity -= n_leaves
    return (replace(model, trees=tuple(trees)) for trees in chunks)


def _compute_chunk_node_sums(
    model: TreeEnsemble, df: DataFrame, target: str, origin: float
) -> Iterator[np.ndarray]:
    """Compute node sums in one pass, using packed trees whose leaf values are indices into the sums array."""
    indexed_trees, n_leaves = [], 0
    for tree in model.trees:
        indexed_trees.append(
            replace(tree, value=n_leaves + np.cumsum(tree.feature < 0) - 1, weight=1)
        )
        n_leaves += np.count_nonzero(tree.feature < 0)
    packed = replace(model, trees=tuple(indexed_trees)).packed()

    def compute_leaf_sums(columns: Columns) -> np.ndarray:
        y = columns[-1] - origin
        sums = np.zeros((3, n_leaves))
        for rows, leaves in packed.walk.leaves(packed.bins(columns[:-1])):
            leaf_indices = packed.walk.values.take(leaves.ravel())
            tiled_y = np.tile(y[rows], len(leaves))
            for power, power_sums in enumerate(sums):
                np.add.at(power_sums, leaf_indices, tiled_y**power)
        return sums

    sums = sum_batches(
        df, [*model.input_columns(), target], compute_leaf_sums, (3, n_leaves)
    )
    return (tree.roll_up(sums.T[tree.value]) for tree in indexed_trees)


def node_statistics(model: TreeEnsemble, df: DataFrame, target: str) -> DataFrame:
    """Return each node's depth, split rule, row count, and target ``mean`` and variance (``impurity``)."""
    origin, rows = model.expected_value(), []
    for tree, sums in zip(model.trees, compute_node_sums(model, df, target, origin)):
        node_ids = range(len(sums)) if tree.node_numbers is None else tree.node_numbers
        nodes = zip(node_ids, tree.depths(), tree.feature, tree.threshold, sums)
        for node_id, depth, feature, threshold, (n, total, sum_squares) in nodes:
            rule = (
                (model.features[feature], threshold) if feature >= 0 else (None, None)
            )
            variance = sum_squares / n - (total / n) ** 2 if n else 0.0
            target_moments = (
                (origin + total / n, variance * (variance >= ZERO_TOLERANCE))
                if n
                else (None, None)
            )
            rows.append(
                (tree.number, int(node_id), int(depth), *rule, int(n), *target_moments)
            )
    schema = "tree_no int, node_no int, depth int, feature string, threshold double, n_rows long, mean double"
    return create_local_df(df.sparkSession, rows, f"{schema}, impurity double")


def impurity_importance(
    spark: SparkSession, model: TreeEnsemble, sums: Sequence[np.ndarray] | None = None
) -> DataFrame:
    """Return each feature's normalized impurity decrease, averaged over the trees with a nonzero decrease.

    Uses ``sums`` from :func:`compute_node_sums` if given, and the training statistics otherwise.
    The latter are biased towards high-cardinality features, even uninformative ones.
    """
    if sums is None:
        sums = [
            tree.roll_up(np.column_stack([tree.cover, tree.cover * tree.value]))
            for tree in model.trees
        ]
    n_features = len(model.inputs)
    tree_importances = []
    n_splits = 0
    for tree, tree_sums in zip(model.trees, sums):
        splits = np.flatnonzero(tree.feature >= 0)
        left = tree.left[splits]
        right = tree.right[splits]
        rows = tree_sums[:, 0]
        means = tree_sums[:, 1] / np.maximum(rows, 1)
        # For a 0/1 target this is the decrease in weighted Gini impurity; otherwise, twice that in squared error.
        decrease = (
            2
            * np.square(means[left] - means[right])
            * rows[left]
            * rows[right]
            / np.maximum(rows[splits], 1)
        )
        n_splits += np.bincount(tree.feature[splits], minlength=n_features)
        if decrease.sum() >= ZERO_TOLERANCE:
            tree_importances.append(
                np.bincount(tree.feature[splits], decrease, n_features) / decrease.sum()
            )
    importances = (
        np.mean(tree_importances, axis=0) if tree_importances else np.zeros(n_features)
    )
    rows = zip(model.features, importances.tolist(), n_splits.tolist())
    return create_local_df(
        spark, rows, "feature string, importance double, n_splits long"
    )
