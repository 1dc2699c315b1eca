"""Squared-error gradient boosting with early stopping.

MLlib's booster needs one pass per tree level, has no early-stopping patience and initializes with a full-weight
tree rather than the mean. Here tree construction is pipelined so that a round costs one pass: each pass starts a
new tree and adds a level to the unfinished ones. A tree's upper splits are chosen before its predecessors are
complete. Its last splits and its leaf values are computed after they are final, so every round is a true
boosting step and the training loss cannot increase. Trees grow level-wise, so 31 leaves mean at most five levels.

The binned rows are checkpointed once. Their residuals are only cached, and are recomputed from the trees if lost.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import keyed
from spark_explain.functions.columns import finite_or_error
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.growth import Binning, TreeBuilder
from spark_explain.plans.batches import Columns, NewRows, expand_batches
from spark_explain.plans.blocks import Block, RowBlocks

ROUNDS_PER_RESIDUAL_UPDATE = 12


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    Training stops after ``patience`` rounds without a relative improvement of ``tolerance`` in validation loss.
    """

    rate: float = 0.1
    max_leaves: int = 31
    min_leaf: int = 20
    max_rounds: int = 10_000
    validation_share: float = 0.1
    patience: int = 10
    tolerance: float = 1e-3
    max_bins: int = 255
    seed: int = 0

    def validates(self, key: str) -> Column:
        """Return a predicate that selects the validation rows, which are used only for early stopping."""
        return keyed.uniform(key, f"validation/{self.seed}") < self.validation_share

    def has_stalled(self, losses: Sequence[float]) -> bool:
        """Return whether the per-round validation losses meet the early-stopping criterion."""
        earlier = losses[: -self.patience]
        recent = losses[-self.patience :]
        return bool(earlier) and min(recent) * (1 + self.tolerance) >= min(earlier)


@dataclass(frozen=True)
class BoostedFit:
    """The model truncated at ``best_round``, with the MSE of every round run. Round 0 predicts the mean."""

    model: TreeEnsemble
    best_round: int
    train_mse: list[float]
    validation_mse: list[float | None]


def _aggregate_by_bins(
    df: DataFrame,
    inputs: Sequence[Input],
    binning: Binning,
    target: str,
    is_validation: Column,
) -> DataFrame:
    """Aggregate the target's count, mean and sum of squared deviations by bin combination and validation flag.

    Rows with identical bins always reach the same leaf, so they can be processed as one weighted row.
    """

    def bin_batch(columns: Columns) -> Iterator[NewRows]:
        yield None, binning.apply(columns).astype(np.int32)

    labeled_df = df.withColumns(
        {"_held_out": is_validation, "_y": finite_or_error(target)}
    )
    input_cols = [i.column() for i in inputs]
    bin_cols = [f"bin_{i}" for i in range(len(inputs))]
    binned_df = expand_batches(
        labeled_df,
        ["_held_out", "_y"],
        input_cols,
        bin_batch,
        ", ".join(f"{name} int" for name in bin_cols),
    )
    return binned_df.groupBy(*bin_cols, "_held_out").agg(
        F.count("*").alias("n"),
        F.avg("_y").alias("mean"),
        (F.var_pop("_y") * F.count("*")).alias("scatter"),
    )


def _compute_residuals(
    block: Block, trees: Sequence[TreeBuilder], learning_rate: float, offset: float
) -> np.ndarray:
    bins, residuals = block[:2]
    return (
        residuals
        - offset
        - learning_rate * sum(tree.means.take(tree.route(bins)) for tree in trees)
    )


def _run_pass(
    blocks: RowBlocks,
    binning: Binning,
    offset: float,
    finished: list[TreeBuilder],
    growing: list[TreeBuilder],
    learning_rate: float,
) -> list[np.ndarray]:
    """Return the finished trees' (training, validation) squared errors, followed by each growing tree's histogram."""
    n_bins = binning.sizes

    def aggregate_block(block: Block) -> list[np.ndarray]:
        bins, _, counts, squared_deviations = block
        residuals = _compute_residuals(block, finished, learning_rate, offset)
        partial_sums = [counts @ np.square(residuals) + squared_deviations]
        for tree in growing:
            node_ids = tree.route(bins)
            partial_sums.append(
                tree.histogram(
                    bins, node_ids, [counts[0], counts[0] * residuals], n_bins
                )
            )
            residuals -= learning_rate * tree.means.take(node_ids)
        return partial_sums

    return blocks.total(aggregate_block)


def _update_cached_residuals(
    blocks: RowBlocks, offset: float, finished: list[TreeBuilder], learning_rate: float
) -> None:
    """Subtract the finished trees' predictions from the cached residuals, so later passes can skip those trees."""
    blocks.update(
        lambda block: (
            block[0],
            _compute_residuals(block, finished, learning_rate, offset),
            *block[2:],
        )
    )


def fit_boosting(
    df: DataFrame,
    key: str,
    inputs: Sequence[Input],
    target: str,
    config: Boosting = Boosting(),
) -> BoostedFit:
    """Fit boosted trees on a random ``1 - validation_share`` of the rows, using the rest for early stopping."""
    require_inputs(df, inputs)
    binning = Binning.by_quantiles(
        df.filter(~config.validates(key)), inputs, config.max_bins
    )
    n_features = len(inputs)
    max_depth = math.ceil(math.log2(config.max_leaves))

    def build_block(columns: Columns) -> Block:
        is_validation, counts, means, squared_deviations = columns[n_features:]
        split_masks = np.array([~is_validation, is_validation], dtype=float)
        return (
            np.array(columns[:n_features]).astype(binning.dtype),
            means,
            split_masks * counts,
            split_masks @ squared_deviations,
        )

    aggregated_df = _aggregate_by_bins(
        df, inputs, binning, target, config.validates(key)
    )
    with RowBlocks(aggregated_df, aggregated_df.columns, build_block) as blocks:
        n_rows, target_sums = blocks.total(
            lambda block: [block[2].sum(axis=1), block[2] @ block[1]]
        )
        if not n_rows[0]:
            raise ValueError("There are no rows to fit.")
        base_tree = TreeBuilder(n_features)
        base_tree.sums[0] = n_rows[0], target_sums[0]
        # Monitor the training loss instead if the table is too small to have validation rows.
        eval_split = 1 if n_rows[1] else 0
        offset, n_applied, finished, growing, losses = (
            base_tree.means[0],
            0,
            [],
            deque(),
            [],
        )
        while True:
            growing.append(TreeBuilder(n_features))
            errors, *histograms = _run_pass(
                blocks,
                binning,
                offset,
                finished[n_applied:],
                list(growing),
                config.rate,
            )
            if len(losses) == len(finished):
                losses.append(errors / np.maximum(n_rows, 1))
                if len(finished) == config.max_rounds or config.has_stalled(
                    [loss[eval_split] for loss in losses]
                ):
                    break
            for tree, histogram in zip(growing, histograms):
                tree.grow(
                    tree.best_splits(histogram, binning, config.min_leaf),
                    config.max_leaves,
                )
                tree.open = tree.leaves
            if growing[0].depth == max_depth:
                finished.append(growing.popleft())
            if len(finished) - n_applied == ROUNDS_PER_RESIDUAL_UPDATE:
                _update_cached_residuals(
                    blocks, offset, finished[n_applied:], config.rate
                )
                offset, n_applied = 0.0, len(finished)

    best_round = int(np.argmin([loss[eval_split] for loss in losses]))
    trees = [
        base_tree.to_tree(),
        *(
            tree.to_tree(config.rate, round_no)
            for round_no, tree in enumerate(finished[:best_round], 1)
        ),
    ]
    return BoostedFit(
        TreeEnsemble(tuple(inputs), tuple(trees)),
        best_round,
        [float(loss[0]) for loss in losses],
        [float(loss[1]) if eval_split else None for loss in losses],
    )
