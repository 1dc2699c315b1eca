"""Random forests for binary classification with 0/1 labels.

All trees grow by one level in the same pass. Each tree's histogram is aggregated and searched for splits on the
executors. Bootstrap weights are derived from the row key, so the same rows produce the same forest regardless of
partitioning, unlike MLlib's per-partition sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spark_explain.functions import keyed
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators.bootstrap import weights_from_hashes, poisson_table
from spark_explain.operators.growth import (
    Binning,
    TreeBuilder,
    Splits,
    best_splits,
    reshape_by_candidate,
)
from spark_explain.plans.batches import Columns, distinct_rows, gather
from spark_explain.plans.blocks import Block, RowBlocks
from spark_explain.plans.bounded import TooLargeError

CLASSES = ("0", "1")
# Maximum histogram bins per task. A level of a deep forest takes several passes to stay within this limit.
MAX_PASS_BINS = 1 << 24
# Interval, in tree levels, at which to filter out rows that can no longer reach an open node.
LEVELS_PER_PASS = 4
# Bins per split search batch. Bounds memory use, since the search needs about a dozen values per bin.
SEARCH_BINS = 1 << 15
# Rows routed through a tree per chunk, sized to fit in the CPU cache.
CHUNK_ROWS = 1 << 14


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. ``features_per_split`` defaults to ``ceil(sqrt(n_features))``.

    Every node shallower than ``max_depth`` is split if any feature can split it. The model must fit in memory, so
    exceeding ``max_nodes`` raises an error instead of truncating the forest. The default fits 100 trees of depth 16.
    """

    n_trees: int = 100
    max_depth: int = 16
    min_leaf: int = 1
    features_per_split: int | None = None
    seed: int = 42
    max_nodes: int = 1 << 25


def fit_forests(
    df: DataFrame,
    key: str,
    inputs: Sequence[Input],
    label: str,
    forests: Sequence[Forest],
    max_bins: int = 32,
) -> list[TreeEnsemble]:
    """Fit one forest per configuration in shared passes. Numeric features use up to ``max_bins`` quantile bins."""
    require_inputs(df, inputs)
    binning = Binning.by_quantiles(df, inputs, max_bins)
    n_features = len(inputs)

    def prepare_block(columns: Columns) -> Block:
        if not np.isin(columns[-1], (0, 1)).all():
            raise ValueError("Every label must be 0 or 1.")
        return (
            binning.apply(columns[:n_features]),
            columns[n_features].view(np.uint64),
            columns[-1].astype(np.uint8),
        )

    forest_builders = [
        [_RandomTreeBuilder(forest, i, n_features) for i in range(forest.n_trees)]
        for forest in forests
    ]
    input_cols = [
        *(spec.column() for spec in inputs),
        keyed.hash64(key, "bootstrap"),
        label,
    ]
    with RowBlocks(df, input_cols, prepare_block, large_sums=True) as blocks:
        while active := [
            builder
            for builders in forest_builders
            for builder in builders
            if len(builder.open)
        ]:
            frontiers = [builder.frontier() for builder in active]
            batch_size = max(
                1,
                MAX_PASS_BINS
                // max(binning.sizes[f.candidates].sum() for f in frontiers),
            )
            for start in range(0, len(active), batch_size):
                for j, (unsplittable, *splits) in _search(
                    blocks, binning, frontiers[start : start + batch_size]
                ).items():
                    active[start + j].advance(Splits(*splits), unsplittable)
            for forest, builders in zip(forests, forest_builders):
                if sum(len(builder.feature) for builder in builders) > forest.max_nodes:
                    raise TooLargeError(
                        f"More than {forest.max_nodes:,} nodes; lower max_depth or raise min_leaf."
                    )
    return [
        TreeEnsemble(tuple(inputs), tuple(_finalize_trees(builders)), CLASSES)
        for builders in forest_builders
    ]


def fit_forest(
    df: DataFrame,
    key: str,
    inputs: Sequence[Input],
    label: str,
    forest: Forest = Forest(),
) -> TreeEnsemble:
    """Fit a random forest that predicts the probability of label 1."""
    return fit_forests(df, key, inputs, label, [forest])[0]


class _Frontier(NamedTuple):
    """Minimal tree state for one pass: the splits leading to the open nodes, and those nodes' candidate features.

    Open nodes are indexed first, followed by one sentinel node for all closed branches, and then the split nodes.
    """

    root: int
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    candidates: np.ndarray
    min_leaf: int
    multiplier: np.uint64

    def route(
        self, bins: np.ndarray, sampled_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(row indices, node IDs)`` in chunks for the ``sampled_rows`` that reach an open node."""
        closed_id = len(self.candidates)
        feature_offsets = self.feature.astype(np.intp) * bins.shape[1]
        children = self.children.astype(np.intp)
        for chunk in _chunks(len(sampled_rows)):
            rows = sampled_rows[chunk]
            node_ids = np.full(len(sampled_rows[chunk]), self.root)
            for remaining_levels in reversed(range(self.depth)):
                goes_right = gather(
                    bins, gather(feature_offsets, node_ids) + rows
                ) > gather(self.cut, node_ids)
                node_ids = gather(children, 2 * node_ids + goes_right)
                if (
                    remaining_levels % LEVELS_PER_PASS == 0
                    and not (is_open := node_ids != closed_id).all()
                ):
                    active_idx = np.flatnonzero(is_open)
                    rows = gather(rows, active_idx)
                    node_ids = gather(node_ids, active_idx)
            yield rows, node_ids

    def count(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        n_bins: np.ndarray,
    ) -> np.ndarray:
        """Return a flattened histogram of row weights by open node, candidate feature, bin and label."""
        widths = n_bins[self.candidates]
        feature_offsets = self.candidates.T.astype(np.intp, order="C") * bins.shape[1]
        hist_offsets = np.ascontiguousarray(
            2 * (widths.cumsum().reshape(widths.shape) - widths).T
        )
        counts = np.zeros(2 * widths.sum(), weights.dtype)
        for rows, node_ids in self.route(bins, np.flatnonzero(weights > 0)):
            chunk_labels = gather(labels, rows)
            chunk_weights = gather(weights, rows)
            for hist_offset, feature_offset in zip(hist_offsets, feature_offsets):
                chunk_bins = gather(
                    bins, gather(feature_offset, node_ids) + rows
                ).astype(np.intp)
                np.add.at(
                    counts,
                    gather(hist_offset, node_ids) + 2 * chunk_bins + chunk_labels,
                    chunk_weights,
                )
        return counts


class _RandomTreeBuilder(TreeBuilder):
    """Tree builder that samples features for each node until it finds a split or has tried every feature.

    A feature that cannot split a node cannot split its descendants either, so they skip it while others remain.
    """

    def __init__(self, forest: Forest, number: int, n_features: int):
        super().__init__(n_features)
        self.forest = forest
        self._random = np.random.default_rng([forest.seed, number])
        self._multiplier = self._random.integers(1 << 64, dtype=np.uint64) | np.uint64(
            1
        )
        self._parents = np.zeros(1, np.intp)
        # Per open node: its depth, and masks of the features that cannot split it or were tried without success.
        self._depths, (self._uncuttable, self._tried) = np.zeros(1, int), np.zeros(
            (2, 1, n_features), bool
        )

    def frontier(self) -> _Frontier:
        """Sample candidate features for the open nodes and return the frontier for the next pass."""
        feature_order = (self._random.random(self._tried.shape) + self._tried).argsort(
            axis=1
        )
        self.candidates = feature_order[
            :, : self.forest.features_per_split or math.ceil(math.sqrt(self.width))
        ]
        is_ancestor = np.zeros(len(self.feature), bool)
        nodes = self.open
        depth = self._depths.max()
        for _ in range(depth):
            nodes = self._parents[nodes]
            is_ancestor[nodes] = True
        split_nodes = np.flatnonzero(is_ancestor)
        leaf_ids = np.arange(len(self.open) + 1)
        frontier_ids = np.full(len(self.feature), leaf_ids[-1])
        frontier_ids[self.open], frontier_ids[split_nodes] = leaf_ids[:-1], len(
            leaf_ids
        ) + np.arange(len(split_nodes))
        children = np.append(
            leaf_ids.repeat(2), frontier_ids[self.left[split_nodes, None] + [0, 1]]
        )
        feature, split_bin = (
            np.append(0 * leaf_ids, values[split_nodes])
            for values in (self.feature, self.cut)
        )
        arrays = map(
            _downcast_unsigned, (feature, split_bin, children, self.candidates)
        )
        return _Frontier(
            frontier_ids[0], depth, *arrays, self.forest.min_leaf, self._multiplier
        )

    def advance(self, splits: Splits, unsplittable: np.ndarray) -> None:
        """Apply the splits, then open the splittable children and the unsplit nodes that have untried features."""
        candidate_idx = np.arange(len(self.open))[:, None], self.candidates
        self._uncuttable[candidate_idx], self._tried[candidate_idx] = unsplittable, True
        searched_nodes = self.open
        is_split = splits.feature >= 0
        self.grow(splits)
        retry_idx = np.flatnonzero(~is_split)
        parent_idx = np.flatnonzero(is_split).repeat(2)
        self._parents = np.append(self._parents, searched_nodes[parent_idx])
        node_arrays = self.feature, self.cut, self.left, self._parents
        self.feature, self.cut, self.left, self._parents = (
            array.astype(np.int32) for array in node_arrays
        )

        nodes = np.append(searched_nodes[retry_idx], self.open)
        src_idx = np.append(retry_idx, parent_idx)
        depths = (self._depths + is_split)[src_idx]
        tried = np.vstack([self._tried[retry_idx], self._uncuttable[parent_idx]])
        n_rows, positives = self.sums[nodes].T
        is_splittable = (
            (n_rows >= 2 * self.forest.min_leaf)
            & (0 < positives)
            & (positives < n_rows)
        )
        is_open = is_splittable & (depths < self.forest.max_depth) & ~tried.all(axis=1)
        self.open, self._depths, self._tried = (
            nodes[is_open],
            depths[is_open],
            tried[is_open],
        )
        self._uncuttable = self._uncuttable[src_idx[is_open]]


def _finalize_trees(builders: list[_RandomTreeBuilder]) -> Iterator[Tree]:
    """Yield equally weighted trees, emptying ``builders`` to avoid holding two copies of the forest in memory."""
    n_trees = len(builders)
    for tree_idx in range(n_trees):
        yield builders.pop(0).to_tree(1 / n_trees, tree_idx)


def _search(
    blocks: RowBlocks, binning: Binning, frontiers: list[_Frontier]
) -> dict[int, Block]:
    """Run one pass and return, per frontier, a mask of unsplittable candidates followed by the best-split arrays.

    Rows with identical bins and label are deduplicated and routed once with their summed weight. Deep nodes contain
    few of a task's rows, so only the non-zero counts per bin and label are shuffled.
    """
    poisson_lookup = poisson_table()
    n_bins = binning.sizes

    def build_histograms(block: Block) -> Iterator[tuple[int, Block]]:
        bins, hashes, labels = block
        unique_idx, inverse_idx = distinct_rows(
            zip([*bins, labels], [*n_bins.tolist(), 2]), len(labels)
        )
        bins = bins.take(unique_idx, axis=1)
        labels = labels.take(unique_idx)
        for frontier_idx, frontier in enumerate(frontiers):
            weights = np.zeros(len(unique_idx), np.uint32)
            for chunk in _chunks(len(hashes)):
                bootstrap_weights = weights_from_hashes(
                    poisson_lookup, hashes[chunk], frontier.multiplier
                )
                np.add.at(
                    weights, inverse_idx[chunk], bootstrap_weights.astype(weights.dtype)
                )
            yield frontier_idx, _encode_sparse_counts(
                frontier.count(bins, labels, weights, n_bins)
            )

    def merge_histograms(left: Block, right: Block) -> Block:
        return _encode_sparse_counts(_sum_sparse_counts(left, right))

    def find_splits(frontier_idx: int, sparse_counts: Block) -> Block:
        candidates = frontiers[frontier_idx].candidates.astype(np.intp)
        min_leaf = frontiers[frontier_idx].min_leaf
        node_offsets = np.append(0, n_bins[candidates].sum(axis=1).cumsum())
        counts = _sum_sparse_counts(sparse_counts).reshape(-1, 2)
        results = []
        batch_size = max(1, SEARCH_BINS // (candidates.shape[1] * n_bins.max()))
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            negatives, positives = counts[
                node_offsets[start] : node_offsets[start + len(batch)]
            ].T
            histogram = reshape_by_candidate(
                np.array([negatives + positives, positives], dtype=float), n_bins[batch]
            )
            left_counts = histogram[0].cumsum(axis=-1)
            unsplittable = (
                np.minimum(left_counts, left_counts[..., -1:] - left_counts).max(
                    axis=-1
                )
                < min_leaf
            )
            results.append(
                (unsplittable, *best_splits(histogram, batch, binning, min_leaf))
            )
        return [np.concatenate(parts) for parts in zip(*results)]

    return blocks.total_by_key(
        build_histograms, find_splits, len(frontiers), merge_histograms
    )


def _chunks(n_rows: int) -> Iterator[slice]:
    return (slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS))


def _encode_sparse_counts(counts: np.ndarray) -> Block:
    """Encode counts as a packed bitmask of the non-zero positions and the values at those positions."""
    nonzero_mask = counts > 0
    return np.packbits(nonzero_mask), _downcast_unsigned(
        gather(counts, np.flatnonzero(nonzero_mask))
    )


def _sum_sparse_counts(*parts: Block) -> np.ndarray:
    """Sum :func:`_encode_sparse_counts` outputs into a dense array.

    The result is zero-padded to a multiple of eight entries and uses a dtype wide enough for the grand total.
    """
    total = np.zeros(
        8 * len(parts[0][0]),
        np.min_scalar_type(sum(int(counts.sum()) for _, counts in parts)),
    )
    for bitmask, counts in parts:
        np.add.at(
            total,
            np.flatnonzero(np.unpackbits(bitmask).view(bool)),
            counts.astype(total.dtype),
        )
    return total


def _downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
