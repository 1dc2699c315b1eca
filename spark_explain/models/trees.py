"""Additive binary tree models: single trees, forests and boosted ensembles.

Hundreds of nested conditions make a generated method too large for the JVM to compile, so trees are
scored over Arrow batches instead: small ones with the leaf bitmasks of Lucchese et al. (QuickScorer, SIGIR 2015),
and large ones by traversal. Both methods return the same values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from spark_explain.models.base import Input, Model, reduce_broadcastable
from spark_explain.plans.batches import Columns, distinct_rows, gather

CHUNK_CELLS = 1 << 16
WALK_CELLS = 1 << 13
MAX_CURVE_CELLS = 1 << 23
TREES_PER_GRID_STEP = 32
# Bitmasks need one word per bin per 64 leaves, so they are only built up to these limits.
MAX_MASK_WORDS = 1 << 21
MAX_MASKED_LEAVES = 1 << 20
# Cost of computing one tree's curve, in bitmask words. Scoring one word costs about as much as one traversal step.
WORDS_PER_CURVE = 12


class LeafBoxes(NamedTuple):
    """Bounding boxes of leaves: a row reaches a leaf if ``low < input <= high`` for every feature.

    ``share`` is the fraction of training rows that pass a leaf's splits on each feature.
    """

    nodes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @property
    def on_path(self) -> np.ndarray:
        """Whether the path from the root to each leaf splits on each feature."""
        return np.isfinite(self.low) | np.isfinite(self.high)

    def take(self, indices: np.ndarray | int) -> LeafBoxes:
        """Select one or more leaves by index."""
        return LeafBoxes(*(values[indices] for values in self))


@dataclass(frozen=True, eq=False)
class Tree:
    """A binary tree stored as arrays indexed by node, with the root at index 0.

    Leaves have ``feature`` -1. Rows at or below ``threshold`` go to the left child.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float = 1.0
    number: int = 0
    node_numbers: np.ndarray | None = None

    def layers(self) -> Iterator[np.ndarray]:
        """Yield the split nodes at each depth, starting at the root."""
        nodes = np.zeros(1, dtype=np.intp)
        while (splits := nodes[self.feature[nodes] >= 0]).size:
            yield splits
            nodes = np.concatenate([self.left[splits], self.right[splits]])

    def depths(self) -> np.ndarray:
        """Return the depth of each node, with the root at depth 0."""
        depths = np.zeros(len(self.feature), dtype=int)
        for depth, splits in enumerate(self.layers(), 1):
            depths[self.left[splits]] = depths[self.right[splits]] = depth
        return depths

    def roll_up(self, sums: np.ndarray) -> np.ndarray:
        """Aggregate a per-node array bottom-up, setting each split node to the sum of its children."""
        sums = sums.copy()
        for splits in reversed(list(self.layers())):
            sums[splits] = sums[self.left[splits]] + sums[self.right[splits]]
        return sums

    def leaves(self, n_features: int) -> LeafBoxes:
        """Return the bounding box of each leaf over ``n_features`` features."""
        shape = (len(self.feature), n_features)
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        share = np.ones(shape)
        for splits in self.layers():
            feature = self.feature[splits]
            threshold = self.threshold[splits]
            for children, bound, tighten in (
                (self.left, high, np.minimum),
                (self.right, low, np.maximum),
            ):
                child = children[splits]
                low[child], high[child], share[child] = (
                    low[splits],
                    high[splits],
                    share[splits],
                )
                bound[child, feature] = tighten(bound[child, feature], threshold)
                share[child, feature] *= self.cover[child] / self.cover[splits]
        nodes = np.flatnonzero(self.feature < 0)
        return LeafBoxes(nodes, low[nodes], high[nodes], share[nodes])


class LeafBitmasks:
    """Bitmasks of the reachable leaves for each feature and bin (interval between thresholds).

    Each tree occupies one or more words. The bitwise AND of a row's masks has one set bit per tree. Each word
    has one slot per bit, plus a trailing empty slot that is used when no bit is set.
    """

    def __init__(self, trees: Sequence[Tree], edges: Sequence[np.ndarray]):
        leaves = [tree.leaves(len(edges)) for tree in trees]
        max_leaves = max(len(boxes.nodes) for boxes in leaves)
        bits = next((size for size in (16, 32) if max_leaves <= size), 64)
        offsets = np.cumsum([0, *(-(-len(boxes.nodes) // bits) for boxes in leaves)])
        bit_idx = np.concatenate(
            [
                start * bits + np.arange(len(boxes.nodes))
                for start, boxes in zip(offsets, leaves)
            ]
        )
        low = np.concatenate([boxes.low for boxes in leaves])
        high = np.concatenate([boxes.high for boxes in leaves])

        self.first_slots = np.arange(offsets[-1]) * (bits + 1)
        leaf_slots = bit_idx + bit_idx // bits
        self.values = np.zeros(offsets[-1] * (bits + 1))
        self.values[leaf_slots] = np.concatenate(
            [tree.weight * tree.value[tree.feature < 0] for tree in trees]
        )
        # Indexed by feature and slot: each leaf covers the half-open bin range [first, end).
        self.first_bins, self.end_bins = np.zeros(
            (2, len(edges), len(self.values)), dtype=np.int32
        )
        self.masks = []
        for feature, thresholds in enumerate(edges):
            upper_edges = np.append(thresholds, np.inf)
            first, end = (
                np.searchsorted(upper_edges, bound[:, feature], side="right")
                for bound in (low, high)
            )
            self.first_bins[feature, leaf_slots], self.end_bins[feature, leaf_slots] = (
                first,
                end,
            )
            bins = np.arange(len(upper_edges))[:, None]
            reachable = np.zeros((len(upper_edges), offsets[-1] * bits), dtype=bool)
            reachable[:, bit_idx] = (first <= bins) & (bins < end)
            self.masks.append(
                np.packbits(reachable, axis=1, bitorder="little").view(f"<u{bits // 8}")
            )

    def scores(self, bins: Columns) -> np.ndarray:
        """Sum the values of the leaves each row reaches, in chunks that fit in the CPU cache."""
        scores = np.empty(np.broadcast_shapes(*(column.shape for column in bins)))
        for rows in self._chunks(scores.shape):
            row_masks = (
                masks.take(idx[rows] if len(idx) > 1 else idx, axis=0)
                for masks, idx in zip(self.masks, bins)
            )
            slots = (
                np.bitwise_count(reduce_broadcastable(np.bitwise_and, row_masks) - 1)
                + self.first_slots
            )
            scores[rows] = self.values.take(slots).sum(axis=-1)
        return scores

    def curves(self, bins: Columns) -> list[np.ndarray]:
        """Score each row at every bin of each feature, holding the other features constant."""
        curves = [np.empty((len(bins[0]), len(masks))) for masks in self.masks]
        reachable = np.bitwise_and.reduce(
            [np.bitwise_or.reduce(masks) for masks in self.masks]
        )
        for rows in self._chunks(bins[0].shape):
            row_masks = [
                masks.take(idx[rows], axis=0) for masks, idx in zip(self.masks, bins)
            ]
            initial = np.broadcast_to(reachable, row_masks[0].shape)
            prefixes = accumulate(row_masks[:-1], np.bitwise_and, initial=initial)
            suffixes = reversed(
                list(accumulate(row_masks[:0:-1], np.bitwise_and, initial=initial))
            )
            for feature, (prefix, suffix) in enumerate(zip(prefixes, suffixes)):
                curves[feature][rows] = self._curve(feature, prefix & suffix)
        return curves

    def _curve(self, feature: int, reachable: np.ndarray) -> np.ndarray:
        """Compute one feature's curves from a difference array over each row's few ``reachable`` leaves.

        Each leaf's value is added at its first bin and subtracted at its end bin.
        """
        width = len(self.masks[feature]) + 1
        nonzero_idx = np.flatnonzero(reachable != 0)
        rows = nonzero_idx // reachable.shape[1]
        words = reachable.take(nonzero_idx)
        offsets = rows * width
        first_slots = self.first_slots.take(nonzero_idx - rows * reachable.shape[1])
        deltas = np.zeros(len(reachable) * width)
        while words.size:
            remaining_bits = words & (words - 1)
            slots = first_slots + np.bitwise_count((words ^ remaining_bits) - 1)
            values = self.values.take(slots)
            deltas += np.bincount(
                offsets + self.first_bins[feature].take(slots), values, len(deltas)
            )
            deltas -= np.bincount(
                offsets + self.end_bins[feature].take(slots), values, len(deltas)
            )
            active = np.flatnonzero(remaining_bits != 0)
            words = remaining_bits.take(active)
            offsets = offsets.take(active)
            first_slots = first_slots.take(active)
        return deltas.reshape(-1, width).cumsum(axis=1)[:, :-1]

    def _chunks(self, shape: tuple[int, ...]) -> Iterator[slice]:
        chunk_size = max(
            1, CHUNK_CELLS // (len(self.first_slots) * math.prod(shape[1:]))
        )
        return (
            slice(start, start + chunk_size) for start in range(0, shape[0], chunk_size)
        )


class FlattenedTrees:
    """The nodes of all trees in flat arrays for vectorized traversal. Both children of a leaf point to itself.

    Leaves are deduplicated by value within each tree and indices use the smallest dtype that fits, so a
    large forest needs about ten bytes per split.
    """

    def __init__(self, trees: Sequence[Tree], edges: Sequence[np.ndarray], depth: int):
        self.depth = depth
        self.sizes = [len(thresholds) + 1 for thresholds in edges]
        unique_values = [np.unique(tree.value[tree.feature < 0]) for tree in trees]
        # The leaves of all trees are numbered first, so split nodes need no entry in the values array.
        self.values = np.concatenate(
            [
                tree.weight * leaf_values
                for tree, leaf_values in zip(trees, unique_values)
            ]
        )
        n_nodes = len(self.values) + sum(
            np.count_nonzero(tree.feature >= 0) for tree in trees
        )
        self.feature = np.full(n_nodes, -1, np.min_scalar_type(-1 - len(edges)))
        self.cut = np.zeros(n_nodes, np.min_scalar_type(max(self.sizes)))
        self.children = np.arange(n_nodes, dtype=np.min_scalar_type(n_nodes)).repeat(2)
        self.roots, next_leaf, next_split = (
            np.zeros(len(trees), np.intp),
            0,
            len(self.values),
        )
        for i, (tree, leaf_values) in enumerate(zip(trees, unique_values)):
            splits = np.flatnonzero(tree.feature >= 0)
            leaves = np.flatnonzero(tree.feature < 0)
            ids = np.empty(len(tree.feature), np.intp)
            split_ids = next_split + np.arange(len(splits))
            ids[splits], ids[leaves] = (
                split_ids,
                next_leaf + np.unique(tree.value[leaves], return_inverse=True)[1],
            )
            self.roots[i], self.feature[split_ids] = ids[0], tree.feature[splits]
            for side, children in enumerate((tree.left, tree.right)):
                self.children[2 * split_ids + side] = ids[children[splits]]
            for feature, thresholds in enumerate(edges):
                feature_splits = np.flatnonzero(tree.feature == feature)
                self.cut[ids[feature_splits]] = np.searchsorted(
                    thresholds, tree.threshold[feature_splits]
                )
            next_leaf = next_leaf + len(leaf_values)
            next_split = next_split + len(splits)

    def leaves(self, bins: Columns) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the leaves reached, indexed by tree and row, one chunk at a time. ``bins`` must hold flat arrays."""
        for rows, roots, flat_bins in self._chunks(bins):
            node = roots[:, None]
            row_offsets = np.arange(0, len(flat_bins), len(bins))
            for _ in range(max(self.depth, 1)):
                goes_right = gather(
                    flat_bins, row_offsets + gather(self.feature, node)
                ) > gather(self.cut, node)
                node = gather(self.children, 2 * node + goes_right).astype(np.intp)
            yield rows, node

    def scores(self, bins: Columns) -> np.ndarray:
        """Sum the values of the leaves each row reaches."""
        bins = np.broadcast_arrays(*bins)
        scores = np.zeros(bins[0].size)
        for rows, nodes in self.leaves([column.flat for column in bins]):
            for values in self.values.take(nodes):
                scores[rows] += values
        return scores.reshape(bins[0].shape)

    def curves(self, bins: Columns) -> list[np.ndarray]:
        """Compute the same curves as :meth:`LeafBitmasks.curves`, from a difference array over the reachable leaves."""
        feature_deltas = [np.zeros((len(bins[0]), size + 1)) for size in self.sizes]
        for rows, roots, flat_bins in self._chunks(bins):
            for feature, deltas in enumerate(feature_deltas):
                for row, leaf, first, end in self._reachable(roots, flat_bins, feature):
                    np.add.at(
                        deltas[rows].ravel(),
                        row * deltas.shape[1] + first,
                        self.values[leaf],
                    )
                    np.subtract.at(
                        deltas[rows].ravel(),
                        row * deltas.shape[1] + end,
                        self.values[leaf],
                    )
        return [deltas.cumsum(axis=1)[:, :-1] for deltas in feature_deltas]

    def _reachable(
        self, roots: np.ndarray, flat_bins: np.ndarray, varied_feature: int
    ) -> Iterator[np.ndarray]:
        """Traverse both branches of splits on ``varied_feature``, yielding rows, leaves and each pair's bin range."""
        n_features = len(self.sizes)
        initial = np.broadcast_arrays(
            np.arange(len(flat_bins) // n_features),
            roots[:, None],
            0,
            self.sizes[varied_feature],
        )
        paths = np.reshape(initial, (4, -1))
        while paths.size:
            feature = self.feature[paths[1]]
            yield paths.compress(feature < 0, axis=1)
            row, node, first, end = paths.compress(
                (feature >= 0) & (feature != varied_feature), axis=1
            )
            goes_right = (
                flat_bins[row * n_features + self.feature[node]] > self.cut[node]
            )
            fixed_paths = row, self.children[2 * node + goes_right], first, end
            row, node, first, end = paths.compress(feature == varied_feature, axis=1)
            mid = np.clip(self.cut[node] + 1, first, end)
            left = (row, self.children[2 * node], first, mid)
            right = (row, self.children[2 * node + 1], mid, end)
            paths = np.hstack([fixed_paths, left, right])

    def grid(self, fixed: Mapping[int, int]) -> np.ndarray:
        """Score every combination of bins of the features not in ``fixed``, up to rounding error.

        Each leaf updates a difference array at the corners of its box, so the cost scales with the number of
        leaves rather than with grid cells times trees.
        """
        free_features = [i for i in range(len(self.sizes)) if i not in fixed]
        box = [
            (fixed[i], fixed[i] + 1) if i in fixed else (0, size)
            for i, size in enumerate(self.sizes)
        ]
        grid = np.zeros([self.sizes[i] + 1 for i in free_features])
        for start in range(0, len(self.roots), TREES_PER_GRID_STEP):
            roots = self.roots[start : start + TREES_PER_GRID_STEP]
            leaves, boxes = map(
                np.concatenate,
                zip(*self._leaves_within(roots, np.array(box, self.cut.dtype))),
            )
            corners, values = (
                np.zeros((1, len(leaves)), np.intp),
                self.values.take(leaves)[None],
            )
            for i, size in zip(free_features, grid.shape):
                corners = np.vstack([corners * size + bound for bound in boxes[:, i].T])
                values = np.vstack([values, -values])
            np.add.at(grid.ravel(), corners.ravel(), values.ravel())
        for axis in range(grid.ndim):
            grid = grid.cumsum(axis=axis)
        return grid[(slice(-1),) * grid.ndim]

    def _leaves_within(
        self, roots: np.ndarray, box: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaves that overlap ``box`` and their intersections with it.

        A box holds a half-open bin range for each feature.
        """
        node, boxes = roots, np.tile(box, (len(roots), 1, 1))
        while node.size:
            leaves, splits = np.flatnonzero(node < len(self.values)), np.flatnonzero(
                node >= len(self.values)
            )
            yield node.take(leaves), boxes.take(leaves, axis=0)
            node = node.take(splits)
            offsets = 2 * self.feature.take(node).astype(np.intp)
            first, end = (
                boxes.take(splits * box.size + offsets + side) for side in (0, 1)
            )
            mid = np.clip(self.cut.take(node) + 1, first, end)
            left = np.flatnonzero(first < mid)
            right = np.flatnonzero(mid < end)
            parent_idx = np.append(left, right)
            is_right = np.repeat([False, True], [len(left), len(right)])
            boxes = boxes.take(splits.take(parent_idx), axis=0)
            boxes.put(
                np.arange(0, boxes.size, box.size)
                + offsets.take(parent_idx)
                + ~is_right,
                mid.take(parent_idx),
            )
            node = self.children.take(2 * node.take(parent_idx) + is_right).astype(
                np.intp
            )

    def _chunks(self, bins: Columns) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield chunks of rows and trees.

        Large row chunks use one tree at a time so that it stays in the CPU cache; small ones use many trees.
        """
        for row_start in range(0, len(bins[0]), WALK_CELLS):
            rows = slice(row_start, row_start + WALK_CELLS)
            row_bins = np.column_stack([column[rows] for column in bins]).astype(
                np.min_scalar_type(max(self.sizes))
            )
            trees_per_chunk = WALK_CELLS // len(row_bins)
            for tree_start in range(0, len(self.roots), trees_per_chunk):
                yield rows, self.roots[
                    tree_start : tree_start + trees_per_chunk
                ], row_bins.ravel()


class TreeScorer(Model):
    """Base class for models that predict the weighted sum of the leaf values reached in each tree."""

    edges: list[np.ndarray]
    walk: FlattenedTrees
    leaf_masks: LeafBitmasks
    _n_trees: int
    _depth: int
    _words: float = math.inf

    @property
    def _steps(self) -> int:
        """The cost of scoring one row by traversal."""
        return self._n_trees * max(self._depth, 1)

    @property
    def is_walked(self) -> bool:
        """Whether the trees are large enough that traversal is cheaper than bitmasks for a single prediction."""
        return self._words > self._steps

    def bins(self, columns: Columns) -> list[np.ndarray]:
        """Bin each value by the number of thresholds below it. Values in the same bin score identically."""
        return [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(self.edges, columns, strict=True)
        ]

    def distinct_bins(self, columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
        """Bin and deduplicate the rows, returning the distinct binned rows and each input row's index into them."""
        bins = self.bins(columns)
        unique_idx, inverse = distinct_rows(
            zip(bins, (len(thresholds) + 1 for thresholds in self.edges)), len(bins[0])
        )
        return [column.take(unique_idx) for column in bins], inverse

    def predict(self, columns: Columns) -> np.ndarray:
        scorer = self.walk if self.is_walked else self.leaf_masks
        if any(column.ndim > 1 for column in columns):
            return scorer.scores(self.bins(columns))[None]
        bins, inverse = self.distinct_bins(np.broadcast_arrays(*columns))
        return scorer.scores(bins).take(inverse)[None]

    def predict_varied(
        self, columns: Columns, substitutes: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Score substitute values individually, or from full curves when there are enough to make that cheaper."""
        pointwise_cost = min(self._words, self._steps) * sum(
            values.shape[1] for values in substitutes.values()
        )
        mask_cost = self._words / 4 + WORDS_PER_CURVE * self._n_trees
        traversal_cost = WORDS_PER_CURVE * self._steps
        if pointwise_cost <= len(self.inputs) * min(mask_cost, traversal_cost):
            return super().predict_varied(columns, substitutes)
        scorer = self.leaf_masks if mask_cost <= traversal_cost else self.walk
        n_rows = len(columns[0])
        chunk_size = max(
            1, MAX_CURVE_CELLS // sum(len(edges) + 1 for edges in self.edges)
        )
        predictions = {
            i: np.empty((1, n_rows, values.shape[1]))
            for i, values in substitutes.items()
        }
        for rows in (
            slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)
        ):
            bins, inverse = self.distinct_bins([column[rows] for column in columns])
            curves = scorer.curves(bins)
            for i, values in substitutes.items():
                bin_idx = np.searchsorted(
                    self.edges[i], values[rows] if len(values) > 1 else values
                )
                predictions[i][0, rows] = curves[i][inverse[:, None], bin_idx]
        return predictions


@dataclass(frozen=True, eq=False)
class PackedTrees(TreeScorer):
    """A compact ensemble holding only the :class:`FlattenedTrees` that a Spark task needs for prediction."""

    inputs: tuple[Input, ...]
    edges: list[np.ndarray]
    walk: FlattenedTrees
    classes: tuple[str, ...] = ()

    @property
    def _n_trees(self) -> int:
        return len(self.walk.roots)

    @property
    def _depth(self) -> int:
        return self.walk.depth


@dataclass(frozen=True, eq=False)
class TreeEnsemble(TreeScorer):
    """A tree ensemble with the full node statistics needed for explanations."""

    inputs: tuple[Input, ...]
    trees: tuple[Tree, ...]
    classes: tuple[str, ...] = ()

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """The distinct thresholds of each feature, in ascending order."""
        return [
            np.unique(
                np.concatenate(
                    [
                        np.unique(tree.threshold[tree.feature == feature])
                        for tree in self.trees
                    ]
                )
            )
            for feature in range(len(self.inputs))
        ]

    @cached_property
    def leaf_masks(self) -> LeafBitmasks:
        """The bitmask scorer, which is fastest for small trees."""
        return LeafBitmasks(self.trees, self.edges)

    @cached_property
    def walk(self) -> FlattenedTrees:
        """The traversal scorer, which supports trees of any size."""
        return FlattenedTrees(self.trees, self.edges, self._depth)

    @cached_property
    def _depth(self) -> int:
        return max(sum(1 for _ in tree.layers()) for tree in self.trees)

    @cached_property
    def _words(self) -> float:
        """The cost of scoring one row with bitmasks, or infinity if they would exceed the size limits."""
        n_words = sum(
            math.ceil(np.count_nonzero(tree.feature < 0) / 64) for tree in self.trees
        )
        within_limits = (
            64 * n_words <= MAX_MASKED_LEAVES
            and n_words * sum(map(len, self.edges)) <= MAX_MASK_WORDS
        )
        return n_words if within_limits else math.inf

    @property
    def _n_trees(self) -> int:
        return len(self.trees)

    def packed(self) -> PackedTrees:
        """Return a compact model that makes the same predictions with a fraction of the memory."""
        return PackedTrees(self.inputs, self.edges, self.walk, self.classes)

    def for_tasks(self) -> Model:
        """Return the model to serialize for Spark tasks.

        Trees small enough for bitmasks are sent unpacked, because tasks build the masks from them.
        """
        return self.packed() if math.isinf(self._words) else self

    def prediction(self, output: int = 0) -> Column:
        """Return the prediction column, serializing the packed model when scoring uses traversal."""
        return (
            self.packed().prediction(output)
            if self.is_walked
            else super().prediction(output)
        )

    def expected_value(self) -> float:
        """Return the mean prediction over the training rows."""
        leaves = ((tree, tree.feature < 0) for tree in self.trees)
        return sum(
            t.weight * float(t.value[is_leaf] @ t.cover[is_leaf]) / t.cover[0]
            for t, is_leaf in leaves
        )
