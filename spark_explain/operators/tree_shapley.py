"""Exact Shapley values for tree ensembles, computed with lookup tables.

A leaf depends on a row only through its *pattern*: which feature conditions on the leaf's path the row
satisfies. The background dataset therefore reduces to pattern counts, which Spark can aggregate over a
table of any size, and a leaf's contributions can be precomputed for each pattern of the explained row.
The path-dependent method uses the same game, with each condition satisfied independently at its training
frequency. Both games are defined in Lundberg et al. (Nature Machine Intelligence, 2020).

Leaves with too many path features for a lookup table are computed row by row, which is also exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np

from spark_explain.models.trees import LeafBoxes, Tree, TreeEnsemble
from spark_explain.operators.coalitions import (
    CHUNK_CELLS,
    membership_matrix,
    shapley_matrix,
)
from spark_explain.plans.batches import Columns, distinct_rows

MAX_TABLE_FEATURES = 12
MAX_TABLE_CELLS = 8_000_000

# Maps binned rows to a leaf group's part of the base value and of the contributions, indexed by row and feature.
Solver = Callable[[Columns], tuple[float, np.ndarray]]


class LeafPatterns:
    """Bitmask patterns for a group of leaves from one tree, flattened into ``size`` positions.

    Short paths are padded with features that every row satisfies.
    """

    def __init__(self, tree: Tree, leaves: LeafBoxes, edges: Sequence[np.ndarray]):
        self.values = tree.weight * tree.value[leaves.nodes]
        self.on_path = leaves.on_path
        self.length = max(1, int(self.on_path.sum(axis=1).max()))
        self.size = len(self.values) << self.length
        # Sort each leaf's path features first. A feature's rank in this order is its bit index.
        order = np.argsort(~self.on_path, axis=1, kind="stable")
        self.players = order[:, : self.length]
        self.shares = np.take_along_axis(leaves.share, self.players, axis=1)
        # For each feature, map every model-level bin to the bit it sets in each leaf and to its tree-level bin.
        self._bits, self._own_bins = [], {}
        for feature, (bin_edges, bit_idx) in enumerate(
            zip(edges, order.argsort(axis=1).T)
        ):
            upper = np.append(bin_edges, np.inf)
            satisfied = (leaves.low[:, feature] < upper[:, None]) & (
                upper[:, None] <= leaves.high[:, feature]
            )
            self._bits.append(
                ((satisfied & (bit_idx < self.length)) << bit_idx).astype(np.int32)
            )
            if (thresholds := np.unique(tree.threshold[tree.feature == feature])).size:
                self._own_bins[feature] = (
                    np.searchsorted(thresholds, upper),
                    len(thresholds) + 1,
                )
        self.cells = self.size * len(edges) + sum(bits.size for bits in self._bits)

    def locate(self, bins: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate rows by tree-level bins and return their pattern positions per leaf and the inverse index."""
        tree_bins = (
            (codes.take(bins[feature]), n_bins)
            for feature, (codes, n_bins) in self._own_bins.items()
        )
        unique_idx, inverse = distinct_rows(tree_bins, len(bins[0]))
        patterns = sum(
            bits.take(column.take(unique_idx), axis=0)
            for bits, column in zip(self._bits, bins)
        )
        return patterns + (np.arange(len(self.values)) << self.length), inverse

    def count(self, bins: Columns, weights: np.ndarray) -> np.ndarray:
        """Return the weighted row count for each pattern."""
        positions, inverse = self.locate(bins)
        return np.bincount(
            positions.ravel(),
            np.bincount(inverse, weights).repeat(len(self.values)),
            self.size,
        )

    def training_counts(self) -> np.ndarray:
        """Return the expected pattern frequencies from the training fractions, assuming independent splits."""
        fractions = self.shares[:, None]
        return (
            np.where(membership_matrix(self.length), fractions, 1 - fractions)
            .prod(axis=2)
            .ravel()
        )

    def solver(self, counts: np.ndarray) -> Solver:
        """Build a lookup-table solver from the background pattern counts."""
        base_value, table = self._tabulate(counts)

        def look_up(bins: Columns) -> tuple[float, np.ndarray]:
            positions, inverse = self.locate(bins)
            return base_value, sum(
                table.take(leaf_pos, axis=0) for leaf_pos in positions.T
            ).take(inverse, axis=0)

        return look_up

    def _tabulate(self, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the base value and the contributions by position and feature from the background counts.

        A coalition reaches a leaf if the row satisfies its features and the background satisfies the rest.
        """
        leaf_counts = counts.reshape(len(self.values), -1)
        coalition_values = (
            _subset_sums(leaf_counts[:, ::-1])
            * self.values[:, None]
            / leaf_counts[0].sum()
        )
        contributions = _subset_sums(
            coalition_values[:, :, None] * shapley_matrix(self.length)
        )
        table = np.zeros((*leaf_counts.shape, self.on_path.shape[1]))
        np.put_along_axis(table, self.players[:, None], contributions, axis=2)
        return coalition_values[:, 0].sum(), (table * self.on_path[:, None]).reshape(
            self.size, -1
        )


class LongPath:
    """A leaf with too many patterns to enumerate, so only those observed in the background are stored.

    Its value function is a product with one factor per feature. Each Shapley value is then the integral of a
    polynomial (Owen, Management Science, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """

    size = cells = math.inf

    def __init__(self, tree: Tree, leaf: LeafBoxes, edges: Sequence[np.ndarray]):
        self.value = tree.weight * tree.value[leaf.nodes]
        self.players = np.flatnonzero(leaf.on_path)
        self.shares = leaf.share[self.players]
        upper_edges = {i: np.append(edges[i], np.inf) for i in self.players}
        self._satisfied = {
            i: (leaf.low[i] < upper) & (upper <= leaf.high[i])
            for i, upper in upper_edges.items()
        }

    def _patterns(self, bins: Columns) -> np.ndarray:
        return np.column_stack(
            [bin_mask.take(bins[i]) for i, bin_mask in self._satisfied.items()]
        )

    def count(self, bins: Columns, weights: np.ndarray) -> np.ndarray:
        """Return one row per observed pattern: a 0/1 flag per feature, followed by the weighted row count."""
        patterns, inverse = np.unique(self._patterns(bins), axis=0, return_inverse=True)
        return np.column_stack([patterns, np.bincount(inverse.ravel(), weights)])

    def training_counts(self) -> np.ndarray:
        """Return a single row with each feature's training fraction, followed by a weight of 1."""
        return np.append(self.shares, 1)[None]

    def solver(self, counts: np.ndarray) -> Solver:
        """Return a solver that integrates each row separately, with no precomputation."""
        return partial(self._integrate, counts)

    def _integrate(self, counts: np.ndarray, bins: Columns) -> tuple[float, np.ndarray]:
        background = counts[:, :-1]
        weights = self.value * counts[:, -1] / counts[:, -1].sum()
        patterns = self._patterns(bins)
        phi = np.zeros((len(bins[0]), len(bins)))
        chunks = np.array_split(
            patterns, 1 + len(patterns) * len(background) // CHUNK_CELLS
        )
        for quad_node, quad_weight in zip(
            *np.polynomial.legendre.leggauss((len(self.players) + 1) // 2)
        ):
            gains = [
                _expected_gains(chunk, background, weights, (quad_node + 1) / 2)
                for chunk in chunks
            ]
            phi[:, self.players] += quad_weight / 2 * np.concatenate(gains)
        return background.prod(axis=1) @ weights, phi


# Returns the background pattern counts for a leaf group, given its index in :func:`leaf_groups`.
PatternCounts = Callable[[int, LeafPatterns | LongPath], np.ndarray]


def _expected_gains(
    patterns: np.ndarray, background: np.ndarray, weights: np.ndarray, p: float
) -> np.ndarray:
    """Return each feature's expected marginal contribution when each other one is included with probability ``p``."""
    if_met = p + (1 - p) * background
    if_unmet = np.maximum((1 - p) * background, np.finfo(float).tiny)
    payoffs = (
        np.exp(patterns @ np.log(if_met).T + ~patterns @ np.log(if_unmet).T) * weights
    )
    return np.where(
        patterns,
        payoffs @ ((1 - background) / if_met),
        -payoffs.sum(axis=1, keepdims=True) / (1 - p),
    )


def _subset_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the subsets of each mask along axis 1, which is indexed by bitmask."""
    sums = values.copy()
    for bit in range(values.shape[1].bit_length() - 1):
        halves = sums.reshape(len(sums), -1, 2, 1 << bit, *sums.shape[2:])
        halves[:, :, 1] += halves[:, :, 0]
    return sums


def leaf_groups(model: TreeEnsemble) -> Iterator[LeafPatterns | LongPath]:
    """Yield all leaves in groups of bounded size, so memory usage does not grow with tree count or depth."""
    n_features = len(model.inputs)
    for tree in model.trees:
        leaves = tree.leaves(n_features)
        path_lengths = leaves.on_path.sum(axis=1)
        short_paths = np.flatnonzero(path_lengths <= MAX_TABLE_FEATURES)
        group_size = max(
            1,
            MAX_TABLE_CELLS // (n_features << path_lengths[short_paths].max(initial=0)),
        )
        for start in range(0, len(short_paths), group_size):
            yield LeafPatterns(
                tree, leaves.take(short_paths[start : start + group_size]), model.edges
            )
        for i in np.flatnonzero(path_lengths > MAX_TABLE_FEATURES):
            yield LongPath(tree, leaves.take(i), model.edges)


class TreeTables:
    """A model's leaf lookup tables, cached per task if all fit in ``MAX_TABLE_CELLS``, otherwise rebuilt per batch."""

    def __init__(self, model: TreeEnsemble, counts: PatternCounts):
        self.model, self.counts = model, counts
        self._kept: list[Solver] = []

    def contributions(self, columns: Columns) -> tuple[float, np.ndarray]:
        """Return the base value and the Shapley values, indexed by feature and row."""
        bins, inverse = self.model.distinct_bins(columns)
        base_value = 0.0
        phi = np.zeros((len(bins[0]), len(columns)))
        for solve in self._kept or self._build():
            group_base, group_phi = solve(bins)
            base_value += group_base
            phi += group_phi
        return base_value, np.ascontiguousarray(phi.T).take(inverse, axis=1)

    def _build(self) -> Iterator[Solver]:
        solvers, remaining_cells = [], MAX_TABLE_CELLS
        for i, group in enumerate(leaf_groups(self.model)):
            solvers.append(group.solver(self.counts(i, group)))
            remaining_cells -= group.cells
            yield solvers[-1]
            if remaining_cells < 0:
                solvers.clear()
        self._kept = solvers
