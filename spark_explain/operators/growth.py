"""Level-wise tree growth, shared by decision trees, random forests and gradient boosting.

In each pass Spark aggregates a histogram of ``[rows, target, ...]`` by open node, feature and bin. Splits are
chosen from the histogram to minimise squared error, which for a 0/1 target is equivalent to the Gini criterion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spark_explain.functions import sql
from spark_explain.models.base import Input
from spark_explain.models.trees import Tree
from spark_explain.plans.batches import Columns
from spark_explain.plans.selection import equal_frequency_cuts

# Limits how much each scan collects: every continuous feature adds on the order of a thousand buckets.
FEATURES_PER_SCAN = 32
TIE_TOLERANCE = 1e-9
ROUNDING_TOLERANCE = 1e-11

_NO_SPLIT = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Binning:
    """The upper bin ``edges`` of each feature. If ``values`` is set, every distinct value has its own bin."""

    edges: Sequence[np.ndarray]
    values: Sequence[np.ndarray] | None = None

    @classmethod
    def by_quantiles(
        cls, df: DataFrame, inputs: Sequence[Input], max_bins: int
    ) -> Binning:
        """Build one bin per level for low-cardinality categorical features, and equal-frequency bins otherwise."""
        edges, quantile_exprs = {}, []
        for i, model_input in enumerate(inputs):
            if model_input.is_category and len(model_input.levels) < max_bins:
                edges[i] = np.arange(len(model_input.levels)) - 0.5
            else:
                quantile_exprs.append((str(i), model_input.sql()))
        cuts = {}
        for start in range(0, len(quantile_exprs), FEATURES_PER_SCAN):
            unpivoted_df = df.selectExpr(
                sql.stack(
                    quantile_exprs[start : start + FEATURES_PER_SCAN], ["at", "value"]
                )
            )
            cuts |= equal_frequency_cuts(unpivoted_df, ["at"], "value", max_bins)
        if not cuts and df.isEmpty():
            raise ValueError("There are no rows to fit.")
        edges |= {i: feature_cuts for (i,), feature_cuts in cuts.items()}
        return cls([edges.get(i, np.empty(0)) for i in range(len(inputs))])

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(cuts) + 1 for cuts in self.edges])

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.sizes.max())

    def apply(self, columns: Columns) -> np.ndarray:
        """Return bin indices with shape (features, rows)."""
        if any(np.isnan(column).any() for column in columns):
            raise ValueError("Trees need every number; fill the missing ones first.")
        bins = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(self.edges, columns, strict=True)
        ]
        return np.array(bins, dtype=self.dtype)

    def thresholds(
        self, feature: np.ndarray, lower_bin: np.ndarray, upper_bin: np.ndarray
    ) -> np.ndarray:
        """Return each split's threshold between consecutive non-empty bins of its node, or 0 if it has no feature."""
        thresholds = np.zeros(len(feature))
        for i in np.unique(feature[feature >= 0]):
            mask = feature == i
            if self.values is None:
                thresholds[mask] = self.edges[i][lower_bin[mask]]
            else:
                thresholds[mask] = (
                    self.values[i][lower_bin[mask]] + self.values[i][upper_bin[mask]]
                ) / 2
        return thresholds


class Splits(NamedTuple):
    """The best split per open node; ``feature`` is -1 if there is no gain. Sums have shape (nodes, statistics)."""

    feature: np.ndarray
    cut: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left_sums: np.ndarray
    sums: np.ndarray


class TreeBuilder:
    """Builds a tree as arrays indexed by node, storing each right child directly after its left sibling.

    ``open`` lists the nodes to evaluate in the next pass, and ``depth`` counts the completed passes.
    """

    def __init__(self, n_features: int, n_statistics: int = 2):
        self.width, self.depth = n_features, 0
        self.feature = np.array([-1])
        self.cut = np.array([_NO_SPLIT])
        self.left = np.array([0])
        self.threshold = np.zeros(1)
        self.sums = np.zeros((1, n_statistics))
        self.open = np.array([0])

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.feature < 0)

    @property
    def means(self) -> np.ndarray:
        return self.sums[:, 1] / np.maximum(self.sums[:, 0], 1)

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf. Rows stay at a leaf because it is its own left child and no bin exceeds its cut."""
        row_idx = np.arange(bins.shape[1])
        offsets = self.feature * bins.shape[1]
        node = np.zeros(len(row_idx), dtype=np.intp)
        for _ in range(self.depth):
            node = self.left.take(node) + (
                bins.take(offsets.take(node) + row_idx) > self.cut.take(node)
            )
        return node

    def histogram(
        self, bins: np.ndarray, node: np.ndarray, statistics: Columns, sizes: np.ndarray
    ) -> np.ndarray:
        """Sum each statistic by open node, feature and bin, flattened to one row per statistic."""
        n_open = len(self.open)
        # Rows in closed nodes accumulate in an extra slot, which is dropped.
        node_slots = np.full(len(self.feature), n_open)
        node_slots[self.open] = np.arange(n_open)
        row_slots = node_slots.take(node)
        feature_histograms = []
        for column, n_bins in zip(bins, sizes):
            flat_idx = row_slots * n_bins + column
            sums = [
                np.bincount(flat_idx, values, (n_open + 1) * n_bins)
                for values in statistics
            ]
            feature_histograms.append(
                np.reshape(sums, (len(statistics), -1, n_bins))[:, :n_open]
            )
        return np.concatenate(feature_histograms, axis=-1).reshape(len(statistics), -1)

    def best_splits(
        self, histogram: np.ndarray, binning: Binning, min_leaf: int
    ) -> Splits:
        """Find the best split for each open node across all features."""
        features = np.tile(np.arange(self.width), (len(self.open), 1))
        return best_splits(
            reshape_by_candidate(histogram, binning.sizes[features]),
            features,
            binning,
            min_leaf,
        )

    def grow(self, splits: Splits, max_leaves: int | None = None) -> None:
        """Apply the splits, or the highest-gain ones that ``max_leaves`` allows, and open the child nodes."""
        self.sums[self.open] = splits.sums
        chosen = np.flatnonzero(splits.feature >= 0)
        if max_leaves is not None:
            by_gain = chosen[np.argsort(-splits.gain[chosen], kind="stable")]
            chosen = np.sort(by_gain[: max_leaves - len(self.leaves)])
        parents = self.open[chosen]
        children = len(self.feature) + np.arange(2 * len(chosen))
        self.feature[parents], self.cut[parents] = (
            splits.feature[chosen],
            splits.cut[chosen],
        )
        self.threshold[parents], self.left[parents] = (
            splits.threshold[chosen],
            children[::2],
        )

        child_sums = np.stack(
            [splits.left_sums[chosen], splits.sums[chosen] - splits.left_sums[chosen]],
            axis=1,
        )
        self.sums = np.concatenate(
            [self.sums, child_sums.reshape(-1, self.sums.shape[1])]
        )
        self.feature = np.append(self.feature, np.full(len(children), -1))
        self.cut = np.append(self.cut, np.full(len(children), _NO_SPLIT))
        self.threshold = np.append(self.threshold, np.zeros(len(children)))
        self.left = np.append(self.left, children)
        self.open, self.depth = children, self.depth + 1

    def to_tree(
        self, weight: float = 1.0, number: int = 0, offset: float = 0.0
    ) -> Tree:
        """Return the fitted tree, in which each node predicts its mean target plus ``offset``."""
        feature, left, right = np.where(
            self.feature < 0, -1, [self.feature, self.left, self.left + 1]
        ).astype(np.int32)
        return Tree(
            feature,
            self.threshold,
            left,
            right,
            self.means + offset,
            self.sums[:, 0].copy(),
            weight,
            number,
        )


def reshape_by_candidate(histogram: np.ndarray, n_bins: np.ndarray) -> np.ndarray:
    """Reshape a flat histogram to (statistics, nodes, candidates, bins), zero-padding candidates with fewer bins."""
    reshaped = np.zeros((len(histogram), *n_bins.shape, n_bins.max()))
    is_bin = np.arange(n_bins.max()) < n_bins[..., None]
    for padded, sums in zip(reshaped, histogram):
        padded[is_bin] = sums
    return reshaped


def best_splits(
    histogram: np.ndarray, candidates: np.ndarray, binning: Binning, min_leaf: int
) -> Splits:
    """Find the best split for each node, given a histogram from :func:`reshape_by_candidate`.

    Ties go to the first candidate, then the lowest cut.
    """
    nodes = np.arange(len(candidates))
    left = histogram.cumsum(axis=-1)
    gains = (_split_gains(left, min_leaf) * (histogram[0] > 0)).reshape(len(nodes), -1)
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)).argmax(
        axis=1
    )
    candidate, cut = np.divmod(best, histogram.shape[-1])
    feature = np.where(gains[nodes, best] > 0, candidates[nodes, candidate], -1)

    left_sums = left[:, nodes, candidate, cut].T
    sums = left[:, nodes, candidate, -1].T
    next_nonempty = (left[0, nodes, candidate] > left_sums[:, :1]).argmax(axis=1)
    return Splits(
        feature,
        cut,
        binning.thresholds(feature, cut, next_nonempty),
        gains[nodes, best],
        left_sums,
        sums,
    )


def _split_gains(left: np.ndarray, min_leaf: int) -> np.ndarray:
    """Compute the reduction in squared error from splitting after each bin, or 0 for invalid splits.

    ``left`` holds cumulative sums along the bin axis.
    """
    n_left, left_total = left[0], left[1]
    n_rows = n_left[..., -1:]
    total = left_total[..., -1:]
    n_right = n_rows - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left_total / n_left
        mean_diff = left_mean - (total - left_total) / n_right
        is_valid = (np.minimum(n_left, n_right) >= min_leaf) & (
            np.abs(mean_diff) > ROUNDING_TOLERANCE * np.abs(left_mean)
        )
        return np.where(is_valid, np.square(mean_diff) * n_left * n_right / n_rows, 0)
