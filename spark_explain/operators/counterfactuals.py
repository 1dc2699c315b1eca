"""Counterfactual search: small, plausible and diverse multi-feature changes that flip a tree classifier's prediction.

Spark first computes the observed values and their co-occurrence counts. Each row is then searched independently
over those values with a greedy search, falling back to an exhaustive search if that finds nothing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import (
    all_finite,
    col,
    finite_or_null,
    matching_names,
)
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.trees import TreeEnsemble
from spark_explain.plans.batches import (
    Columns,
    NewRows,
    distinct_values,
    double_schema,
    expand_batches,
    sum_batches,
)
from spark_explain.plans.bounded import TooLargeError

# Limits per search chunk: the number of rows, and the number of cells in its (row, bin) arrays.
SEARCH_ROWS, SEARCH_CELLS = 2048, 1 << 21
# Allow for floating-point error, since bounds and predictions sum the leaf values in different orders.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CounterfactualConfig:
    """Search settings. Features in ``fixed`` never change, and ``max_changes``, if set, limits how many others do.

    A changed value must co-occur with each of the row's other values at least ``min_lift`` times as often as
    expected under independence, with numeric features grouped into ``ranges`` equal-frequency ranges. Every pair
    of ranges and category levels is counted, so a model that distinguishes more than ``max_ranges`` is rejected.
    """

    per_row: int = 3
    max_changes: int | None = None
    fixed: tuple[str, ...] = ()
    min_lift: float = 0.1
    ranges: int = 5
    max_ranges: int = 2048


def search_counterfactuals(
    model: TreeEnsemble,
    df: DataFrame,
    key: str,
    search: CounterfactualConfig = CounterfactualConfig(),
) -> DataFrame:
    """Find up to ``per_row`` counterfactuals for each row that flip a binary tree classifier's predicted class.

    Results are numbered from 1 by ``distance``: 1 per changed categorical feature, plus each numeric change in
    mean absolute deviations. If greedy search finds none, exhaustive search returns the nearest plausible one.
    A row with no plausible counterfactual is returned once, unchanged and numbered 0.
    """
    require_inputs(df, model.inputs)
    choices = _SearchSpace.of(model, df, search)
    edit_cols = [f"edit_{i}" for i in range(len(model.inputs))]
    chunk_size = min(SEARCH_ROWS, max(1, SEARCH_CELLS // choices.starts[-1]))

    def search_batch(columns: Columns) -> Iterator[NewRows]:
        unique_indices, inverse = distinct_values(columns)
        unique_rows = np.column_stack(columns)[unique_indices]
        # Sort by bin, since rows with identical bins share predictions when searched in the same chunk.
        order = np.lexsort(model.bins(unique_rows.T))
        chunks = np.array_split(unique_rows[order], math.ceil(len(order) / chunk_size))
        results = np.concatenate(
            [_GreedySearch(model, choices, search, chunk).run() for chunk in chunks]
        )
        exact_search = _BranchAndBoundSearch(model, choices, search)
        for row_idx in np.flatnonzero(np.isnan(results[:, 0, 0])):
            results[row_idx, 0] = exact_search.nearest(unique_rows[order[row_idx]])
        inverse = order.argsort().take(inverse)
        scores = model.predict(columns)[0]
        for rank in range(search.per_row):
            has_result = np.isfinite(results[inverse, rank, 0])
            rows = np.flatnonzero(has_result | (rank == 0))
            result_arrays = (
                pa.array(values, mask=np.isnan(values))
                for values in results[inverse[rows], rank].T.copy()
            )
            yield rows, [(rank + 1) * has_result[rows], scores[rows], *result_arrays]

    schema = "counterfactual_no long, " + double_schema(
        ["prediction", "distance", "new_prediction", *edit_cols]
    )
    return expand_batches(
        df, [key, *model.features], model.input_columns(), search_batch, schema
    ).select(
        col(key),
        "counterfactual_no",
        "prediction",
        "new_prediction",
        "distance",
        matching_names(
            (col(edit).isNotNull(), name)
            for edit, name in zip(edit_cols, model.features)
        ).alias("changed"),
        *(
            _apply_edit(df, model_input, col(edit))
            for model_input, edit in zip(model.inputs, edit_cols)
        ),
    )


def _apply_edit(df: DataFrame, model_input: Input, edit: Column) -> Column:
    """Decode an edit to the feature's raw representation, falling back to the original value if the edit is null."""
    if model_input.is_category:
        level = F.get(F.lit(list(model_input.levels)), edit.cast("int")).cast(
            df.schema[model_input.feature].dataType
        )
        return F.coalesce(level, col(model_input.feature)).alias(model_input.feature)
    return F.coalesce(
        edit * model_input.spread + model_input.center,
        finite_or_null(model_input.feature),
    ).alias(model_input.feature)


def _resolve_max_changes(model: TreeEnsemble, search: CounterfactualConfig) -> int:
    return len(model.inputs) if search.max_changes is None else search.max_changes


def _bin_offsets(model: TreeEnsemble) -> np.ndarray:
    """Return each feature's start offset in the flattened bin array, followed by the total bin count."""
    return np.cumsum([0, *(len(thresholds) + 1 for thresholds in model.edges)])


def _compute_bin_stats(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Compute the min, max, count and mean of the inputs in each bin, excluding imputed and unknown values."""
    observed_cols = [
        F.when(
            (
                model_input.column() >= 0
                if model_input.is_category
                else all_finite([model_input.feature])
            ),
            model_input.column(),
        )
        for model_input in model.inputs
    ]
    offsets, edges = _bin_offsets(model), model.edges

    def count_values(columns: Columns) -> Iterator[NewRows]:
        for offset, thresholds, column in zip(offsets, edges, columns):
            values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
            yield None, [offset + np.searchsorted(thresholds, values), values, counts]

    counts_df = expand_batches(
        df, [], observed_cols, count_values, "slot long, value double, n long"
    )
    return counts_df.groupBy("slot").agg(
        F.min("value"), F.max("value"), F.sum("n"), F.expr("sum(n * value) / sum(n)")
    )


def _count_range_pairs(
    model: TreeEnsemble, df: DataFrame, bin_to_range: np.ndarray
) -> np.ndarray:
    """Compute the co-occurrence matrix of row counts for each pair of ranges."""
    offsets = _bin_offsets(model)
    n_ranges = bin_to_range.max() + 1

    def count_pairs(columns: Columns) -> np.ndarray:
        range_ids = np.array(
            [
                bin_to_range[offset + bins]
                for offset, bins in zip(offsets, model.bins(columns))
            ]
        )
        return sum(
            np.bincount(
                (left_ids * n_ranges + range_ids).ravel(), minlength=n_ranges * n_ranges
            )
            for left_ids in range_ids
        )

    return sum_batches(
        df, model.input_columns(), count_pairs, [n_ranges * n_ranges]
    ).reshape(n_ranges, n_ranges)


@dataclass(frozen=True, eq=False)
class _SearchSpace:
    """The flattened bins of all features, with their observed min, max and range, and a range compatibility matrix."""

    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    usable: np.ndarray
    ranges: np.ndarray
    goes_with: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(
        cls, model: TreeEnsemble, df: DataFrame, search: CounterfactualConfig
    ) -> _SearchSpace:
        offsets = _bin_offsets(model)
        low, high, counts, means = bin_stats = np.zeros((4, offsets[-1]))
        for bin_idx, *stats in _compute_bin_stats(model, df).collect():
            bin_stats[:, bin_idx] = stats

        # Group numeric bins into equal-frequency ranges; each categorical bin is its own range.
        bin_to_range = np.arange(offsets[-1])
        scales = np.ones(len(model.inputs))
        usable = counts > 0
        for feature_idx, model_input in enumerate(model.inputs):
            bin_slice = slice(offsets[feature_idx], offsets[feature_idx + 1])
            usable[bin_slice] &= model_input.feature not in search.fixed
            if not model_input.is_category and counts[bin_slice].any():
                frequencies = counts[bin_slice] / counts[bin_slice].sum()
                scales[feature_idx] = (
                    frequencies
                    @ np.abs(means[bin_slice] - frequencies @ means[bin_slice])
                    or 1.0
                )
                range_ids = (
                    (frequencies.cumsum() - frequencies / 2) * search.ranges
                ).astype(int)
                bin_to_range[bin_slice] = offsets[feature_idx] + np.searchsorted(
                    range_ids, range_ids
                )

        first_bins, bin_to_range = np.unique(bin_to_range, return_inverse=True)
        if len(first_bins) > search.max_ranges:
            raise TooLargeError(f"More than {search.max_ranges:,} ranges and levels.")
        pair_counts = _count_range_pairs(model, df, bin_to_range)
        range_to_feature = np.searchsorted(offsets, first_bins, side="right")
        marginals = np.diag(pair_counts)
        meets_min_lift = pair_counts * marginals.sum() / len(
            model.inputs
        ) >= search.min_lift * np.outer(marginals, marginals)
        return cls(
            offsets,
            low,
            high,
            usable,
            bin_to_range,
            meets_min_lift | (range_to_feature[:, None] == range_to_feature),
            scales,
        )

    def bins_of(self, feature_idx: int) -> slice:
        return slice(self.starts[feature_idx], self.starts[feature_idx + 1])


class _CandidateEdits(NamedTuple):
    """Edits to one feature, indexed by (row, bin): the nearest value in the bin, its distance and its score."""

    values: np.ndarray
    distances: np.ndarray
    scores: np.ndarray
    possible: np.ndarray


class _GreedySearch:
    """Greedy counterfactual search over a chunk of rows.

    Each step evaluates every usable bin of every free feature. A feature that can flip the prediction yields one
    counterfactual and is then frozen, which keeps the results diverse. Of the remaining edits, the one with
    the highest gain relative to its distance is applied before the next step.
    """

    def __init__(
        self,
        model: TreeEnsemble,
        choices: _SearchSpace,
        search: CounterfactualConfig,
        original: np.ndarray,
    ):
        self.model = model
        self.choices = choices
        self.search = search
        self.original = original
        n_rows, n_features = original.shape
        self.point = original.copy()
        self.spent = np.zeros(n_rows)
        self.score = model.predict(list(original.T))[0]
        self.positive = self.score > 0.5
        self.free = np.ones((n_rows, n_features), dtype=bool)
        # Holds [distance, new score, *edits], indexed by row and the feature that flipped its prediction.
        self.found = np.full(
            (n_rows, max(n_features, search.per_row), 2 + n_features), np.nan
        )

    def run(self) -> np.ndarray:
        """Return each row's nearest results in the ``found`` layout. NaN marks no result or an unchanged feature."""
        rows = np.arange(len(self.point))
        for _ in range(_resolve_max_changes(self.model, self.search)):
            if rows.size:
                rows = self._step(rows)
        nearest = np.argsort(self.found[:, :, 0], axis=1, kind="stable")[
            :, : self.search.per_row
        ]
        return np.take_along_axis(self.found, nearest[:, :, None], axis=1)

    def _step(self, rows: np.ndarray) -> np.ndarray:
        """Record counterfactuals one edit away, apply the best remaining edit, and return the rows still active."""
        best_edits = []
        for feature_idx, edits in enumerate(self._edits(rows)):
            self._record_flips(rows, feature_idx, edits)
            improvement = np.where(self.positive[rows, None], -1, 1) * (
                edits.scores - self.score[rows, None]
            )
            gains = np.where(
                edits.possible & self.free[rows, feature_idx, None],
                improvement / (1 + edits.distances),
                0,
            )
            best_idx = np.arange(len(rows)), gains.argmax(axis=1)
            best_edits.append(
                [
                    gains[best_idx],
                    edits.values[best_idx],
                    edits.distances[best_idx],
                    edits.scores[best_idx],
                ]
            )
        edits_by_feature = np.array(best_edits)
        best_feature = edits_by_feature[:, 0].argmax(axis=0)
        gain, value, distance, score = edits_by_feature[
            best_feature, :, np.arange(len(rows))
        ].T
        (
            self.point[rows, best_feature],
            self.free[rows, best_feature],
            self.score[rows],
        ) = (value, False, score)
        self.spent[rows] += distance
        return rows[
            (gain > 0)
            & (np.isfinite(self.found[rows, :, 0]).sum(axis=1) < self.search.per_row)
        ]

    def _edits(self, rows: np.ndarray) -> Iterator[_CandidateEdits]:
        choices = self.choices
        columns = list(self.point[rows].T)
        current_ranges = (
            choices.ranges[offset + bins]
            for offset, bins in zip(choices.starts, self.model.bins(columns))
        )
        compatible = np.logical_and.reduce(
            [choices.goes_with[range_ids] for range_ids in current_ranges]
        )
        plausible = choices.usable & compatible[:, choices.ranges]
        candidates = {
            i: choices.high[None, choices.bins_of(i)] for i in range(len(columns))
        }
        for feature_idx, (scores,) in self.model.predict_varied(
            columns, candidates
        ).items():
            bin_slice = choices.bins_of(feature_idx)
            column = columns[feature_idx][:, None]
            values = np.clip(column, choices.low[bin_slice], choices.high[bin_slice])
            deltas = np.abs(values - column)
            distances = (
                np.sign(deltas)
                if self.model.inputs[feature_idx].is_category
                else deltas / choices.scales[feature_idx]
            )
            yield _CandidateEdits(
                values,
                distances,
                scores,
                plausible[:, bin_slice]
                & self.free[rows, feature_idx, None]
                & (deltas > 0),
            )

    def _record_flips(
        self, rows: np.ndarray, feature_idx: int, edits: _CandidateEdits
    ) -> None:
        is_flip = edits.possible & ((edits.scores > 0.5) != self.positive[rows, None])
        flip_indices = np.flatnonzero(is_flip.any(axis=1))
        nearest = flip_indices, np.where(
            is_flip[flip_indices], edits.distances[flip_indices], np.inf
        ).argmin(axis=1)
        flipped_rows = rows[flip_indices]
        edited = self.point[flipped_rows]
        edited[:, feature_idx] = edits.values[nearest]
        edited[edited == self.original[flipped_rows]] = np.nan
        distance = self.spent[flipped_rows] + edits.distances[nearest]
        self.found[flipped_rows, feature_idx], self.free[flipped_rows, feature_idx] = (
            np.column_stack([distance, edits.scores[nearest], edited]),
            False,
        )


class _BranchAndBoundSearch:
    """Exact branch-and-bound counterfactual search, one row at a time.

    A region is a mask of the allowed bins of each feature. The nearest region is split until each feature has one
    bin left. A region is pruned if the sum of the best reachable leaf in each tree cannot flip the prediction.
    """

    def __init__(
        self, model: TreeEnsemble, choices: _SearchSpace, search: CounterfactualConfig
    ):
        self.model = model
        self.choices = choices
        self.most_changes = _resolve_max_changes(model, search)
        self.firsts = choices.starts[:-1]
        self.owners = np.repeat(np.arange(len(model.inputs)), np.diff(choices.starts))
        self.is_level = np.array(
            [model_input.is_category for model_input in model.inputs]
        )[self.owners]
        self.hopeless: set[bytes] = set()

    @cached_property
    def leaves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The start and exclusive end bins by (feature, leaf), the weighted leaf values and each tree's leaf offset."""
        trees = self.model.trees
        upper_edges = [np.append(thresholds, np.inf) for thresholds in self.model.edges]
        tree_leaves = [tree.leaves(len(upper_edges)) for tree in trees]
        start_bins, end_bins = (
            np.array(
                [
                    offset + np.searchsorted(edges, bound, side="right")
                    for offset, edges, bound in zip(self.firsts, upper_edges, bounds)
                ]
            )
            for bounds in (
                np.concatenate([leaves.low for leaves in tree_leaves]).T,
                np.concatenate([leaves.high for leaves in tree_leaves]).T,
            )
        )
        values = np.concatenate(
            [
                tree.weight * tree.value[leaves.nodes]
                for tree, leaves in zip(trees, tree_leaves)
            ]
        )
        return (
            start_bins,
            end_bins,
            values,
            np.cumsum([0, *(len(leaves.nodes) for leaves in tree_leaves[:-1])]),
        )

    def nearest(self, row: np.ndarray) -> np.ndarray:
        """Return the distance, new score and edits of the nearest counterfactual, or all NaN if none exists."""
        choices = self.choices
        original_bins = self.firsts + self.model.bins(row)
        values = np.clip(row[self.owners], choices.low, choices.high)
        values[original_bins] = row
        deltas = np.abs(values - row[self.owners])
        costs = np.where(
            self.is_level, np.sign(deltas), deltas / choices.scales[self.owners]
        )
        is_original = np.isin(np.arange(len(values)), original_bins)
        is_positive = self._score(row) > 0.5

        tiebreaker = count()
        heap = (
            []
            if original_bins.tobytes() in self.hopeless
            else [(0.0, next(tiebreaker), choices.usable | is_original)]
        )
        while heap:
            distance, _, region = heapq.heappop(heap)
            if np.count_nonzero(region) > len(row):
                for subregion in self._split(region, original_bins, is_original):
                    lower_bound = np.minimum.reduceat(
                        np.where(subregion, costs, np.inf), self.firsts
                    ).sum()
                    is_feasible = (
                        lower_bound < np.inf
                        and np.count_nonzero(~subregion[original_bins])
                        <= self.most_changes
                    )
                    if is_feasible and self._may_flip(subregion, is_positive):
                        heapq.heappush(
                            heap, (lower_bound, -next(tiebreaker), subregion)
                        )
            elif (
                self._is_plausible(region, is_original)
                and ((score := self._score(values[region])) > 0.5) != is_positive
            ):
                return np.array(
                    [distance, score, *np.where(is_original, np.nan, values)[region]]
                )
        self.hopeless.add(original_bins.tobytes())
        return np.full(2 + len(row), np.nan)

    def _score(self, point: np.ndarray) -> float:
        return self.model.predict(list(point[:, None, None])).item()

    def _is_plausible(self, bin_mask: np.ndarray, is_original: np.ndarray) -> bool:
        bin_to_range = self.choices.ranges
        return self.choices.goes_with[
            np.ix_(bin_to_range[bin_mask & ~is_original], bin_to_range[bin_mask])
        ].all()

    def _split(
        self, region: np.ndarray, original_bins: np.ndarray, is_original: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Bisect the unresolved feature with the fewest bins, pruning bins incompatible with every bin in a half."""
        n_bins = np.add.reduceat(region, self.firsts)
        bin_to_range = self.choices.ranges
        feature_idx = np.where(n_bins > 1, n_bins, len(region) + 1).argmin()
        bins = self.firsts[feature_idx] + np.flatnonzero(
            region[self.choices.bins_of(feature_idx)]
        )
        halves = bins[: len(bins) // 2], bins[len(bins) // 2 :]
        for included, excluded in (halves, halves[::-1]):
            subregion = region.copy()
            subregion[excluded] = False
            yield subregion & (
                self.choices.goes_with[bin_to_range[included]].any(axis=0)[bin_to_range]
                | is_original & subregion[original_bins[feature_idx]]
            )

    def _may_flip(self, region: np.ndarray, is_positive: bool) -> bool:
        start_bins, end_bins, values, tree_offsets = self.leaves
        prefix_sums = np.append(0, region.cumsum())
        sign = -1 if is_positive else 1
        reachable = (prefix_sums.take(end_bins) > prefix_sums.take(start_bins)).all(
            axis=0
        )
        return (
            np.maximum.reduceat(
                np.where(reachable, sign * values, -np.inf), tree_offsets
            ).sum()
            >= sign * 0.5 - ROUNDING_TOLERANCE
        )
