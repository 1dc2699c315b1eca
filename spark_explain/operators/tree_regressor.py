"""A regression tree estimator on raw columns that fits all cross-validation folds in shared passes.

Rows are stored once, dictionary-encoded as positions in each feature's distinct values. Each fold's ordinal codes
and imputed values then reduce to small lookup tables from these positions to its bins, so the number of scans is
independent of the number of folds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import finite_or_error
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.features import (
    ColumnTransform,
    MeanImpute,
    Ordinal,
    is_integral,
)
from spark_explain.operators.growth import Binning, TreeBuilder, Splits
from spark_explain.operators.regression_tree import fit_regression_tree
from spark_explain.operators.sampling import Folds
from spark_explain.operators.stages import FoldEstimator, FoldFits, Scorer
from spark_explain.plans.batches import Columns, to_arrays
from spark_explain.plans.blocks import Block, RowBlocks
from spark_explain.plans.bounded import collect_arrow_if_small, row_keys

# Maximum number of histogram cells per task across all folds, at 16 bytes each.
MAX_SHARED_CELLS = 1 << 22
DEFAULT_FILL = 0.0


class TreeRegressor(FoldEstimator):
    """Ordinal-encodes ``categories``, mean-imputes ``numbers``, and fits an exact regression tree on ``target``.

    Ties are broken by ascending feature name, then by lowest threshold. The fitted model takes raw columns as input.
    """

    def __init__(
        self,
        categories: Sequence[str],
        numbers: Sequence[str],
        target: str,
        max_depth: int,
    ):
        super().__init__()
        self.categories = set(categories)
        self.features = sorted([*categories, *numbers])
        self.target, self.max_depth = target, max_depth
        self.steps = [
            (
                Ordinal([name])
                if name in self.categories
                else MeanImpute([name], DEFAULT_FILL)
            )
            for name in self.features
        ]

    def _fit(self, df: DataFrame) -> Scorer:
        preprocessor = ColumnTransform(*self.steps).fit(df)
        tree = fit_regression_tree(
            preprocessor.transform(df), self.features, self.target, self.max_depth
        )
        return Scorer(replace(tree.model, inputs=preprocessor.inputs))

    def fit_folds(self, df: DataFrame, folds: Folds) -> FoldFits | None:
        """Fit all folds in two scans plus one pass per level. Return None if cardinality is too high for histograms."""
        features = self._raw_features(
            df, MAX_SHARED_CELLS // len(folds.fits) >> max(self.max_depth - 1, 0)
        )
        if features is None:
            return None
        n_features = len(features)
        fold_dtype = np.min_scalar_type(folds.k)

        def encode_block(columns: Columns) -> Block:
            return (
                _encode_positions(features, columns[:n_features]),
                np.array(columns[n_features:-1], fold_dtype),
                columns[-1],
            )

        input_cols = [
            *(feature.input.column() for feature in features),
            *folds.columns,
            finite_or_error(self.target),
        ]
        with RowBlocks(df, input_cols, encode_block) as blocks:
            trees = _init_fold_trees(blocks, features, folds)
            for _ in range(self.max_depth):
                if active_trees := [tree for tree in trees if len(tree.open)]:
                    _grow_level(blocks, active_trees)
        return FoldFits(
            [Scorer(tree.model()) for tree in trees], _predictions(features, trees)
        )

    def _raw_features(self, df: DataFrame, max_values: int) -> list[_RawFeature] | None:
        require_inputs(
            df,
            (
                Input(name, () if name in self.categories else None)
                for name in self.features
            ),
        )
        stack_rows = (
            (sql.literal(name), *step.cell_sql(name))
            for name, step in zip(self.features, self.steps)
        )
        distinct_table = collect_arrow_if_small(
            df.selectExpr(
                sql.stack(stack_rows, ["name", "level", "number"])
            ).distinct(),
            max_values,
        )
        if distinct_table is None:
            return None
        values_by_feature = {name: set() for name in self.features}
        for name, *row_values in row_keys(distinct_table, distinct_table.column_names):
            values_by_feature[name].update(
                value for value in row_values if value is not None
            )
        return [
            (
                _RawFeature(
                    Input(
                        name,
                        tuple(
                            sorted(
                                feature_values,
                                key=int if is_integral(df, name) else str,
                            )
                        ),
                    ),
                    range(len(feature_values)),
                )
                if name in self.categories
                else _RawFeature(Input(name), sorted(feature_values))
            )
            for name, feature_values in values_by_feature.items()
        ]


class _RawFeature:
    """The sorted distinct ``values`` of an ``input`` over the full table. Missing values use one extra, final position."""

    def __init__(self, model_input: Input, values: Sequence[float]):
        self.input = model_input
        self.values = np.array(values, float)
        self.n_positions = len(values) + 1

    def positions(self, column: np.ndarray) -> np.ndarray:
        return (
            column % self.n_positions
            if self.input.is_category
            else np.searchsorted(self.values, column)
        )

    def learn(self, counts: np.ndarray) -> tuple[Input, np.ndarray]:
        """Return the fitted input and its encoded value at each position, given training row counts per position."""
        seen_mask = counts[:-1] > 0
        if self.input.is_category:
            levels = tuple(
                level for level, is_seen in zip(self.input.levels, seen_mask) if is_seen
            )
            return (
                replace(self.input, levels=levels),
                np.append(seen_mask.cumsum() * seen_mask, 0) - 1.0,
            )
        fill_value = (
            float(np.average(self.values, weights=counts[:-1]))
            if seen_mask.any()
            else DEFAULT_FILL
        )
        return replace(self.input, fill=fill_value), np.append(self.values, fill_value)


class _FoldTree(TreeBuilder):
    """Tree builder for one ``(repeat, fold)``. Values found only in held-out rows form empty bins that splits ignore."""

    def __init__(
        self,
        fold_key: tuple[int, int],
        features: Sequence[_RawFeature],
        origin: float,
        *counts: np.ndarray,
    ):
        super().__init__(len(features))
        self.fit, self.origin = fold_key, origin
        self.inputs, self.encoded = zip(*map(_RawFeature.learn, features, counts))
        bin_values, self._bins = zip(
            *(np.unique(encoded, return_inverse=True) for encoded in self.encoded)
        )
        self.binning = Binning(
            [feature_values[:-1] for feature_values in bin_values], bin_values
        )

    def bins(self, positions: np.ndarray) -> np.ndarray:
        return np.array(
            [
                bin_lookup.take(indices)
                for bin_lookup, indices in zip(self._bins, positions)
            ]
        )

    def model(self) -> TreeEnsemble:
        return TreeEnsemble(self.inputs, (self.to_tree(offset=self.origin),))


def _encode_positions(features: Sequence[_RawFeature], columns: Columns) -> np.ndarray:
    dtype = np.min_scalar_type(max(feature.n_positions for feature in features))
    return np.array(
        [
            feature.positions(column)
            for feature, column in zip(features, columns, strict=True)
        ],
        dtype,
    )


def _training_rows(
    block: Block, fold_key: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    (positions, fold_ids, targets), (repeat, held_out_fold) = block, fold_key
    train_mask = fold_ids[repeat] != held_out_fold
    return positions.compress(train_mask, axis=1), targets.compress(train_mask)


def _init_fold_trees(
    blocks: RowBlocks, features: Sequence[_RawFeature], folds: Folds
) -> list[_FoldTree]:
    """Initialize all trees in one pass, computing each fold's encoding and target offset (its minimum training target)."""
    fold_keys = folds.fits

    def compute_block_stats(block: Block) -> Iterator[tuple[int, Block]]:
        for i, fold_key in enumerate(fold_keys):
            positions, targets = _training_rows(block, fold_key)
            if len(targets):
                counts = (
                    np.bincount(indices, minlength=feature.n_positions)
                    for feature, indices in zip(features, positions)
                )
                yield i, [targets.min(), *counts]

    def merge_stats(left: Block, right: Block) -> Block:
        return [min(left[0], right[0]), *map(np.add, left[1:], right[1:])]

    stats_by_fold = blocks.total_by_key(
        compute_block_stats, lambda _, stats: stats, len(fold_keys), merge_stats
    )
    if len(stats_by_fold) < len(fold_keys):
        raise ValueError("There are no rows to fit.")
    return [
        _FoldTree(fold_key, features, *stats_by_fold[i])
        for i, fold_key in enumerate(fold_keys)
    ]


def _grow_level(blocks: RowBlocks, trees: Sequence[_FoldTree]) -> None:
    def compute_histograms(block: Block) -> Iterator[tuple[int, Block]]:
        for tree_index, tree in enumerate(trees):
            positions, targets = _training_rows(block, tree.fit)
            bins = tree.bins(positions)
            statistics = [np.ones(len(targets)), targets - tree.origin]
            yield tree_index, [
                tree.histogram(bins, tree.route(bins), statistics, tree.binning.sizes)
            ]

    def find_best_splits(tree_index: int, sums: Block) -> Block:
        return trees[tree_index].best_splits(
            sums[0], trees[tree_index].binning, min_leaf=1
        )

    for tree_index, splits in blocks.total_by_key(
        compute_histograms, find_best_splits, len(trees)
    ).items():
        trees[tree_index].grow(Splits(*splits))


def _predictions(features: Sequence[_RawFeature], trees: Sequence[_FoldTree]) -> Column:
    fits = [(tree.model(), tree.encoded) for tree in trees]

    def predict(*arrays: pa.Array) -> pa.Array:
        positions = _encode_positions(features, to_arrays(arrays))
        predictions = np.column_stack(
            [
                model.predict(list(map(np.take, encoded, positions)))[0]
                for model, encoded in fits
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, predictions.size + 1, len(fits), np.int32), predictions.ravel()
        )

    return F.arrow_udf(predict, "array<double>")(
        *(feature.input.column() for feature in features)
    )
