"""Sufficient statistics for a least-squares fit, aggregated in one scan.

Sums are keyed by category level rather than by one-hot index. This avoids an initial scan to discover
the levels, and lets sums from folds or streaming batches be merged even if their levels differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import (
    NULL_LEVEL,
    cols,
    finite_or_error,
    category_to_string,
)
from spark_explain.models.base import Input
from spark_explain.models.linear import Link
from spark_explain.plans.bounded import TooLargeError, collect_arrow_bounded, row_keys
from spark_explain.plans.selection import Group

ORIGIN_SAMPLE_ROWS = 101

# Each moment table row aggregates the input rows matching a pair of levels, each keyed by (category index, level).
_FIRST = ("first", "first_level")
_SECOND = ("second", "second_level")
_ANY_LEVEL = (-1, "")


@dataclass(frozen=True)
class Regression:
    """Specifies a regression of the ``link``-transformed target on ``numbers`` and one-hot encoded ``categories``.

    The fit is dense, so exceeding ``max_width`` encoded features or ``max_level_pairs`` sums raises an error.
    """

    categories: Sequence[str]
    numbers: Sequence[str]
    target: str
    link: Link = Link.IDENTITY
    standardize: bool = False
    max_width: int = 2048
    max_level_pairs: int = 4_000_000

    def measures(self, origin: Sequence[float] | None = None) -> list[Column]:
        """Return the numeric features followed by the transformed target, minus ``origin`` if given."""
        values = [
            *map(finite_or_error, self.numbers),
            self.link.to_score(finite_or_error(self.target)),
        ]
        return (
            values
            if origin is None
            else [value - offset for value, offset in zip(values, origin, strict=True)]
        )

    def products(self) -> dict[str, tuple[int, int]]:
        """Map each sum column name to the indices of its two factors in ``[1, *numbers, target]``."""
        return {
            f"sum_{i}_{j}": (i, j)
            for i, j in combinations_with_replacement(range(len(self.numbers) + 2), 2)
        }


def estimate_origin(df: DataFrame, regression: Regression) -> list[float]:
    """Estimate an origin from the medians of a few rows.

    Shifting by any values near the data avoids catastrophic cancellation in sums of squares without changing the fit.
    """
    rows = df.select(regression.measures()).take(ORIGIN_SAMPLE_ROWS)
    return (
        np.median(rows, axis=0).tolist()
        if rows
        else [0.0] * (len(regression.numbers) + 1)
    )


def moment_table(
    df: DataFrame,
    regression: Regression,
    origin: Sequence[float],
    groups: Column | None = None,
) -> DataFrame:
    """Aggregate sums of products overall, per level and per pair of levels.

    ``groups`` is an optional generator expression that assigns each row to several groups. Rows are
    pre-aggregated by combination of levels, so only the aggregates are exploded into pairs.
    """
    levels = {
        f"level_{i}": category_to_string(name)
        for i, name in enumerate(regression.categories)
    }
    measures = {
        f"measure_{i}": value for i, value in enumerate(regression.measures(origin))
    }
    prepared_df = df.withColumns(levels | measures)
    group_cols = []
    if groups is not None:
        prepared_df = prepared_df.select(groups, *levels, *measures)
        group_cols = df.select(groups).columns
    factors = [F.lit(1.0), *cols(measures)]
    aggs = [
        F.sum(factors[i] * factors[j]).alias(name)
        for name, (i, j) in regression.products().items()
    ]
    sums_df = prepared_df.groupBy(*group_cols, *levels).agg(*aggs).filter("sum_0_0 > 0")

    level_keys = [
        tuple(map(repr, _ANY_LEVEL)),
        *((str(i), name) for i, name in enumerate(levels)),
    ]
    pairs = [
        level_keys[0] * 2,
        *(first + second for first, second in combinations(level_keys, 2)),
    ]
    return merge_moment_tables(
        sums_df.selectExpr(
            *group_cols, sql.stack(pairs, _FIRST + _SECOND), *regression.products()
        )
    )


def merge_moment_tables(df: DataFrame) -> DataFrame:
    """Sum a union of moment tables by key. The tables must share the same origin."""
    sum_cols = [name for name in df.columns if name.startswith("sum_")]
    key_cols = [name for name in df.columns if name not in sum_cols]
    return df.groupBy(*key_cols).sum(*sum_cols).toDF(*key_cols, *sum_cols)


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of ``[1, *numbers, target, *indicators]`` for each group."""

    regression: Regression
    origin: Sequence[float]
    levels: list[tuple[str, ...]]
    sums: dict[Group, np.ndarray]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        regression: Regression,
        groups: Column | None = None,
        origin: Sequence[float] | None = None,
    ) -> Moments:
        """Compute the moments of ``df``. Pass ``origin`` if sampling a few rows would trigger a shuffle."""
        origin = origin or estimate_origin(df, regression)
        return cls.from_table(
            moment_table(df, regression, origin, groups), regression, origin
        )

    @classmethod
    def from_table(
        cls, moments_df: DataFrame, regression: Regression, origin: Sequence[float]
    ) -> Moments:
        """Collect a :func:`moment_table`, whose size depends on category cardinality rather than row count."""
        table = collect_arrow_bounded(
            moments_df, regression.max_level_pairs, "pairs of levels"
        )
        level_keys = sorted(set(row_keys(table, _SECOND)))
        levels = [
            tuple(level for category, level in level_keys if category == i)
            for i in range(len(regression.categories))
        ]
        moments = cls(regression, origin, levels, {})
        if moments.width > regression.max_width:
            raise TooLargeError(
                f"More than {regression.max_width} features for a dense fit."
            )
        moments.sums.update(moments._matrices(table))
        return moments

    @property
    def target_position(self) -> int:
        return len(self.origin)

    @property
    def level_offsets(self) -> list[int]:
        """The start offset of each category's indicators, followed by the total width."""
        return np.cumsum([len(self.origin) + 1, *map(len, self.levels)]).tolist()

    @property
    def width(self) -> int:
        return self.level_offsets[-1]

    def indicator_positions(self) -> list[Column]:
        """Return one column per category with the matrix index of each row's level."""
        inputs = (
            Input(name, levels, NULL_LEVEL)
            for name, levels in zip(self.regression.categories, self.levels)
        )
        return [
            item.column().cast("int") + offset
            for item, offset in zip(inputs, self.level_offsets)
        ]

    def total(self, groups: Sequence[Group] = ((),)) -> np.ndarray:
        """Sum the matrices of ``groups``. The default selects the single group of an ungrouped table."""
        return sum(
            (self.sums[group] for group in groups if group in self.sums),
            np.zeros((self.width, self.width)),
        )

    def _matrices(self, table: pa.Table) -> dict[Group, np.ndarray]:
        """Build each group's symmetric matrix by filling the upper triangle from ``table`` and mirroring it."""
        positions = {_ANY_LEVEL: 0}
        for category, (levels, offset) in enumerate(
            zip(self.levels, self.level_offsets)
        ):
            positions |= {
                (category, level): position
                for position, level in enumerate(levels, offset)
            }
        first, second = (
            np.array([positions[key] for key in row_keys(table, side)], int)
            for side in (_FIRST, _SECOND)
        )
        group_keys = row_keys(
            table, table.column_names[: table.column_names.index(_FIRST[0])]
        )
        index_by_key = {key: idx for idx, key in enumerate(dict.fromkeys(group_keys))}
        group_idx = np.array([index_by_key[key] for key in group_keys], int)

        sums = np.zeros((len(index_by_key), self.width, self.width))
        is_total = second == 0
        is_marginal = (first == 0) & (second > 0)
        counts = table["sum_0_0"].to_numpy()
        sums[group_idx, first, second] = counts
        sums[group_idx[is_marginal], second[is_marginal], second[is_marginal]] = counts[
            is_marginal
        ]
        for name, (i, j) in self.regression.products().items():
            values = table[name].to_numpy()
            sums[group_idx[is_total], i, j] = values[is_total]
            if i == 0:
                sums[group_idx[is_marginal], j, second[is_marginal]] = values[
                    is_marginal
                ]
        return {
            key: np.triu(sums[idx]) + np.triu(sums[idx], 1).T
            for key, idx in index_by_key.items()
        }
