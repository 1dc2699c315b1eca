"""Exact order statistics for a few large groups, without sorting or shuffling their rows.

Each scan builds a fine-grained histogram and keeps the buckets that contain a target rank. The next
scan subdivides only those buckets. Millions of rows take two scans, and trillions take three or four.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_explain.functions import sql
from spark_explain.functions.columns import ColumnOrName, col, cols
from spark_explain.plans.batches import to_arrays
from spark_explain.plans.bounded import collect_arrow_bounded, create_local_df, row_keys
from spark_explain.plans.lookup import join_null_safe

Group = tuple

MAX_BUCKETS = 500_000


def by_magnitude(value: Column) -> Column:
    """Map any double to a log-scale bucket. Bucket IDs increase with the value, in steps of under 1%."""
    return F.zeroifnull(
        F.sign(value).cast("long") * F.floor((F.log(F.abs(value)) + 746) * 128)
    )


def by_leading_bits(value: Column) -> Column:
    """Map a 64-bit hash to one of 1,024 equal-width buckets."""
    return F.shiftright(value, 54)


class _Bracket(NamedTuple):
    """A group's values in ``[low, high]``, covering the ranks in ``[start, end)``.

    All of the values fall in the same ``bucket`` of the initial scan.
    """

    group: Group
    bucket: int
    low: float
    high: float
    start: int
    end: int


class _Buckets(NamedTuple):
    """A histogram of consecutive non-empty buckets; ``ends`` holds their cumulative counts."""

    ends: np.ndarray
    numbers: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def around(self, group: Group, rank: int, offset: int = 0) -> _Bracket:
        """Return the bucket containing ``rank``, given ``offset`` values before the first bucket."""
        idx = np.searchsorted(self.ends, rank - offset, side="right")
        start = offset + int(self.ends[idx - 1] if idx else 0)
        end = offset + int(self.ends[idx])
        return _Bracket(
            group,
            self.numbers[idx].item(),
            self.lows[idx].item(),
            self.highs[idx].item(),
            start,
            end,
        )

    def crowded(self, group: Group, n_bins: int) -> list[_Bracket]:
        """Return the buckets with multiple distinct values and more than ``1 / n_bins`` of the total count."""
        is_oversized = np.diff(self.ends, prepend=0) > self.ends[-1] / n_bins
        return [
            self.around(group, end - 1)
            for end in self.ends[is_oversized & (self.lows < self.highs)]
        ]

    def gaps(self, offset: int = 0) -> np.ndarray:
        """Return one row per gap between adjacent buckets: the cumulative count below it and its midpoint."""
        return np.column_stack(
            [offset + self.ends[:-1], self.highs[:-1] / 2 + self.lows[1:] / 2]
        )


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    select_ranks: Callable[[dict[Group, int]], Mapping[Group, Iterable[int]]],
    weight: str | None = None,
    bucket: Callable[[Column], Column] = by_magnitude,
) -> tuple[dict[Group, int], dict[tuple[Group, int], float]]:
    """Return each group's size and its ``value`` at the selected zero-based ranks.

    ``select_ranks`` maps group sizes to target ranks. Each row counts ``weight`` times, and nulls are ignored.
    """
    bucketed_df = _assign_buckets(df, by, value, weight, bucket)
    histograms = _count_buckets(bucketed_df, by, col("_bucket"))
    sizes = {group: int(buckets.ends[-1]) for group, buckets in histograms.items()}
    pending = {
        (rank, histograms[group].around(group, rank))
        for group, ranks in select_ranks(sizes).items()
        for rank in ranks
    }
    resolved = {}
    while pending:
        unresolved = defaultdict(list)
        for rank, bracket in pending:
            if rank == bracket.start or bracket.low == bracket.high:
                resolved[bracket.group, rank] = bracket.low
            elif rank == bracket.end - 1:
                resolved[bracket.group, rank] = bracket.high
            else:
                unresolved[bracket].append(rank)
        refined_histograms = (
            _subdivide(bucketed_df, by, list(unresolved)) if unresolved else {}
        )
        pending = {
            (rank, buckets.around(bracket.group, rank, bracket.start))
            for bracket, buckets in refined_histograms.items()
            for rank in unresolved[bracket]
        }
    return sizes, resolved


def equal_frequency_cuts(
    df: DataFrame, by: Sequence[str], value: ColumnOrName, n_bins: int
) -> dict[Group, np.ndarray]:
    """Return ascending cut points for at most ``n_bins`` roughly equal-frequency bins per group, in one or two scans.

    Each cut point is the midpoint of two adjacent values. All rows are counted exactly, so unlike with
    sampling or sketches, no outlier is missed and the result does not depend on row order.
    """
    bucketed_df = _assign_buckets(df, by, value, None, by_magnitude)
    histograms = _count_buckets(bucketed_df, by, col("_bucket"))
    gaps = {group: [buckets.gaps()] for group, buckets in histograms.items()}
    if oversized := [
        bracket
        for group, buckets in histograms.items()
        for bracket in buckets.crowded(group, n_bins)
    ]:
        for bracket, buckets in _subdivide(bucketed_df, by, oversized).items():
            gaps[bracket.group].append(buckets.gaps(bracket.start))

    def select_cuts(group: Group) -> np.ndarray:
        ranks, midpoints = np.sort(np.concatenate(gaps[group]), axis=0).T
        if len(midpoints) < n_bins:
            return midpoints
        target_ranks = histograms[group].ends[-1] * np.arange(1, n_bins) / n_bins
        return np.unique(
            midpoints.take(np.searchsorted(ranks, target_ranks), mode="clip")
        )

    return {group: select_cuts(group) for group in histograms}


def _assign_buckets(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    weight: str | None,
    bucket: Callable[[Column], Column],
) -> DataFrame:
    return (
        df.select(
            *cols(by),
            col(value).alias("_value"),
            (col(weight) if weight else F.lit(1)).alias("_weight"),
        )
        .filter("_value IS NOT NULL")
        .withColumn("_bucket", bucket(col("_value")))
    )


def _count_buckets(
    df: DataFrame, by: Sequence[str], bucket: Column
) -> dict[Group, _Buckets]:
    counts_df = df.groupBy(*cols(by), bucket.alias("_part")).agg(
        F.sum("_weight").alias("_size"),
        F.max("_bucket").alias("_number"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
    )
    table = collect_arrow_bounded(
        counts_df, MAX_BUCKETS, "buckets; there are too many groups"
    ).sort_by("_least")
    group_indices = defaultdict(list)
    for row_idx, group in enumerate(row_keys(table, by)):
        group_indices[group].append(row_idx)
    sizes, bucket_ids, lows, highs = to_arrays(table.columns[-4:])
    return {
        group: _Buckets(sizes[idx].cumsum(), bucket_ids[idx], lows[idx], highs[idx])
        for group, idx in group_indices.items()
    }


def _subdivide(
    df: DataFrame, by: Sequence[str], brackets: Sequence[_Bracket]
) -> dict[_Bracket, _Buckets]:
    """Split each bracket in one scan, into equal-width buckets or, when few values remain, one per distinct value."""
    join_keys = [*by, "_bucket"]
    dtype = df.schema["_value"].dataType
    schema = (
        StructType([df.schema[name] for name in join_keys])
        .add("_low", dtype)
        .add("_high", dtype)
        .add("_no", "long")
    )
    bounds = [
        (*bracket.group, bracket.bucket, bracket.low, bracket.high, idx)
        for idx, bracket in enumerate(brackets)
    ]
    value, low, high = cols(["_value", "_low", "_high"])
    joined_df = join_null_safe(
        df,
        F.broadcast(create_local_df(df.sparkSession, bounds, schema)),
        join_keys,
        "inner",
    )
    if sum(bracket.end - bracket.start for bracket in brackets) <= MAX_BUCKETS:
        sub_bucket = value
    else:
        sub_bucket = F.floor(
            (value - low) / (high - low) * max(MAX_BUCKETS // len(brackets) - 1, 1)
        )
    histograms = _count_buckets(
        joined_df.filter(value.between(low, high)), ["_no"], sub_bucket
    )
    return {brackets[idx]: buckets for (idx,), buckets in histograms.items()}


def collect_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[Group, list[float]]:
    """Collect exact, linearly interpolated quantiles of ``value`` for each group with a non-null value."""

    def get_bounding_ranks(sizes: dict[Group, int]) -> dict[Group, list[int]]:
        return {
            group: [
                round_fn(p * (size - 1))
                for p in probabilities
                for round_fn in (math.floor, math.ceil)
            ]
            for group, size in sizes.items()
        }

    sizes, values = order_statistics(df, by, value, get_bounding_ranks, weight)

    def interpolate(group: Group, position: float) -> float:
        low = values[group, math.floor(position)]
        high = values[group, math.ceil(position)]
        return low + (high - low) * (position - math.floor(position))

    return {
        group: [interpolate(group, p * (size - 1)) for p in probabilities]
        for group, size in sizes.items()
    }


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float]]:
    """Collect exact quantiles of each column's finite values, omitting columns that have none."""
    if not columns:
        return {}
    unpivot_expr = sql.stack(
        ((str(idx), sql.finite_or_null(name)) for idx, name in enumerate(columns)),
        ["_at", "_cell"],
    )
    quantiles_by_index = collect_group_quantiles(
        df.selectExpr("*", unpivot_expr), ["_at"], "_cell", probabilities, weight
    )
    return {columns[idx]: quantiles for (idx,), quantiles in quantiles_by_index.items()}
