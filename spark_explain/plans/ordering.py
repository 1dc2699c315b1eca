"""Running totals, ranks and quantiles that scale to any number and size of groups.

A window partitioned by group processes each group in a single task. To avoid that, rows are first
range-partitioned into evenly sized slices. Each slice gets a seed row that aggregates the preceding
slices, and the window then runs per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols
from spark_explain.plans.layout import COPIES, cut_lineage, deduplicate_with_counts

SLICE = "_slice"

_IS_ROW = "_is_row"


def slice_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as the slice ID. ``order_by`` must have no hot keys.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    """
    return cut_lineage(
        df.repartitionByRange(*cols(order_by)).withColumn(SLICE, F.spark_partition_id())
    )


def _preceding_rows_window(by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*cols(by))
        .orderBy(*cols(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_running_aggregates(
    seeds_df: DataFrame,
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` computed over the seed row and the preceding rows within each slice."""
    seeded_df = sliced_df.withColumn(_IS_ROW, F.lit(True)).unionByName(
        seeds_df.withColumn(_IS_ROW, F.lit(False)), allowMissingColumns=True
    )
    window = _preceding_rows_window([*by, SLICE], [_IS_ROW, *order_by])
    running_df = seeded_df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return running_df.filter(_IS_ROW).drop(_IS_ROW)


def running_totals(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over the group's preceding rows) and ``<weight>_total`` (the group total)."""
    sum_exprs = {weight: F.sum(col(weight)) for weight in weights}
    slice_totals_df = sliced_df.groupBy(*cols(by), SLICE).agg(
        *(expr.alias(weight) for weight, expr in sum_exprs.items())
    )
    preceding_window = _preceding_rows_window(by, [SLICE])
    group_window = Window.partitionBy(*cols(by))
    seeds_df = slice_totals_df.withColumns(
        {
            weight: F.zeroifnull(expr.over(preceding_window))
            for weight, expr in sum_exprs.items()
        }
        | {
            f"{weight}_total": expr.over(group_window)
            for weight, expr in sum_exprs.items()
        }
    )
    running_exprs = {f"{weight}_before": expr for weight, expr in sum_exprs.items()}
    total_exprs = {
        f"{weight}_total": F.max(col(f"{weight}_total")) for weight in weights
    }
    return _add_running_aggregates(
        seeds_df, sliced_df, by, order_by, running_exprs | total_exprs
    )


def running_max(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the group's preceding rows as column ``name``."""
    max_expr = F.max(col(value))
    slice_max_df = sliced_df.groupBy(*cols(by), SLICE).agg(max_expr.alias(value))
    seeds_df = slice_max_df.withColumn(
        value, max_expr.over(_preceding_rows_window(by, [SLICE]))
    )
    return _add_running_aggregates(seeds_df, sliced_df, by, order_by, {name: max_expr})


def row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by ``order_by``, which must have no ties."""
    sliced_df = slice_by_range(df, [*by, *order_by]).withColumn("_one", F.lit(1))
    return running_totals(sliced_df, by, order_by, ["_one"]).select(
        *cols(df.columns), col("_one_before").alias(name)
    )


def sliced_value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count each group's non-null values as ``n_copies``, then slice. Counting first avoids skew from ties."""
    return slice_by_range(
        deduplicate_with_counts(df.filter(col(value).isNotNull()), [*by, value]),
        [*by, value],
    )


def group_quantiles(
    counts_df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles from :func:`sliced_value_counts`, one row per group.

    Also returns ``n_rows`` and ``slices``, the IDs of the slices that contain the group.
    """
    cumulative_count = col(f"{COPIES}_before") + col(COPIES)
    last_rank = col(f"{COPIES}_total") - 1

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(cumulative_count > rank, col(value)))

    def interpolate_quantile(probability: float) -> Column:
        position = last_rank * float(probability)
        low = value_at_rank(F.floor(position))
        high = value_at_rank(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    ranked_df = running_totals(counts_df, by, [value], [COPIES])
    return ranked_df.groupBy(*cols(by)).agg(
        F.sum(COPIES).alias("n_rows"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.sequence(F.min(SLICE), F.max(SLICE)).alias("slices"),
    )
