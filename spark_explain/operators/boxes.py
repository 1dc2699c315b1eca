"""Exact and approximate box plot statistics by group: quartiles, whiskers and outlier counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_explain.functions.columns import all_finite, col, cols
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.plans.batches import double_schema
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, cut_lineage, deduplicate_with_counts
from spark_explain.plans.lookup import (
    MAX_BROADCAST_BYTES,
    join_null_safe,
    lookup,
    table_bytes,
)
from spark_explain.plans.ordering import SLICE, group_quantiles, sliced_value_counts
from spark_explain.plans.selection import collect_group_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _inside_fences(
    value: Column, whisker: float | Column, tolerance: float = 0.0
) -> Column:
    q1, q3 = col("q1"), col("q3")
    scaled_iqr = (q3 - q1) * whisker
    return value.between(q1 - scaled_iqr - tolerance, q3 + scaled_iqr + tolerance)


def _box_aggregates(
    value: Column, weight: Column, whisker: float | Column
) -> list[Column]:
    """Build box plot aggregates for rows that include their group's quartiles. Whiskers never end inside the box."""
    is_inlier = _inside_fences(value, whisker, ZERO_TOLERANCE)
    return [
        F.sum(weight).alias("n_rows"),
        F.least(F.min(F.when(is_inlier, value)), F.max("q1")).alias("whisker_low"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.greatest(F.max(F.when(is_inlier, value)), F.max("q3")).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(weight)).alias("n_outliers"),
    ]


def box_stats(
    df: DataFrame, by: Sequence[str], value_col: str, whisker: float = 1.5
) -> DataFrame:
    """Compute exact box plot statistics over finite values, for any number and size of groups.

    Quartiles are joined back on group and slice, which spreads large groups across tasks and avoids join skew.
    """
    counts_df = sliced_value_counts(df.filter(all_finite([value_col])), by, value_col)
    quartiles_df = group_quantiles(counts_df, by, value_col, QUARTILES)
    slice_quartiles_df = quartiles_df.select(
        *cols(by), *QUARTILES, F.explode("slices").alias(SLICE)
    )
    joined_df = join_null_safe(counts_df, slice_quartiles_df, [*by, SLICE])
    return joined_df.groupBy(*cols(by)).agg(
        *_box_aggregates(col(value_col), col(COPIES), whisker)
    )


def few_group_box_stats(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    whisker: float = 1.5,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute :func:`box_stats` plus the ``mean`` for a few large groups, using a few scans and no sort."""
    finite_df = df.filter(all_finite([value_col]))
    weight = col(weight_col) if weight_col else F.lit(1)
    quartiles = collect_group_quantiles(
        finite_df, by, value_col, list(QUARTILES.values()), weight_col
    )
    schema = StructType(
        [
            *(df.schema[name] for name in by),
            *StructType.fromDDL(double_schema(QUARTILES)),
        ]
    )
    quartiles_df = create_local_df(
        df.sparkSession,
        [(*group, *values) for group, values in quartiles.items()],
        schema,
    )
    mean = F.sum(col(value_col) * weight) / F.sum(weight)
    joined_df = join_null_safe(finite_df, F.broadcast(quartiles_df), by)
    return joined_df.groupBy(*cols(by)).agg(
        mean.alias("mean"), *_box_aggregates(col(value_col), weight, whisker)
    )


def small_group_box_stats(
    df: DataFrame, by: Sequence[str], value_col: str, whisker: float | Column = 1.5
) -> DataFrame:
    """Compute :func:`box_stats` with a window, for groups known to be small, such as one value per refit."""
    window = Window.partitionBy(*cols(by))
    quartiles = {
        name: F.percentile(col(value_col), quantile).over(window)
        for name, quantile in QUARTILES.items()
    }
    with_quartiles_df = df.filter(all_finite([value_col])).withColumns(quartiles)
    return with_quartiles_df.groupBy(*cols(by)).agg(
        *_box_aggregates(col(value_col), F.lit(1), whisker)
    )


def approx_box_stats(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    whisker: float = 1.5,
    rank_error: float = 2e-4,
) -> DataFrame:
    """Compute approximate quartiles per group and ``feature``, and the exact count of values outside their fences."""
    numeric_cols = [col(name).cast("double").alias(name) for name in columns]
    group_cols = [*by, "feature"]
    long_df = df.unpivot(cols(by), numeric_cols, "feature", "value").filter(
        all_finite(["value"])
    )
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles_df = long_df.groupBy(*cols(group_cols)).agg(
        *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES))
    )
    quartiles_df = cut_lineage(quartiles_df)
    size_bytes = table_bytes(quartiles_df)
    # Deduplicate if the quartiles are too large to broadcast, or a large group's dominant value would skew the join.
    counts_df = long_df.withColumn(COPIES, F.lit(1))
    if size_bytes > MAX_BROADCAST_BYTES:
        counts_df = deduplicate_with_counts(long_df, long_df.columns)
    return (
        lookup(counts_df, quartiles_df, group_cols, size_bytes)
        .groupBy(*cols(group_cols))
        .agg(
            F.sum(COPIES).alias("n_values"),
            F.min("value").alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max("value").alias("max_value"),
            F.sum(
                F.when(_inside_fences(col("value"), whisker), 0).otherwise(col(COPIES))
            ).alias("n_outliers"),
        )
    )
