"""Least-squares regression lines with bootstrap confidence bands."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_explain.functions import metrics
from spark_explain.functions.columns import all_finite, col, cols, explode_range, stack
from spark_explain.operators.bootstrap import draw_poisson_weights
from spark_explain.plans.batches import double_schema, to_arrays
from spark_explain.plans.bounded import collect_bounded, create_local_df
from spark_explain.plans.layout import (
    COPIES,
    deduplicate_with_counts,
    shuffle_partitions,
)
from spark_explain.plans.lookup import join_null_safe

BUCKET_ROWS = 16_384

# Sufficient statistics per resample: sums of the weight w times powers of the centred x and the residual r.
_SUMS = ("w", "wx", "wxx", "wr", "wxr")


def regression_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    n_points: int = 100,
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
    max_groups: int = 10_000,
) -> DataFrame:
    """Compute ``fitted``, ``band_low`` and ``band_high`` on a uniform grid over ``x`` for up to ``max_groups`` groups.

    Distinct points are hashed into small buckets, and each bucket computes partial sums for all resamples,
    which avoids replicating the table per resample. Groups with constant ``x`` produce no rows.
    """
    points_df = df.filter(all_finite([x, y])).select(
        *cols(by), col(x).cast("double").alias("_x"), col(y).cast("double").alias("_y")
    )
    lines_df = _fit_lines(points_df, by, max_groups)
    counts_df = deduplicate_with_counts(points_df, points_df.columns)
    if by:
        enriched_df = join_null_safe(counts_df, F.broadcast(lines_df), by, "inner")
    else:
        line = lines_df.first()
        line_cols = {
            field.name: F.lit(line and line[field.name]).cast(field.dataType)
            for field in lines_df.schema
        }
        enriched_df = counts_df.withColumns(line_cols).filter(col("_line").isNotNull())

    grid_x = col("_low") + (col("_high") - col("_low")) * col("grid_no") / (
        n_points - 1
    )
    fitted = (col("_intercept") + col("_slope") * grid_x).alias("fitted")
    fit_delta = col("_lift") + col("_tilt") * (grid_x - col("_middle"))
    quantiles = F.percentile(
        "_shift", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    )
    return (
        _refit_resamples(enriched_df, n_resamples, seed)
        .join(F.broadcast(lines_df), "_line")
        .withColumn("grid_no", explode_range(n_points))
        .select(
            *cols(by), "grid_no", grid_x.alias(x), fitted, fit_delta.alias("_shift")
        )
        .groupBy(*cols([*by, "grid_no", x, "fitted"]))
        .agg(
            (col("fitted") + quantiles[0]).alias("band_low"),
            (col("fitted") + quantiles[1]).alias("band_high"),
        )
    )


def pairwise_bands(
    df: DataFrame, columns: Sequence[str], n_points: int = 100, n_resamples: int = 1000
) -> DataFrame:
    """Compute a :func:`regression_band` over ``x`` for each ordered column pair, using rows where all are finite."""
    double_cols = {name: col(name).cast("double") for name in columns}
    pairs = [
        (F.lit(x), F.lit(y), double_cols[x], double_cols[y])
        for x, y in permutations(columns, 2)
    ]
    pairs_df = df.filter(all_finite(columns)).select(
        stack(pairs, ["x_name", "y_name", "x", "y"])
    )
    return regression_band(
        pairs_df, "x", "y", ["x_name", "y_name"], n_points, n_resamples
    )


def _fit_lines(df: DataFrame, by: Sequence[str], max_groups: int) -> DataFrame:
    """Return a local DataFrame of each group's fitted line, x range and row count, with an ID in ``_line``."""
    slope, intercept = metrics.least_squares_line("_x", "_y")
    summary_df = df.groupBy(*cols(by)).agg(
        F.count("*").alias("_n"),
        F.min("_x").alias("_low"),
        F.max("_x").alias("_high"),
        F.avg("_x").alias("_middle"),
        slope.alias("_slope"),
        intercept.alias("_intercept"),
    )
    lines = sorted(
        collect_bounded(summary_df.filter("_low < _high"), max_groups, "groups"),
        key=repr,
    )
    schema = StructType([*summary_df.schema]).add("_line", "long")
    return create_local_df(
        df.sparkSession, [(*row, i) for i, row in enumerate(lines)], schema
    )


def _refit_resamples(df: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Refit each line on every bootstrap resample.

    ``_lift`` is the change in the fitted value at the mean of x, and ``_tilt`` is the change in slope.
    """
    bucketed_df = df.select(
        "_line",
        F.pmod(F.xxhash64("_x", "_y"), F.ceil(col("_n") / BUCKET_ROWS)).alias("bucket"),
        "_x",
        "_y",
        (col("_x") - col("_middle")).alias("offset"),
        (col("_y") - col("_intercept") - col("_slope") * col("_x")).alias("residual"),
        COPIES,
    )

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        line_id = bucket["_line"][0].as_py()
        bucket_id = bucket["bucket"][0].as_py()
        points = bucket.sort_by([("_x", "ascending"), ("_y", "ascending")]).select(
            ["offset", "residual", COPIES]
        )
        sums = _resample_sums(
            *to_arrays(points.columns),
            n_resamples,
            np.random.default_rng([seed, line_id, bucket_id]),
        )
        return pa.table(
            {
                "_line": np.full(n_resamples, line_id),
                "resample": np.arange(n_resamples),
                **dict(zip(_SUMS, sums)),
            }
        )

    w, wx, wxx, wr, wxr = map(F.sum, _SUMS)
    slope_delta = F.try_divide(w * wxr - wx * wr, w * wxx - wx * wx)
    return (
        bucketed_df.repartition(shuffle_partitions(df), "_line", "bucket")
        .groupBy("_line", "bucket")
        .applyInArrow(
            resample_bucket, f"_line long, resample long, {double_schema(_SUMS)}"
        )
        .groupBy("_line", "resample")
        .agg(
            slope_delta.alias("_tilt"),
            F.try_divide(wr - slope_delta * wx, w).alias("_lift"),
        )
    )


def _resample_sums(
    x: np.ndarray,
    residual: np.ndarray,
    counts: np.ndarray,
    n_resamples: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the ``_SUMS`` of each resample, where ``counts`` is the number of rows per distinct point."""
    terms = np.array([np.ones_like(x), x, x * x, residual, x * residual])
    return sum(
        terms[:, point_idx] @ weights
        for point_idx, weights in draw_poisson_weights(counts, n_resamples, rng)
    )
