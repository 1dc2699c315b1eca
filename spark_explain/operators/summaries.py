"""Summary tables for histogram, joint distribution, density, regression and decision boundary plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions import metrics
from spark_explain.functions.columns import all_finite, col, cols, explode_range, stack
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.models.base import Model
from spark_explain.operators.scoring import classify
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, cut_lineage, deduplicate_with_counts

MIN_DENSITY = 1e-12
# The Gaussian kernel underflows to zero beyond this many bandwidths, so those grid points can safely be skipped.
KERNEL_RADIUS = 39


def _as_double(name: str, alias: str) -> Column:
    return col(name).cast("double").alias(alias)


def _bin_index(name: str, low: float, high: float, bins: int) -> Column:
    """Return the bin index. Values on an edge go to the upper bin despite rounding error; the last bin is closed."""
    if low == high:
        return F.lit(0).cast("long")
    return F.least(
        F.floor((col(name) - low) / ((high - low) / bins) + ZERO_TOLERANCE),
        F.lit(bins - 1),
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Compute counts and densities of finite values in equal-width bins from min to max, including empty bins."""
    finite_df = df.filter(all_finite([column])).select(_as_double(column, "value"))
    total, low, high = finite_df.agg(
        F.count("*"), F.zeroifnull(F.min("value")), F.zeroifnull(F.max("value"))
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    all_bins_df = df.sparkSession.range(bins if total else 0, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts_df = finite_df.select(
        _bin_index("value", low, high, bins).alias("bin_no"), F.lit(1).alias("n")
    ).union(all_bins_df)
    bin_width = (high - low) / bins
    return counts_df.groupBy("bin_no").agg(
        (low + col("bin_no") * bin_width).alias("bin_low"),
        (low + (col("bin_no") + 1) * bin_width).alias("bin_high"),
        F.sum("n").alias("n_rows"),
        (F.sum("n") / bin_width / total).alias("density"),
    )


def joint_distribution(
    df: DataFrame, by: Sequence[str], x: str, y: str, bins: int = 30
) -> DataFrame:
    """Compute per-group counts and shares for the non-empty ``joint`` cells and the ``x`` and ``y`` marginals.

    All groups use the same bins. Marginal rows have a bin index of -1 on the other axis.
    """
    finite_df = df.filter(all_finite([x, y])).select(
        *cols(by), _as_double(x, "_x"), _as_double(y, "_y")
    )
    x_low, x_high, y_low, y_high = finite_df.agg(
        F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")
    ).first()
    binned_df = finite_df.withColumns(
        {
            "_x": _bin_index("_x", x_low, x_high, bins),
            "_y": _bin_index("_y", y_low, y_high, bins),
        }
    )
    marginal_bin = F.lit(-1).cast("long")
    stack_rows = [
        (F.lit("joint"), "_x", "_y"),
        (F.lit("x"), "_x", marginal_bin),
        (F.lit("y"), marginal_bin, "_y"),
    ]
    # Each group has at most bins^2 cells, so the remaining aggregation fits in a single task.
    group_cols = cols([*by, "kind"])
    return (
        deduplicate_with_counts(binned_df, binned_df.columns)
        .select(*cols(by), stack(stack_rows, ["kind", "x_bin", "y_bin"]), COPIES)
        .repartition(*group_cols)
        .groupBy(*group_cols, "x_bin", "y_bin")
        .agg(F.sum(COPIES).alias("n_rows"))
        .withColumn(
            "share",
            col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*group_cols)),
        )
    )


def kernel_density(
    df: DataFrame, columns: Sequence[str], points: int = 200, cut: float = 3.0
) -> DataFrame:
    """Compute a Gaussian KDE of each column's finite values on a uniform grid, using Scott's bandwidth.

    The grid extends ``cut`` bandwidths beyond the data range; constant columns are omitted. Values are first
    deduplicated with counts, then evaluated only at the grid points within the kernel radius.
    """
    numeric_cols = [_as_double(name, name) for name in columns]
    values_df = df.unpivot([], numeric_cols, "variable", "value").filter(
        all_finite(["value"])
    )
    counts_df = cut_lineage(deduplicate_with_counts(values_df, values_df.columns))
    grids_df = _density_grids(counts_df, points, cut)

    value, bandwidth, start, step = cols(["value", "bandwidth", "start", "step"])
    first_index = F.greatest(
        F.floor((value - KERNEL_RADIUS * bandwidth - start) / step), F.lit(0)
    )
    last_index = F.least(
        F.ceil((value + KERNEL_RADIUS * bandwidth - start) / step), F.lit(points - 1)
    )
    grid_value = start + col("grid_no") * step
    distance = (grid_value - value) / bandwidth
    kernel_sums_df = (
        counts_df.join(F.broadcast(grids_df), "variable")
        .withColumn("grid_no", F.explode(F.sequence(first_index, last_index)))
        .groupBy("variable", "grid_no")
        .agg(F.sum(col(COPIES) * F.exp(-distance * distance / 2)).alias("mass"))
    )
    density = col("mass") / (col("n") * bandwidth * math.sqrt(math.tau))
    curves_df = grids_df.withColumn("grid_no", explode_range(points)).join(
        kernel_sums_df, ["variable", "grid_no"], "left"
    )
    return curves_df.select(
        "variable",
        "grid_no",
        grid_value.alias("grid_value"),
        bandwidth,
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _density_grids(counts_df: DataFrame, points: int, cut: float) -> DataFrame:
    """Return one row per non-constant variable with its count ``n``, ``bandwidth``, and grid ``start`` and ``step``."""
    value, frequency = col("value"), col(COPIES)
    means_df = counts_df.groupBy("variable").agg(
        (F.sum(frequency * value) / F.sum(frequency)).alias("mean")
    )
    deviation = value - col("mean")
    summary_df = (
        counts_df.join(F.broadcast(means_df), "variable")
        .groupBy("variable")
        .agg(
            F.sum(frequency),
            F.sum(frequency * deviation * deviation),
            F.min(value),
            F.max(value),
        )
    )
    grids = []
    for variable, n, sum_of_squares, low, high in summary_df.collect():
        if low < high:
            bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2
            step = (high - low + 2 * cut * bandwidth) / (points - 1)
            grids.append((variable, n, bandwidth, low - cut * bandwidth, step))
    schema = "variable string, n long, bandwidth double, start double, step double"
    return create_local_df(counts_df.sparkSession, grids, schema)


def pairwise_regression(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the least-squares line and correlation of each ordered column pair, on rows where all are finite."""
    numeric_cols = {name: col(name).cast("double") for name in columns}
    pairs = [
        (F.lit(a), F.lit(b), numeric_cols[a], numeric_cols[b])
        for a, b in combinations(columns, 2)
    ]
    regressions_df = (
        df.filter(all_finite(columns))
        .select(stack(pairs, ["a_name", "b_name", "a", "b"]))
        .groupBy("a_name", "b_name")
        .agg(
            F.count("*").alias("n_rows"),
            metrics.correlation("a", "b").alias("correlation"),
            F.array(*metrics.least_squares_line("a", "b")).alias("forward"),
            F.array(*metrics.least_squares_line("b", "a")).alias("backward"),
        )
    )
    ordered_pairs = stack(
        [("a_name", "b_name", "forward"), ("b_name", "a_name", "backward")],
        ["x_name", "y_name", "line"],
    )
    return regressions_df.select(ordered_pairs, "n_rows", "correlation").select(
        "x_name",
        "y_name",
        "n_rows",
        col("line")[0].alias("slope"),
        col("line")[1].alias("intercept"),
        "correlation",
    )


def predicted_vs_actual(
    df: DataFrame, label_col: str, prediction_col: str, top: int
) -> DataFrame:
    """Compute the row count and mean residual per pair of integer bins. Values from ``top`` up share one bin."""
    bins = (
        F.floor(F.least(col(name), F.lit(top))).alias(f"{name}_bin")
        for name in (label_col, prediction_col)
    )
    residual = col(label_col) - col(prediction_col)
    return df.groupBy(*bins).agg(
        F.count("*").alias("n_rows"), F.avg(residual).alias("mean_residual")
    )


def decision_grid(
    model: Model,
    df: DataFrame,
    by: Sequence[str],
    points: int = 100,
    margin: float = 1.0,
) -> DataFrame:
    """Apply a two-feature classifier to a uniform grid over each group's range, padded by ``margin``.

    The ``<feature>_step`` columns hold the zero-based grid indices.
    """
    if len(model.features) != 2:
        raise ValueError("A decision grid needs a model of two features.")
    bound_exprs = (
        F.array(F.min(col(name)) - margin, F.max(col(name)) + margin).alias(name)
        for name in model.features
    )
    bounds_df = (
        df.filter(all_finite(model.features))
        .groupBy(*cols(by))
        .agg(*bound_exprs, F.count("*").alias("_n"))
    )
    grid_df = bounds_df.filter("_n > 0")
    step_cols = [f"{name}_step" for name in model.features]
    for name, step_col in zip(model.features, step_cols):
        low, high = col(name)[0], col(name)[1]
        grid_df = grid_df.withColumn(step_col, explode_range(points)).withColumn(
            name, low + (high - low) * col(step_col) / (points - 1)
        )
    return classify(model, grid_df.select(*cols([*by, *step_cols, *model.features])))
