"""Summaries of Shapley values for bar, box, waterfall, force and beeswarm plots.

Each record's contributions are stored as columns of a single row, so sorting and accumulating them needs no window
function or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions import metrics, sql
from spark_explain.functions.columns import (
    ColumnOrName,
    col,
    cols,
    category_to_string,
    matching_names,
    zero_if_negligible,
    stack,
)
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.models.base import Model, require_inputs
from spark_explain.operators.boxes import few_group_box_stats
from spark_explain.operators.explanation import Background, Explanation
from spark_explain.operators.ranking import rank_features
from spark_explain.operators.shapley import (
    explain,
    fits_single_tree_pass,
    tree_contributions,
)
from spark_explain.plans.layout import cut_lineage, run_concurrently
from spark_explain.plans.lookup import lookup
from spark_explain.plans.selection import column_quantiles

OTHER = "other"
# Maximum rounding error allowed between a score and its reconstruction from contributions.
ADDITIVITY_TOLERANCE = 1e-6


def _sort_by_magnitude(
    features: Sequence[str], magnitudes: Sequence[str], contributions: Sequence[str]
) -> Column:
    """Build an array of ``(minus_size, feature, phi)`` sorted by descending magnitude.

    Equal or negligible magnitudes are ordered by feature name.
    """
    entries = (
        f"struct(-greatest({magnitude}, {sql.literal(ZERO_TOLERANCE)}) AS minus_size, {name} AS feature, {phi} AS phi)"
        for name, magnitude, phi in zip(
            map(sql.literal, features), magnitudes, contributions, strict=True
        )
    )
    return F.sort_array(F.array(*map(F.expr, entries)))


def _rank_contributions(explanation: Explanation) -> DataFrame:
    """Select ``keep``, ``base_value``, the explained ``_output`` and each row's sorted contributions as ``_ranked``."""
    ranked = _sort_by_magnitude(
        explanation.features,
        [f"abs({phi})" for phi in explanation.phi],
        explanation.phi,
    )
    return explanation.frame.select(
        *cols(explanation.keep),
        "base_value",
        explanation.output().alias("_output"),
        ranked.alias("_ranked"),
    )


def _explode_top_contributions(explanation: Explanation, top_n: int) -> DataFrame:
    """Explode each row's ``top_n`` largest contributions into rows of ``_place``, ``feature`` and ``phi``.

    Every output row also has all of them as ``_phi_<place>`` columns, so running totals need no window function.
    """
    phi_exprs = (f"_ranked[{i}].phi AS _phi_{i}" for i in range(top_n))
    explode_expr = F.posexplode(F.slice("_ranked", 1, top_n)).alias("_place", "_entry")
    exploded_df = (
        _rank_contributions(explanation)
        .selectExpr("*", *phi_exprs)
        .select("*", explode_expr)
    )
    return exploded_df.select("*", "_entry.feature", "_entry.phi")


def mean_contributions(explanation: Explanation, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``mean_phi`` and ``mean_abs_phi`` per group and feature.

    Features are ranked by descending ``mean_abs_phi``. This is a single aggregation with one row per group, so it
    also supports streaming DataFrames.
    """
    weight = sql.quote(explanation.copies) if explanation.copies else "1"
    sums_df = explanation.frame.groupBy(*cols(by)).agg(
        F.expr(f"zeroifnull(sum({weight})) AS n_rows"),
        *(F.expr(f"sum({weight} * {phi}) AS signed_{phi}") for phi in explanation.phi),
        *(
            F.expr(f"sum({weight} * abs({phi})) AS size_{phi}")
            for phi in explanation.phi
        ),
    )
    abs_means, means = (
        [f"{prefix}_{phi} / n_rows" for phi in explanation.phi]
        for prefix in ("size", "signed")
    )
    explode_expr = F.posexplode(
        _sort_by_magnitude(explanation.features, abs_means, means)
    ).alias("_place", "_entry")
    entry = col("_entry")
    magnitude = -entry["minus_size"]
    return sums_df.select(*cols(by), "n_rows", explode_expr).select(
        *cols(by),
        "_entry.feature",
        "n_rows",
        zero_if_negligible(entry["phi"]).alias("mean_phi"),
        F.when(magnitude > ZERO_TOLERANCE, magnitude)
        .otherwise(0.0)
        .alias("mean_abs_phi"),
        (col("_place") + 1).cast("long").alias("feature_rank"),
    )


def abs_distribution(explanation: Explanation, whisker: float) -> DataFrame:
    """Compute exact box plot statistics of each feature's absolute contributions, ranked by ascending mean."""
    explode_expr = F.posexplode(F.array(*explanation.phi)).alias("_at", "_phi")
    abs_df = (
        explanation.stored()
        .frame.select("*", explode_expr)
        .withColumn("_size", zero_if_negligible(F.abs("_phi")))
    )
    stats_df = few_group_box_stats(
        abs_df, ["_at"], "_size", whisker, explanation.copies
    ).select(
        F.get(F.lit(explanation.features), "_at").alias("feature"),
        col("mean").alias("mean_abs_phi"),
        *cols(["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
    )
    return rank_features(stats_df, "mean_abs_phi")


def waterfall(explanation: Explanation, steps: int = 10) -> DataFrame:
    """Return each row's waterfall steps between the base value and the output, by descending magnitude.

    If there are more features than ``steps``, the smallest contributions are summed into a last step named ``other``.
    """
    n_steps = min(steps, len(explanation.features))
    preceding_sum = F.expr(
        sql.add(f"IF({i} < _place, _phi_{i}, 0D)" for i in range(n_steps))
    )
    step_no = (col("_place") + 1).cast("long")
    base = col("base_value")
    end = col("end_value")
    is_merged = (step_no == steps) & (len(explanation.features) > steps)
    steps_df = _explode_top_contributions(explanation, n_steps).withColumn(
        "end_value", col("_output") - preceding_sum
    )
    return steps_df.select(
        *cols(explanation.keep),
        step_no.alias("step_no"),
        F.when(is_merged, OTHER).otherwise(col("feature")).alias("term"),
        zero_if_negligible(F.when(is_merged, end - base).otherwise(col("phi"))).alias(
            "phi"
        ),
        F.when(is_merged, base).otherwise(end - col("phi")).alias("start_value"),
        end,
    )


def force_segments(explanation: Explanation) -> DataFrame:
    """Return each row's ``up`` and ``down`` force plot segments, stacked outwards from the output, largest first."""
    positions = range(len(explanation.features))
    phi = col("phi")
    is_preceding = [f"{i} < _place AND (_phi_{i} > 0) = (phi > 0)" for i in positions]
    n_preceding = F.expr(sql.add(f"IF({is_preceding[i]}, 1L, 0L)" for i in positions))
    preceding_sum = F.expr(
        sql.add(f"IF({is_preceding[i]}, _phi_{i}, 0D)" for i in positions)
    )
    nonzero_df = _explode_top_contributions(explanation, len(positions)).filter(
        F.abs(phi) > ZERO_TOLERANCE
    )
    return nonzero_df.select(
        *cols(explanation.keep),
        "feature",
        F.when(phi > 0, "up").otherwise("down").alias("direction"),
        (n_preceding + 1).alias("segment_no"),
        phi,
        (col("_output") - preceding_sum).alias("inner_edge"),
    ).withColumn("outer_edge", col("inner_edge") - phi)


def beeswarm(explanation: Explanation, summary: Explanation | None = None) -> DataFrame:
    """Return each contribution with its feature's rank and its input scaled between the 5th and 95th percentiles.

    Ranks and percentiles need several passes over a materialized explanation. To materialize less data, pass the
    ``explain_distinct`` result for the same rows as ``summary``.
    """
    materialized = (summary or explanation).stored()
    ranks, bounds = run_concurrently(
        materialized.frame.sparkSession,
        lambda: dict(
            mean_contributions(materialized).select("feature", "feature_rank").collect()
        ),
        lambda: column_quantiles(
            materialized.frame, materialized.values, (0.05, 0.95), materialized.copies
        ),
    )
    stack_rows = []
    for feature, phi, value in zip(
        explanation.features, explanation.phi, explanation.values
    ):
        stack_rows.append(
            [
                phi,
                value,
                *map(
                    sql.literal,
                    (feature, ranks[feature], *bounds.get(value, (0.0, 0.0))),
                ),
            ]
        )
    unpivot_expr = F.expr(
        sql.stack(
            stack_rows, ["phi", "_value", "feature", "feature_rank", "_low", "_high"]
        )
    )
    scaled = F.try_divide(col("_value") - col("_low"), col("_high") - col("_low"))
    long_df = (explanation if summary else materialized).frame.select(
        *cols(explanation.keep), unpivot_expr
    )
    return long_df.select(
        *cols(explanation.keep),
        "feature",
        zero_if_negligible("phi").alias("phi"),
        F.when(scaled < 0, 0.0)
        .when(scaled > 1, 1.0)
        .otherwise(scaled)
        .alias("scaled_value"),
        "feature_rank",
    )


def check_additivity(explanation: Explanation, prediction_col: str) -> DataFrame:
    """Check that each row's base value and contributions sum to the passthrough column ``prediction_col``."""
    up, down = (
        F.expr(sql.add(f"{func}({phi}, 0D)" for phi in explanation.phi))
        for func in ("greatest", "least")
    )
    components_df = explanation.frame.select(
        *cols(explanation.keep),
        "base_value",
        zero_if_negligible(up).alias("phi_up"),
        zero_if_negligible(down).alias("phi_down"),
    )
    rebuilt_df = components_df.withColumn(
        "rebuilt", col("base_value") + col("phi_up") + col("phi_down")
    )
    return rebuilt_df.withColumn(
        "adds_up", metrics.abs_error("rebuilt", prediction_col) <= ZERO_TOLERANCE
    )


def top_feature(explanation: Explanation) -> DataFrame:
    """Return each row's largest contribution by magnitude and its feature, breaking ties by feature name."""
    top = col("_ranked")[0]
    return _rank_contributions(explanation).select(
        *cols(explanation.keep),
        top["feature"].alias("top_feature"),
        top["phi"].alias("top_phi"),
    )


def compare_attributions(
    df: DataFrame,
    keep: Sequence[str],
    first: tuple[Model, Background | None],
    second: tuple[Model, Background | None],
) -> DataFrame:
    """Return ``(keep, feature, phi_first, phi_second)`` for two models or methods with the same features.

    No join is needed. Where possible, tree models share a single map over the rows, and so use one Python worker per
    task. Otherwise the second explanation is computed on the output of the first.
    """
    (first_model, first_background), (second_model, second_background) = first, second
    if first_model.features != second_model.features:
        raise ValueError("The two models have different features.")
    phi_cols = [
        [f"_{side}_phi_{i}" for i in range(len(first_model.inputs))]
        for side in ("first", "second")
    ]
    if fits_single_tree_pass(*first) and fits_single_tree_pass(*second):
        combined_df = tree_contributions(
            [first, second], df, keep, [*phi_cols[0], *phi_cols[1]]
        )
    else:
        first_result = explain(
            first_model,
            df,
            list(dict.fromkeys([*keep, *second_model.features])),
            first_background,
        )
        first_df = first_result.frame.withColumnsRenamed(
            dict(zip(first_result.phi, phi_cols[0]))
        )
        second_result = explain(
            second_model, first_df, [*keep, *phi_cols[0]], second_background
        )
        combined_df = second_result.frame.withColumnsRenamed(
            dict(zip(second_result.phi, phi_cols[1]))
        )
    stack_rows = list(zip(map(F.lit, first_model.features), *phi_cols))
    return combined_df.select(
        *cols(keep), stack(stack_rows, ["feature", "phi_first", "phi_second"])
    )


def summarize_disagreement(
    comparison_df: DataFrame, first_name: str, second_name: str
) -> DataFrame:
    """Aggregate the output of :func:`compare_attributions` by feature.

    Returns each side's mean magnitude as ``mean_abs_<name>``, plus the mean and maximum absolute difference.
    """
    abs_diff = F.abs(col("phi_first") - col("phi_second"))
    return comparison_df.groupBy("feature").agg(
        F.avg(F.abs("phi_first")).alias(f"mean_abs_{first_name}"),
        F.avg(F.abs("phi_second")).alias(f"mean_abs_{second_name}"),
        F.avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def audit_feature_levels(
    explanation: Explanation, features: Sequence[str], label: ColumnOrName
) -> DataFrame:
    """Compute the mean output, feature contribution and error for each level of the given features.

    The explanation must keep the raw ``features`` and the columns that ``label`` references. Rows with a null label
    are excluded from the error.
    """
    phi_by_feature = dict(zip(explanation.features, explanation.phi))
    stack_rows = [
        (F.lit(feature), category_to_string(feature), phi_by_feature[feature])
        for feature in features
    ]
    labeled_df = explanation.frame.withColumns(
        {"_output": explanation.output(), "_truth": col(label)}
    )
    return (
        labeled_df.select(
            stack(stack_rows, ["feature", "level_name", "phi"]), "_output", "_truth"
        )
        .groupBy("feature", "level_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("_output").alias("mean_prediction"),
            zero_if_negligible(F.avg("phi")).alias("mean_phi"),
            zero_if_negligible(F.avg(F.abs("phi"))).alias("mean_abs_phi"),
            metrics.mean_abs_error("_truth", "_output").alias("mae"),
        )
    )


def find_largest_errors(
    model: Model, df: DataFrame, key: str, by: Sequence[str], label: str, size: int
) -> DataFrame:
    """Return the ``size`` rows with the largest errors per group, with ``prediction`` and a 1-based ``error_rank``.

    Spark applies the per-group limit within each task before the shuffle, so skewed groups are not a problem.
    """
    error_window = Window.partitionBy(*cols(by)).orderBy(
        metrics.abs_error(label, "prediction").desc(), col(key)
    )
    ranked_df = model.transform(df).withColumn(
        "error_rank", F.row_number().over(error_window)
    )
    return ranked_df.filter(col("error_rank") <= size).withColumn(
        "error_rank", col("error_rank").cast("long")
    )


def find_extreme_rows(
    model: Model, df: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return the rows with the ``highest`` and ``lowest`` ``score`` per group, tagged in the ``extreme`` column.

    Scores that differ only by rounding are tied, and the row with the smallest key is selected. One scan finds each
    group's extremes and a second finds the matching rows, so no group is shuffled into a single task.
    """
    require_inputs(df, model.inputs)
    row_cols = [
        name for name in dict.fromkeys([key, *model.features]) if name not in by
    ]
    score = col("score")
    scored_df = df.select(*cols(by), *cols(row_cols), model.score().alias("score"))
    bounds_df = cut_lineage(
        scored_df.groupBy(*cols(by)).agg(
            F.max(score).alias("_highest"), F.min(score).alias("_lowest")
        )
    )
    matches = matching_names(
        (F.abs(score - col(f"_{name}")) <= ZERO_TOLERANCE, name)
        for name in ("highest", "lowest")
    )
    candidates_df = lookup(scored_df, bounds_df, by).withColumn(
        "extreme", F.explode(matches)
    )
    min_key_row = F.min(F.struct(*cols(row_cols), score)).alias("_row")
    return (
        candidates_df.groupBy(*cols(by), "extreme")
        .agg(min_key_row)
        .select(*cols(by), "extreme", "_row.*")
    )


def extreme_waterfalls(
    model: Model, df: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Build a :func:`waterfall` with one step per feature for each row from :func:`find_extreme_rows`.

    Supports linear and tree models, and uses all of ``df`` as the background. Raises ``ArithmeticError`` if the base
    value and contributions do not sum to a row's ``score``.
    """
    id_cols = [*by, "extreme", key]
    explanation = explain(
        model,
        find_extreme_rows(model, df, key, by),
        [*id_cols, "score"],
        Background(df),
    ).stored()
    (max_error,) = explanation.frame.agg(
        F.max(metrics.abs_error("score", explanation.output()))
    ).first()
    if max_error is not None and not max_error < ADDITIVITY_TOLERANCE:
        raise ArithmeticError(f"Contributions miss a score by {max_error}.")
    steps_df = waterfall(explanation, len(model.inputs)).withColumnRenamed(
        "term", "feature"
    )
    return steps_df.select(
        *cols(id_cols), "step_no", "feature", "phi", "start_value", "end_value", "score"
    )
