"""Apply classifiers to DataFrames, and score predictions overall and by group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols, stack
from spark_explain.functions.metrics import abs_error
from spark_explain.models.base import Model, require_inputs
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES
from spark_explain.plans.ordering import group_quantiles, sliced_value_counts
from spark_explain.plans.selection import order_statistics

OVERALL = "all"


def classify(model: Model, df: DataFrame) -> DataFrame:
    """Add ``predicted``, the most probable class (the first on a tie), and its ``probability``."""
    require_inputs(df, model.inputs)
    scores = {f"_score_{i}": model.score(i) for i in range(model.n_outputs)}
    odds = {
        f"_odds_{i}": value for i, value in enumerate(model.class_odds(cols(scores)))
    }
    odds_array = F.array(*odds)
    max_odds = F.array_max(odds_array)
    predicted = F.element_at(
        F.lit(list(model.classes)), F.array_position(odds_array, max_odds).cast("int")
    )
    return (
        df.withColumns(scores)
        .withColumns(odds)
        .select(
            *cols(df.columns),
            predicted.alias("predicted"),
            (max_odds / sum(cols(odds))).alias("probability"),
        )
    )


def predict_with_models(
    models: Mapping[object, Model], df: DataFrame, keep: Sequence[str], label: str
) -> DataFrame:
    """Apply all models in a single scan, returning one row per input row and model.

    The output has the ``keep`` columns, the model name in the column named by ``label``, and ``prediction``.
    """
    predictions = []
    for i, (name, model) in enumerate(models.items()):
        df = model.transform(df, f"_prediction_{i}")
        predictions.append((F.lit(name), f"_prediction_{i}"))
    return df.select(*cols(keep), stack(predictions, [label, "prediction"]))


def aggregate_with_total(
    df: DataFrame, group_col: str, scope: str, *aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute aggregates for each value of ``group_col`` and for all rows, in one pass.

    The ``scope`` column holds the ``scope`` argument or ``all``, which distinguishes a null group from the total.
    """
    keys = [*within, group_col]
    scope_label = (
        F.when(F.grouping(col(group_col)) == 1, OVERALL).otherwise(scope).alias("scope")
    )
    totals_df = df.groupingSets([cols(keys), cols(within)], *cols(keys)).agg(
        scope_label, *aggs
    )
    return totals_df.select(
        *cols([*within, "scope", group_col]), *cols(totals_df.columns[len(keys) + 1 :])
    )


def median_abs_error(
    df: DataFrame, group_col: str, scope: str, target_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median_error`` per group and overall.

    The output has the same layout as :func:`aggregate_with_total`. Groups may be of any size.
    """
    errors_df = df.select(
        col(group_col), abs_error(target_col, prediction_col).alias("_error")
    )
    counts_df = sliced_value_counts(errors_df, [group_col], "_error")
    medians_df = group_quantiles(
        counts_df, [group_col], "_error", {"median_error": 0.5}
    ).drop("slices")
    medians_df = medians_df.select(F.lit(scope).alias("scope"), "*")

    def get_median_ranks(sizes: dict[tuple, int]) -> dict[tuple, list[int]]:
        return {key: [(size - 1) // 2, size // 2] for key, size in sizes.items()}

    sizes, middle_values = order_statistics(
        counts_df, [], "_error", get_median_ranks, weight=COPIES
    )
    overall_rows = [
        (OVERALL, size, sum(middle_values.values()) / len(middle_values))
        for size in sizes.values()
    ]
    schema = "scope string, n_rows long, median_error double"
    return medians_df.unionByName(
        create_local_df(df.sparkSession, overall_rows, schema), allowMissingColumns=True
    )
