"""Data quality profiling of tables against their declared fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import col
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, deduplicate_with_counts
from spark_explain.sources.tables import CATEGORY, NUMBER, Field, validate_fields


def _unpivot_fields(
    df: DataFrame, fields: Sequence[Field], first_field_no: int
) -> DataFrame:
    """Unpivot to one ``(field_no, number, text)`` row per cell. Missing values have null ``number`` and ``text``."""
    field_exprs = (
        (
            (str(field_no), sql.finite_or_null(field.name), "string(NULL)")
            if field.kind == NUMBER
            else (str(field_no), "double(NULL)", f"string({sql.quote(field.name)})")
        )
        for field_no, field in enumerate(fields, first_field_no)
    )
    return df.selectExpr(sql.stack(field_exprs, ["field_no", "number", "text"]))


def profile_fields(
    tables: Mapping[str, tuple[DataFrame, Sequence[Field]]],
) -> DataFrame:
    """Count rows, missing values, distinct values and rows with an undeclared level for each dataset and field.

    Values are pre-aggregated before the shuffle, so even a heavily skewed value shuffles only one row per task.
    """
    unpivoted_dfs, field_rows = [], []
    for dataset, (df, fields) in tables.items():
        validate_fields(df, fields)
        unpivoted_dfs.append(_unpivot_fields(df, fields, len(field_rows)))
        for field in fields:
            field_rows.append(
                (
                    len(field_rows),
                    dataset,
                    field.name,
                    field.levels if field.kind == CATEGORY else None,
                )
            )
    schema = "field_no int, dataset string, field_name string, levels array<string>"
    fields_df = create_local_df(unpivoted_dfs[0].sparkSession, field_rows, schema)

    value_counts_df = deduplicate_with_counts(
        reduce(DataFrame.union, unpivoted_dfs), ["field_no", "number", "text"]
    )
    is_missing = col("number").isNull() & col("text").isNull()
    stats_df = (
        value_counts_df.join(F.broadcast(fields_df), "field_no")
        .groupBy("field_no")
        .agg(
            F.sum(COPIES).alias("n_rows"),
            F.sum(F.when(is_missing, col(COPIES))).alias("n_missing"),
            F.count_if(~is_missing).alias("n_distinct"),
            F.sum(F.when(~F.array_contains("levels", col("text")), col(COPIES))).alias(
                "n_undeclared"
            ),
        )
    )
    return (
        fields_df.join(stats_df, "field_no", "left")
        .drop("field_no", "levels")
        .fillna(0)
    )
