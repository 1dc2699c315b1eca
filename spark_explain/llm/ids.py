"""Filter and deduplicate documents by id, shuffling the large text columns only when unavoidable."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols
from spark_explain.plans.layout import cut_lineage
from spark_explain.plans.lookup import MAX_BROADCAST_BYTES, table_bytes


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a flat DataFrame and add a broadcast hint if its measured size is within the broadcast limit."""
    materialized_df = cut_lineage(df)
    return (
        F.broadcast(materialized_df)
        if table_bytes(materialized_df) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def exclude_ids(docs: DataFrame, key: str, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose id is null or matches a ``doc_id`` in ``excluded_df``, preserving the input columns."""
    excluded_ids = materialize_for_join(excluded_df.select(col("doc_id").alias(key)))
    return (
        docs.filter(col(key).isNotNull())
        .join(excluded_ids, key, "left_anti")
        .select(*cols(docs.columns))
    )


def deduplicate_by_id(
    df: DataFrame, key: str, order: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Keep the first row per id and drop null ids. ``order`` maps the row, as a struct, to its sort expressions.

    An id-only scan checks for duplicates first. If there are any, each task keeps only its first row per id before
    the shuffle, so heavily duplicated ids do not cause skew.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(col(key).alias("id")).count().filter("count > 1").count() == 0:
        return df
    struct_df = df.select(col(key).alias("id"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(*order(col("row")))
    )
    return (
        struct_df.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select("row.*")
    )
