"""Skew-tolerant left join against a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spark_explain.functions.columns import col, cols
from spark_explain.plans.layout import shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
ROW_BYTES, CELL_BYTES = 32, 16


def join_null_safe(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named columns, treating null join keys as equal."""
    aliases = {name: f"_on_{i}" for i, name in enumerate(on)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates the broadcast size in bytes of each row of a flat table."""
    string_cols = cols(
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    )
    fixed_bytes = F.lit(ROW_BYTES + CELL_BYTES * len(table.columns))
    return sum(
        (F.zeroifnull(F.octet_length(column)) for column in string_cols), fixed_bytes
    )


def table_bytes(table: DataFrame) -> int:
    """Scan a flat table to estimate its broadcast size in bytes."""
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], size: int | None = None
) -> DataFrame:
    """Left join ``df`` to ``table``, which must be unique on the join keys ``on``.

    ``table`` must be materialized, as it is read twice unless its ``size`` in bytes is given. A small table is
    broadcast. A large one is replicated only for the (key, salt) pairs present in ``df``, which spreads hot keys
    across all tasks without inflating rare keys. Duplicate rows get the same salt, so deduplicate them first.
    """
    if size is None:
        size = table_bytes(table)
    if size <= MAX_BROADCAST_BYTES:
        return join_null_safe(df, F.broadcast(table), on)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*cols(df.columns)), F.lit(shuffle_partitions(df)))
    )
    salted_lookup_df = join_null_safe(
        salted_df.select(*cols(on), "_salt").distinct(), table, on
    )
    return join_null_safe(salted_df, salted_lookup_df, [*on, "_salt"]).drop("_salt")
