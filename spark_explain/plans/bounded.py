"""Size-checked transfer of model-sized data, such as levels, sums and nodes, to and from the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooLargeError(ValueError):
    """Raised when data that is expected to be model-sized exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising rather than truncating if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"More than {limit:,} {description}.")
    return rows


def collect_arrow_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_arrow_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Like :func:`collect_bounded`, but return an Arrow table."""
    table = collect_arrow_if_small(df, limit)
    if table is None:
        raise TooLargeError(f"More than {limit:,} {description}.")
    return table


def row_keys(table: pa.Table, key_cols: Sequence[str]) -> list[tuple]:
    """Return the values of ``key_cols`` as one tuple per row."""
    return (
        list(zip(*(table[name].to_pylist() for name in key_cols)))
        if key_cols
        else [()] * table.num_rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, names=arrow_schema.names), spark_schema
    )
