"""Shared helpers for operators that read text columns.

Operators select only the specified columns, which avoids name collisions with other input columns. Null text is treated
as an empty string. Operators with results keyed by id drop rows with a null id, since no result could refer to them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spark_explain.functions.columns import ColumnOrName, col
from spark_explain.plans.layout import spread


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(col(text), F.lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select the key and text columns as ``doc_id`` and ``text``, dropping rows with a null id."""
    df = docs.select(col(key).alias("doc_id"), text_or_empty(text).alias("text"))
    return spread(df.where("doc_id IS NOT NULL"), "doc_id")


def apply_arrow_udf(
    func: Callable, return_type: pa.DataType, *columns: Column
) -> Column:
    """Apply ``func`` to each row of ``columns``. Rows are transferred in Arrow batches and converted one at a time."""

    def apply(*batches: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*batches)],
            return_type,
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(*columns)
