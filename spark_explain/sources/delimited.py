"""Parse comma-separated export lines and validate them against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import all_finite, col, cols, first_match
from spark_explain.sources.tables import CATEGORY, NUMBER, Field

# Export format: padding characters, comment and header prefixes, quote character, null markers and number syntax.
PADDING = " \t\r"
SKIP_PREFIXES = ("%", "@")
QUOTE = "'"
NULL_MARKERS = ("?", "")
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

OK = "ok"


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(PADDING))


def _unquote(text: Column) -> Column:
    length = F.length(text)
    is_quoted = text.startswith(QUOTE) & text.endswith(QUOTE) & (length > 1)
    return F.when(is_quoted, F.substring(text, F.lit(2), length - 2)).otherwise(text)


def _value_or_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_lines(lines_df: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Parse each data line into a ``status`` and one typed column per field (null unless the status is ``ok``).

    Blank, comment and header lines are skipped. Every comma is a delimiter, even inside quotes. The status reports
    the first failed validation check: ``field_count``, ``bad_number`` or ``bad_level``.
    """
    tokens = F.split(col(text), ",")
    for clean_fn in (_trim, _unquote, _value_or_null):
        tokens = F.transform(tokens, clean_fn)
    is_data_line = ~F.substring(_trim(col(text)), 1, 1).isin("", *SKIP_PREFIXES)
    raw_values = {field: F.get("_cells", i) for i, field in enumerate(fields)}
    typed_cols = {
        field.name: value.try_cast("double") if field.kind == NUMBER else value
        for field, value in raw_values.items()
    }

    error_conditions = [(F.size("_cells") != len(fields), "field_count")]
    error_conditions += [
        (~(value.rlike(NUMBER_PATTERN) & all_finite([field.name])), "bad_number")
        for field, value in raw_values.items()
        if field.kind == NUMBER
    ]
    error_conditions += [
        (value.isNotNull() & ~value.isin(list(field.levels)), "bad_level")
        for field, value in raw_values.items()
        if field.kind == CATEGORY
    ]
    is_valid = col("status") == OK
    return (
        lines_df.filter(is_data_line)
        .withColumn("_cells", tokens)
        .withColumns(typed_cols)
        .withColumn("status", first_match(error_conditions, OK))
        .select(
            *cols(lines_df.columns),
            "status",
            *(F.when(is_valid, col(name)).alias(name) for name in typed_cols),
        )
    )
