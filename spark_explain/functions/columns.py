"""Column helpers for missing values, categories and reshaping. Each accepts columns or column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.sql import ZERO_TOLERANCE

ColumnOrName = Column | str

NULL_LEVEL = "nan"


def col(column: ColumnOrName) -> Column:
    """Reference a column by its exact name, treating dots and backticks as literal characters."""
    return F.expr(sql.quote(column)) if isinstance(column, str) else column


def cols(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`col` to each column."""
    return [col(column) for column in columns]


def all_finite(names: Iterable[str]) -> Column:
    """Check that none of the named columns is null, NaN or infinite."""
    return F.expr(sql.all_finite(names))


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinity with null."""
    return F.expr(sql.finite_or_null(name))


def finite_or_error(name: str) -> Column:
    """Cast a required column to double. Missing values fail the job so that a fit cannot silently skip them."""
    return F.coalesce(finite_or_null(name), F.raise_error(f"{name} is missing."))


def category_to_string(column: ColumnOrName) -> Column:
    """Cast a categorical column to string, treating null as its own level."""
    return F.coalesce(col(column).cast("string"), F.lit(NULL_LEVEL))


def zero_if_negligible(column: ColumnOrName) -> Column:
    """Replace near-zero values with zero so that floating-point error does not affect signs or ordering."""
    column = col(column)
    return F.when(F.abs(column) < ZERO_TOLERANCE, 0.0).otherwise(column)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def matching_names(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return an array of names from the ``(condition, name)`` pairs that match. Names must be non-empty."""
    return F.array_remove(
        F.array(*(F.when(condition, name).otherwise("") for condition, name in cases)),
        "",
    )


def stack(rows: Sequence[Sequence[ColumnOrName]], names: Sequence[str]) -> Column:
    """Build a generator that expands one row into ``rows``, like ``unpivot`` with multiple value columns."""
    return F.stack(
        F.lit(len(rows)), *(col(cell) for row in rows for cell in row)
    ).alias(*names)


def explode_range(size: int) -> Column:
    """Generate one row for each BIGINT from 0 to ``size - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1)))
