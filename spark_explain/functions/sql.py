"""SQL string builders for row validation rules and for expressions with one term per model feature or level.

A SQL string is sent to the JVM in one call, whereas the equivalent ``Column`` arithmetic would take hundreds.
Use :mod:`spark_explain.functions.columns` for expressions with a fixed structure.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

ZERO_TOLERANCE = 1e-9

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/?%@+-]*")


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces, backticks or a keyword."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a value, or a list of values, as an exact SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        # Hex-encode strings with special characters to bypass escaping and variable substitution.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, Integral):
        return f"({int(value)}L)"
    if isinstance(value, Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    return f"array({', '.join(map(literal, value))})"


def all_finite(names: Iterable[str]) -> str:
    """Build a predicate that all named columns are finite. NaN fails too, since Spark sorts it above infinity."""
    return (
        " AND ".join(f"abs({quote(name)}) < double('inf')" for name in names) or "TRUE"
    )


def finite_or_null(name: str) -> str:
    """Cast the named column to double, replacing NaN and infinity with null."""
    return f"IF({all_finite([name])}, double({quote(name)}), NULL)"


def add(terms: Iterable[str]) -> str:
    """Sum terms pairwise to keep the expression tree shallow, even with many terms."""
    terms = list(terms)
    if len(terms) <= 2:
        return f"({' + '.join(terms) or '0D'})"
    mid = len(terms) // 2
    return f"({add(terms[:mid])} + {add(terms[mid:])})"


def first_match(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"(CASE {branches} ELSE {otherwise} END)" if branches else otherwise


def stack(rows: Iterable[Sequence[str]], names: Sequence[str]) -> str:
    """Build a generator that expands one row into ``rows``, with output columns ``names``."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(map(quote, names))})"
