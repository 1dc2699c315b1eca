"""Validation rules that split a table into valid rows and rejected rows with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.sql import first_match, literal


@dataclass(frozen=True)
class RowValidator:
    """Validates rows. ``requirements`` maps each rejection reason to the SQL condition a valid row must satisfy."""

    requirements: Mapping[str, str]

    def __and__(self, other: RowValidator) -> RowValidator:
        return RowValidator({**self.requirements, **other.requirements})

    def passes(self) -> Column:
        """Return a predicate that is true for valid rows and false or null otherwise."""
        return F.expr(
            " AND ".join(f"({condition})" for condition in self.requirements.values())
        )

    def reason(self, otherwise: str | None = None) -> Column:
        """Return the rejection reason for the first failed requirement, or ``otherwise`` for valid rows."""
        failures = (
            (f"({condition}) IS NOT TRUE", literal(reason))
            for reason, condition in self.requirements.items()
        )
        return F.expr(first_match(failures, literal(otherwise)))

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy every requirement."""
        return df.filter(self.passes())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with a ``reason`` column."""
        return df.filter(~self.passes().eqNullSafe(True)).withColumn(
            "reason", self.reason()
        )
