"""Read raw tables and validate their schemas against the declared fields."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from spark_explain.functions.columns import col, cols, finite_or_null
from spark_explain.plans.bounded import collect_bounded

NUMBER = "number"
CATEGORY = "category"
TEXT = "text"
FEATURE, TARGET = "feature", "target"
MAX_FIELDS = 100_000

_FIELDS_SCHEMA = "dataset string, field_no int, field_name string, field_kind string, field_role string, levels array<string>"
_TYPES_OF_KIND = {
    NUMBER: NumericType,
    CATEGORY: (StringType, IntegralType, BooleanType),
    TEXT: StringType,
}


@dataclass(frozen=True)
class Field:
    """A declared column. ``kind`` is number, category or text; ``role`` is feature, target or unused."""

    name: str
    kind: str
    role: str = FEATURE
    levels: tuple[str, ...] = ()

    def column(self) -> Column:
        """Return the column with role and kind metadata, replacing NaN and infinite numbers with null."""
        value = finite_or_null(self.name) if self.kind == NUMBER else col(self.name)
        return value.alias(self.name, metadata={"role": self.role, "kind": self.kind})


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema inferred from the files, so missing columns and type mismatches can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_fields(spark: SparkSession, data_dir: str) -> dict[str, list[Field]]:
    """Read the declared fields of each dataset, in declaration order."""
    fields_df = spark.read.schema(_FIELDS_SCHEMA).parquet(
        table_path(data_dir, "dataset_fields")
    )
    fields_by_dataset: dict[str, list[Field]] = {}
    for row in sorted(
        collect_bounded(fields_df, MAX_FIELDS, "declared fields"),
        key=lambda row: row.field_no,
    ):
        field = Field(row.field_name, row.field_kind, row.field_role, tuple(row.levels))
        fields_by_dataset.setdefault(row.dataset, []).append(field)
    return fields_by_dataset


def validate_fields(df: DataFrame, fields: Iterable[Field]) -> None:
    """Raise if a field is missing from the schema or its data type does not match its kind."""
    types = {column.name: column.dataType for column in df.schema}
    for field in fields:
        if field.name not in types:
            raise ValueError(f"The table has no column {field.name!r}.")
        if not isinstance(types[field.name], _TYPES_OF_KIND[field.kind]):
            raise TypeError(
                f"Column {field.name!r} is {types[field.name].simpleString()}, not a {field.kind}."
            )


def build_modelling_table(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Validate the schema and select the ``keep``, target and feature columns.

    Target and feature columns have non-finite numbers replaced with null and carry their role and kind as
    metadata, which Parquet preserves; see :func:`columns_with_role`.
    """
    validate_fields(df, fields)
    model_fields = (
        field for role in (TARGET, FEATURE) for field in fields if field.role == role
    )
    return df.select(*cols(keep), *(field.column() for field in model_fields))


def columns_with_role(
    df: DataFrame, role: str = FEATURE, kind: str | None = None
) -> list[str]:
    """List the columns of a :func:`build_modelling_table` result that match ``role`` and, if given, ``kind``."""
    return [
        column.name
        for column in df.schema
        if column.metadata.get("role") == role
        and kind in (None, column.metadata.get("kind"))
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """List the columns with a numeric Spark type. Intended for tables without declared fields."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
