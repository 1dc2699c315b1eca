"""Ordinal and one-hot encoding for categorical columns whose cardinality may grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import (
    NULL_LEVEL,
    col,
    cols,
    category_to_string,
    matching_names,
    stack,
)
from spark_explain.models.base import Input
from spark_explain.operators.features import is_integral
from spark_explain.plans.layout import cut_lineage
from spark_explain.plans.lookup import MAX_BROADCAST_BYTES, lookup, estimate_row_bytes
from spark_explain.plans.ordering import row_numbers

MAX_INLINE_LEVELS = 128


class Vocabulary:
    """The sorted training levels of categorical columns, backed by a checkpointed DataFrame.

    Small vocabularies are inlined, those within the broadcast limit are broadcast, and larger ones are ranked
    in slices and looked up with a salted join.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], null_level: str | None = None
    ):
        self._inputs = [Input(column, (), null_level) for column in columns]
        level_exprs = [
            (
                F.lit(i),
                (col(spec.feature) if is_integral(df, spec.feature) else F.lit(0)).cast(
                    "long"
                ),
                spec.raw(),
            )
            for i, spec in enumerate(self._inputs)
        ]
        levels_df = (
            df.select(stack(level_exprs, ["at", "number", "level"]))
            .filter("level IS NOT NULL")
            .distinct()
        )
        self._levels = cut_lineage(levels_df)
        column_stats = (
            self._levels.groupBy("at")
            .agg(F.count("*"), F.sum(estimate_row_bytes(levels_df)))
            .collect()
        )
        self._bytes = {i: size_bytes for i, _, size_bytes in column_stats}
        self.sizes = dict.fromkeys(columns, 0) | {
            columns[i]: count for i, count, _ in column_stats
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` with the index of each row's level, or -1 if the level is missing or unseen."""
        inline_indices = [
            i
            for i, spec in enumerate(self._inputs)
            if self.sizes[spec.feature] <= MAX_INLINE_LEVELS
        ]
        inline_levels = self._levels.filter(col("at").isin(inline_indices)).collect()
        inline_levels.sort(
            key=lambda row: (row.number is not None, row.number, row.level)
        )
        original_cols, code_cols = cols(df.columns), []
        for i, spec in enumerate(self._inputs):
            if i in inline_indices:
                code = replace(
                    spec,
                    levels=tuple(row.level for row in inline_levels if row.at == i),
                ).column()
            else:
                df = lookup(
                    df.withColumn("_level", spec.raw()),
                    self._codes(i),
                    ["_level"],
                    self._bytes[i],
                )
                code = F.coalesce(f"_code_{i}", F.lit(-1))
            code_cols.append(code.cast("long").alias(f"{spec.feature}_code"))
        return df.select(*original_cols, *code_cols)

    def _codes(self, column_idx: int) -> DataFrame:
        levels_df = self._levels.filter(col("at") == column_idx)
        order = ["number", "level"]
        if self._bytes[column_idx] <= MAX_BROADCAST_BYTES:
            ranked_df = levels_df.withColumn(
                "code",
                F.row_number().over(Window.partitionBy("at").orderBy(*order)) - 1,
            )
        else:
            ranked_df = row_numbers(levels_df, ["at"], order, "code")
        return ranked_df.select("level", "code").toDF("_level", f"_code_{column_idx}")


def sparse_one_hot(
    train: DataFrame, df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One-hot encode rows as arrays of indicator names, which scales to any cardinality.

    ``width`` is the number of indicators, ``active`` lists those set to 1, and ``unseen`` lists the columns
    whose level is absent from the training data. An unseen level is a row-level error and sets no indicator.
    """
    vocabulary = Vocabulary(train, columns, NULL_LEVEL)
    # Drop the first level of binary columns.
    n_dropped = {name: int(size == 2) for name, size in vocabulary.sizes.items()}
    n_indicators = sum(vocabulary.sizes.values()) - sum(n_dropped.values())
    codes = {name: col(f"{name}_code") for name in columns}
    active = (
        (code >= n_dropped[name], F.concat(F.lit(f"{name}_"), category_to_string(name)))
        for name, code in codes.items()
    )
    return vocabulary.encode(df).select(
        *cols(keep),
        F.lit(n_indicators).cast("long").alias("width"),
        matching_names(active).alias("active"),
        matching_names((code < 0, name) for name, code in codes.items()).alias(
            "unseen"
        ),
    )
