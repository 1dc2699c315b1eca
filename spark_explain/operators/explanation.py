"""Inputs and outputs of the Shapley methods: the background dataset and the table of feature contributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import keyed, sql
from spark_explain.functions.columns import col, cols, zero_if_negligible
from spark_explain.models.base import Model, require_inputs
from spark_explain.operators.sampling import BACKGROUND_ROWS, sample_by_hash
from spark_explain.plans.batches import (
    Columns,
    double_schema,
    select_arguments,
    to_arrays,
)
from spark_explain.plans.bounded import collect_arrow_if_small
from spark_explain.plans.layout import cut_lineage

MAX_LOCAL_BACKGROUND = 2000


class Method(StrEnum):
    """Algorithms for computing Shapley values. See ``shapley.choose_method`` for which ones a model supports."""

    LINEAR = "linear"
    INTERVENTIONAL = "interventional"
    TREE_PATH = "tree_path_dependent"
    EXACT = "exact"
    SAMPLED = "sampled"


@dataclass(frozen=True)
class Background:
    """Reference rows that supply values for masked features, optionally weighted by the ``weight`` column.

    All rows are used. Subsampling changes the Shapley values, so it must be requested explicitly with :meth:`sample`.
    """

    rows: DataFrame
    weight: str | None = None

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        size: int = BACKGROUND_ROWS,
    ) -> Background:
        """Draw a deterministic sample of ``size`` rows and materialize it for reuse."""
        sample_df = sample_by_hash(df, key, size).select(*cols(features))
        return cls(
            df.sparkSession.createDataFrame(sample_df.toArrow(), sample_df.schema)
        )

    def weights(self) -> Column:
        """Return the row weight expression, which defaults to 1."""
        return col(self.weight).cast("double") if self.weight else F.lit(1.0)

    def arguments(self, model: Model) -> list[Column]:
        """Return the model's input columns followed by the weight column."""
        require_inputs(self.rows, model.inputs)
        return [*model.input_columns(), self.weights()]

    def if_small(self, model: Model) -> Columns | None:
        """Collect :meth:`arguments` as arrays, or return None if the row count exceeds ``MAX_LOCAL_BACKGROUND``."""
        rows = select_arguments(self.rows, self.arguments(model)).take(
            MAX_LOCAL_BACKGROUND + 1
        )
        if not rows:
            raise ValueError("The background has no rows.")
        return (
            list(np.array(rows, dtype=float).T.copy())
            if len(rows) <= MAX_LOCAL_BACKGROUND
            else None
        )

    def merged(self, model: Model) -> DataFrame:
        """Deduplicate rows by their inputs (``value_0``, ...), sum their ``weight`` and materialize the result."""
        value_cols = value_column_names(len(model.inputs))
        inputs_df = self.rows.select(*self.arguments(model)).toDF(*value_cols, "weight")
        return cut_lineage(
            inputs_df.groupBy(*value_cols)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight > 0")
        )

    def reduced(self, model: Model) -> Columns | DataFrame:
        """Return :meth:`arguments` as arrays if there are few distinct rows, otherwise the :meth:`merged` DataFrame."""
        if (arrays := self.if_small(model)) is not None:
            return arrays
        merged_df = self.merged(model)
        table = collect_arrow_if_small(merged_df, MAX_LOCAL_BACKGROUND)
        return merged_df if table is None else to_arrays(table.columns)


def value_column_names(n_features: int) -> list[str]:
    """Return the name of each feature's input value column."""
    return [f"value_{i}" for i in range(n_features)]


def weighted_sample(merged_df: DataFrame, size: int) -> Columns:
    """Sample up to ``size`` rows from :meth:`Background.merged`, reweighted to give unbiased estimates.

    Uses priority sampling (Duffield et al., Journal of the ACM, 2007), with random draws keyed on the row values.
    """
    priority = col("weight") / keyed.uniform(
        F.struct(*merged_df.columns[:-1]), "background"
    )
    top_rows = (
        merged_df.withColumn("priority", priority)
        .orderBy(F.desc("priority"))
        .limit(size + 1)
        .toArrow()
    )
    *values, weights, priorities = to_arrays(top_rows.columns)
    return [
        *(column[:size] for column in values),
        np.maximum(weights[:size], priorities[size:].sum()),
    ]


@dataclass(frozen=True)
class Explanation:
    """Per-row Shapley values: ``keep`` columns, ``base_value``, and a ``phi`` and input ``value`` column per feature.

    Multi-output models have one row per output, identified by ``outcome``. If ``copies`` is set, it names a column
    holding the number of identical rows that each row represents.
    """

    frame: DataFrame
    keep: list[str]
    features: list[str]
    method: Method
    copies: str | None = None

    @staticmethod
    def schema(n_features: int) -> str:
        """Return the schema of the columns that follow ``keep``, for ``n_features`` features."""
        return double_schema(
            [
                "base_value",
                *(
                    f"{kind}_{i}"
                    for kind in ("phi", "value")
                    for i in range(n_features)
                ),
            ]
        )

    @property
    def phi(self) -> list[str]:
        """Names of the contribution columns, one per feature."""
        return [f"phi_{i}" for i in range(len(self.features))]

    @property
    def values(self) -> list[str]:
        """Names of the input value columns, one per feature."""
        return value_column_names(len(self.features))

    def output(self) -> Column:
        """Reconstruct the model output as the base value plus all contributions."""
        return F.expr(sql.add(["base_value", *self.phi]))

    def long(self, **extra: Column) -> DataFrame:
        """Unpivot to ``keep``, ``feature``, ``feature_value``, ``phi`` (0 if negligible), ``base_value``, ``extra``."""
        stack_rows = zip(map(sql.literal, self.features), self.values, self.phi)
        stack_expr = F.expr(sql.stack(stack_rows, ["feature", "feature_value", "phi"]))
        df = self.frame.withColumns(extra) if extra else self.frame
        return df.select(*cols(self.keep), stack_expr, "base_value", *extra).withColumn(
            "phi", zero_if_negligible("phi")
        )

    def stored(self) -> Explanation:
        """Return a materialized copy that can be scanned repeatedly without recomputation."""
        return replace(self, frame=cut_lineage(self.frame))
