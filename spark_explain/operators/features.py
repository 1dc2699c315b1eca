"""Feature transforms that are fitted on training data and can be applied to any DataFrame.

:class:`ColumnTransform` is a ``pyspark.ml`` estimator, so it can precede any stage of a ``Pipeline``.
MLlib's built-in stages differ in ways that matter here: its scaler uses the sample standard deviation, its indexer
gives unseen levels the last index instead of -1, and its one-hot encoder drops a level from all features or none.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spark_explain.functions import sql
from spark_explain.functions.columns import NULL_LEVEL, col, cols
from spark_explain.models.base import Input, require_inputs
from spark_explain.models.linear import Term, indicator_terms
from spark_explain.plans.bounded import collect_bounded


@dataclass(frozen=True)
class TransformStep(ABC):
    """A preprocessing step applied to a group of columns."""

    columns: Sequence[str]

    def cell_sql(self, column: str) -> tuple[str, str]:
        """Return SQL expressions for the categorical level and numeric value used to profile the column."""
        return "string(NULL)", sql.finite_or_null(column)

    @abstractmethod
    def learn(self, column: str, profile: list[Row]) -> Input:
        """Fit the step from ``profile``, which has one row per training level, or a single row for a numeric column."""

    def terms(self, input_spec: Input) -> list[Term]:
        """Return the design matrix columns derived from one input."""
        return [Term(input_spec.feature, input_spec)]


class Passthrough(TransformStep):
    """Pass numeric values through unchanged, with missing values as null."""

    def learn(self, column: str, profile: list[Row]) -> Input:
        return Input(column)


@dataclass(frozen=True)
class MeanImpute(TransformStep):
    """Impute missing values with the training mean, or ``default`` if no training value is finite."""

    default: float | None = None

    def learn(self, column: str, profile: list[Row]) -> Input:
        return Input(
            column,
            fill=(
                profile[0].mean
                if profile and profile[0].mean is not None
                else self.default
            ),
        )


class StandardScale(TransformStep):
    """Subtract the mean and divide by the population standard deviation, or by 1 if the column is constant."""

    def learn(self, column: str, profile: list[Row]) -> Input:
        if not profile or profile[0].mean is None:
            return Input(column, center=None)
        (stats,) = profile
        if stats.low == stats.high:
            return Input(column, center=stats.low)
        return Input(column, center=stats.mean, spread=stats.deviation)


class Ordinal(TransformStep):
    """Encode each value as its index in the sorted training levels; null and unseen levels map to -1."""

    def cell_sql(self, column: str) -> tuple[str, str]:
        return f"string({sql.quote(column)})", "double(NULL)"

    def learn(self, column: str, profile: list[Row]) -> Input:
        return Input(
            column, tuple(row.level for row in profile if row.level is not None)
        )


class OneHot(Ordinal):
    """One-hot encode the training levels, treating null as a level. Binary features drop their first level."""

    def learn(self, column: str, profile: list[Row]) -> Input:
        levels = {NULL_LEVEL if row.level is None else row.level for row in profile}
        return Input(column, tuple(sorted(levels)), NULL_LEVEL)

    def terms(self, input_spec: Input) -> list[Term]:
        return indicator_terms(input_spec)


class DesignTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted transformer that computes named numeric design matrix columns from the raw columns.

    It is saved and loaded like any other stage of a ``PipelineModel``.
    """

    learned = Param(Params._dummy(), "learned", "the inputs and terms, as JSON")

    @classmethod
    def of(cls, inputs: Sequence[Input], terms: Sequence[Term]) -> DesignTransformer:
        """Create a transformer that outputs ``terms``, each derived from one of ``inputs``."""
        design = cls()
        term_specs = [
            (term.name, inputs.index(term.input), term.level) for term in terms
        ]
        design.set(
            design.learned,
            json.dumps(
                {"inputs": [asdict(spec) for spec in inputs], "terms": term_specs}
            ),
        )
        return design

    @property
    def inputs(self) -> tuple[Input, ...]:
        input_dicts = json.loads(self.getOrDefault(self.learned))["inputs"]
        for fields in input_dicts:
            fields["levels"] = (
                None if fields["levels"] is None else tuple(fields["levels"])
            )
        return tuple(Input(**fields) for fields in input_dicts)

    @property
    def terms(self) -> tuple[Term, ...]:
        inputs = self.inputs
        term_specs = json.loads(self.getOrDefault(self.learned))["terms"]
        return tuple(
            Term(name, inputs[input_idx], level)
            for name, input_idx, level in term_specs
        )

    @property
    def feature_names(self) -> list[str]:
        return [term.name for term in self.terms]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_inputs(df, self.inputs)
        input_cols = {spec.feature for spec in self.inputs}
        passthrough_cols = (
            sql.quote(name) for name in df.columns if name not in input_cols
        )
        return df.selectExpr(
            *passthrough_cols,
            *(f"{term.sql()} AS {sql.quote(term.name)}" for term in self.terms),
        )

    def as_array(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a ``features`` array column with the feature names in its metadata."""
        require_inputs(df, self.inputs)
        features = F.array(*(F.expr(term.sql()) for term in self.terms))
        return df.select(
            *cols(keep),
            features.alias("features", metadata={"feature_names": self.feature_names}),
        )

    def as_long(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot the design matrix to the ``keep`` columns plus ``(feature_no, feature, feature_value)``."""
        require_inputs(df, self.inputs)
        stack_rows = (
            (f"{i}L", sql.literal(term.name), term.sql())
            for i, term in enumerate(self.terms)
        )
        return df.select(
            *cols(keep),
            F.expr(sql.stack(stack_rows, ["feature_no", "feature", "feature_value"])),
        )


class ColumnTransform(Estimator):
    """Fit all ``steps`` in one scan. Output columns follow the order of the steps.

    Levels are inlined into the query plan, so fitting raises an error if their total exceeds ``max_levels``.
    """

    def __init__(self, *steps: TransformStep, max_levels: int = 4096):
        super().__init__()
        self.steps, self.max_levels = steps, max_levels

    def _fit(self, df: DataFrame) -> DesignTransformer:
        step_columns = [
            (step, column) for step in self.steps for column in step.columns
        ]
        stack_rows = (
            (str(i), *step.cell_sql(column))
            for i, (step, column) in enumerate(step_columns)
        )
        summary_df = (
            df.selectExpr(sql.stack(stack_rows, ["at", "level", "number"]))
            .groupBy("at", "level")
            .agg(
                F.avg("number").alias("mean"),
                F.stddev_pop("number").alias("deviation"),
                F.min("number").alias("low"),
                F.max("number").alias("high"),
            )
        )
        profiles = defaultdict(list)
        for row in collect_bounded(
            summary_df,
            self.max_levels + len(step_columns),
            "levels; use a Vocabulary instead",
        ):
            profiles[row.at].append(row)
        inputs, terms = [], []
        for i, (step, column) in enumerate(step_columns):
            level_type = int if is_integral(df, column) else str
            profile = sorted(
                profiles[i],
                key=lambda row: () if row.level is None else (level_type(row.level),),
            )
            inputs.append(step.learn(column, profile))
            terms += step.terms(inputs[-1])
        return DesignTransformer.of(inputs, terms)


def is_integral(df: DataFrame, column: str) -> bool:
    """Return whether the column has an integer type, in which case its levels sort numerically rather than as text."""
    return isinstance(df.schema[column].dataType, IntegralType)


def compute_feature_std(design: DesignTransformer, df: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of every design matrix column, as ``(feature, std)``.

    For indicator columns it is derived from the count of ones, which keeps the aggregation small for wide matrices.
    """
    terms = design.terms
    agg_exprs = (
        f"{'stddev_samp' if term.level is None else 'sum'}({term.sql()})"
        for term in terms
    )
    summary_df = df.selectExpr(
        "count(*) AS n", *(f"{expr} AS total_{i}" for i, expr in enumerate(agg_exprs))
    )
    stack_rows = (
        (sql.literal(term.name), sql.literal(term.level is None), f"total_{i}")
        for i, term in enumerate(terms)
    )
    n, total = col("n").cast("double"), col("total")
    indicator_std = F.sqrt(F.try_divide(total * (n - total), n * (n - 1)))
    return summary_df.selectExpr(
        "n", sql.stack(stack_rows, ["feature", "is_number", "total"])
    ).select(
        "feature", F.when(col("is_number"), total).otherwise(indicator_std).alias("std")
    )
