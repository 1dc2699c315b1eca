"""Feature encoding and the prediction interface shared by all models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spark_explain.functions.sql import finite_or_null, first_match, literal, quote
from spark_explain.plans.batches import Columns, to_arrays

# A CASE expression is faster than an array search, but its generated code grows with every level.
MAX_CASE_LEVELS = 6


@dataclass(frozen=True)
class Input:
    """The numeric encoding of one raw feature column.

    A categorical feature (one with ``levels``) is encoded as its level index, or -1 for an unknown level;
    null is treated as ``null_level``. A numeric feature is scaled to ``(value - center) / spread``, with null,
    NaN and infinite values imputed with ``fill``; without a ``center`` the result is always null.
    """

    feature: str
    levels: tuple[str, ...] | None = None
    null_level: str | None = None
    fill: float | None = None
    center: float | None = 0.0
    spread: float = 1.0

    @property
    def is_category(self) -> bool:
        return self.levels is not None

    def raw_sql(self) -> str:
        """Return SQL for the level as a string, or for the imputed, unscaled numeric value."""
        if self.is_category:
            value = f"string({quote(self.feature)})"
            default = self.null_level
        else:
            value = finite_or_null(self.feature)
            default = self.fill
        return value if default is None else f"coalesce({value}, {literal(default)})"

    def by_level_sql(self, values: Sequence[float]) -> str:
        """Return SQL that maps known levels to ``values[1:]`` in order, and unknown levels to ``values[0]``."""
        if len(self.levels) > MAX_CASE_LEVELS:
            return f"{literal(values)}[int(coalesce(array_position({literal(self.levels)}, {self.raw_sql()}), 0))]"
        conditions = (f"{self.raw_sql()} = {literal(level)}" for level in self.levels)
        return f"({first_match(zip(conditions, map(literal, values[1:])), literal(values[0]))})"

    def sql(self) -> str:
        """Return SQL for the encoded value passed to the model."""
        if self.is_category:
            return self.by_level_sql(
                [float(code) for code in range(-1, len(self.levels))]
            )
        if (self.center, self.spread) == (0, 1):
            return self.raw_sql()
        return f"(({self.raw_sql()} - {literal(self.center)}) / {literal(self.spread)})"

    def raw(self) -> Column:
        """Return :meth:`raw_sql` as a column."""
        return F.expr(self.raw_sql())

    def column(self) -> Column:
        """Return :meth:`sql` as a column."""
        return F.expr(self.sql())

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Center and scale finite raw values."""
        return (values - self.center) / self.spread


def require_inputs(df: DataFrame, inputs: Iterable[Input]) -> None:
    """Raise if ``df`` is missing an input column or has a non-numeric type for a numeric input."""
    types = {field.name: field.dataType for field in df.schema}
    for spec in inputs:
        if spec.feature not in types:
            raise ValueError(
                f"The table has no column {spec.feature!r}, which the model needs."
            )
        if not spec.is_category and not isinstance(types[spec.feature], NumericType):
            raise TypeError(
                f"Column {spec.feature!r} is {types[spec.feature].simpleString()}, not a number."
            )


def class_index(label: str, classes: Sequence[str]) -> Column:
    """Return the label's index in ``classes`` as a DOUBLE: -1 for an unknown label and null for a null label.

    Labels are matched as strings first, then numerically, so ``1``, ``1.0`` and ``true`` all match class ``"1"``.
    """
    names = literal(list(classes))
    value = quote(label)
    string_match = f"nullif(array_position({names}, string({value})), 0)"
    numeric_match = f"array_position(try_cast({names} AS array<double>), try_cast({value} AS double))"
    return F.expr(
        f"IF({value} IS NULL, NULL, coalesce({string_match}, {numeric_match}, 0) - 1D)"
    )


class Model(ABC):
    """A fitted model. Classifiers define ``classes``; binary classifiers output the second class's probability."""

    inputs: tuple[Input, ...]
    classes: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        return [spec.feature for spec in self.inputs]

    @property
    def n_outputs(self) -> int:
        return len(self.classes) if len(self.classes) > 2 else 1

    def input_columns(self) -> list[Column]:
        """Return column expressions that encode the raw features for :meth:`predict`."""
        return [spec.column() for spec in self.inputs]

    @abstractmethod
    def predict(self, columns: Columns) -> np.ndarray:
        """Return predictions of shape ``(outputs, ...)``, given one array per input.

        The arrays broadcast against each other, so a column vector of observations and a row vector of
        substitute values cover every combination without materialising the inputs.
        """

    def probability(self, columns: Columns, label: int) -> np.ndarray:
        """Return the probability of the class at index ``label``."""
        output = self.predict(columns)
        if self.n_outputs > 1:
            return output[label]
        return output[0] if label else 1 - output[0]

    def log_loss(self, columns: Columns, label: int) -> np.ndarray:
        """Return the negative log of :meth:`probability`, clipped to stay finite when the probability is 0."""
        return -np.log(
            np.maximum(self.probability(columns, label), np.finfo(float).tiny)
        )

    def decide(self, columns: Columns) -> np.ndarray:
        """Return the index of the predicted class; ties go to the lowest index."""
        return self.most_probable(self.predict(columns))

    def most_probable(self, predictions: np.ndarray) -> np.ndarray:
        """Like :meth:`decide`, but for precomputed predictions."""
        return (
            predictions.argmax(axis=0) if self.n_outputs > 1 else predictions[0] > 0.5
        )

    def predict_varied(
        self, columns: Columns, substitutes: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Replace one input at a time and return predictions of shape ``(outputs, rows, substitutes)`` for each.

        ``substitutes`` maps an input index to its replacement values: one list per row, or one shared by all rows.
        """
        base = [column[:, None] for column in columns]
        return {
            i: self.predict([*base[:i], values, *base[i + 1 :]])
            for i, values in substitutes.items()
        }

    def for_tasks(self) -> Model:
        """Return the model without explanation-only state. Send this to tasks that only run predictions."""
        return self

    def prediction(self, output: int = 0) -> Column:
        """Return one output as a column expression over the raw features."""

        def predict_batch(*arrays: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_arrays(arrays))[output])

        return F.arrow_udf(predict_batch, "double")(*self.input_columns())

    def score(self, output: int = 0) -> Column:
        """Return the raw score for one output, before any link function is applied."""
        return self.prediction(output)

    def class_odds(self, scores: Sequence[Column]) -> Sequence[Column]:
        """Convert the scores of all outputs to unnormalised class probabilities."""
        return scores if self.n_outputs > 1 else [1 - scores[0], scores[0]]

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Return ``df`` with a prediction column added."""
        require_inputs(df, self.inputs)
        return df.withColumn(output_col, self.prediction())


@dataclass(frozen=True, eq=False)
class PredictionFunction(Model):
    """A black-box model that wraps an arbitrary NumPy function.

    Set ``outputs`` only if the output count cannot be inferred from the classes, as with a two-class softmax.
    """

    inputs: tuple[Input, ...]
    function: Callable[[Columns], np.ndarray]
    classes: tuple[str, ...] = ()
    outputs: int | None = None

    @property
    def n_outputs(self) -> int:
        return self.outputs or super().n_outputs

    @classmethod
    def of(cls, model: Model) -> PredictionFunction:
        """Wrap ``model`` as a black box that exposes only its predictions."""
        return cls(model.inputs, model.predict, model.classes, model.n_outputs)

    @classmethod
    def from_matrix_function(
        cls,
        inputs: Sequence[Input],
        function: Callable[[np.ndarray], np.ndarray],
        classes: Sequence[str] = (),
    ) -> PredictionFunction:
        """Wrap a function that maps a ``(rows, features)`` matrix to one value per row, or one per row and class."""

        def predict_columns(columns: Columns) -> np.ndarray:
            matrix = np.stack(np.broadcast_arrays(*columns), axis=-1)
            output = np.asarray(function(matrix.reshape(-1, len(columns))), dtype=float)
            predictions = output.T.reshape(-1, *matrix.shape[:-1])
            return predictions[-1:] if len(classes) == 2 else predictions

        return cls(tuple(inputs), predict_columns, tuple(classes))

    def predict(self, columns: Columns) -> np.ndarray:
        shape = np.broadcast_shapes(*(column.shape for column in columns))
        return np.broadcast_to(self.function(columns), (self.n_outputs, *shape))


def reduce_broadcastable(
    operation: np.ufunc, arrays: Iterable[np.ndarray]
) -> np.ndarray:
    """Reduce broadcastable arrays, combining equal shapes first to expand to the full shape only once."""
    by_shape: dict[tuple[int, ...], np.ndarray] = {}
    for array in arrays:
        by_shape[array.shape] = (
            operation(by_shape[array.shape], array)
            if array.shape in by_shape
            else array
        )
    return reduce(operation, sorted(by_shape.values(), key=np.size))
