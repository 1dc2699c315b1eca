"""Pipeline stages for combining this library's models with MLlib in a ``pyspark.ml`` pipeline."""

from __future__ import annotations

import sys
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.models.base import Input, Model
from spark_explain.models.linear import Term
from spark_explain.operators.features import DesignTransformer
from spark_explain.operators.growth import Binning
from spark_explain.operators.sampling import Folds

ColumnFunction = Callable[[Column], Column]

# MLlib trees sample ``maxBins`` squared rows to find thresholds. This is the largest value whose square fits an INT.
UNSAMPLED_MAX_BINS = 46_340


class EvenBins(Estimator):
    """Discretizes each of ``columns`` into at most ``max_bins`` equal-frequency bins. Missing values are not allowed.

    MLlib's trees and discretizer find splits by sampling, so their results depend on partitioning. These splits
    come from exact counts. A tree fitted on ``outputs`` with ``maxBins=UNSAMPLED_MAX_BINS`` evaluates all of them
    and is independent of partitioning. Above two billion rows, MLlib may miss a bin with very few rows.
    """

    def __init__(self, columns: Sequence[str], max_bins: int = 32):
        super().__init__()
        self.columns = list(columns)
        self.max_bins = max_bins
        self.outputs = [f"{name}_bin" for name in columns]

    def _fit(self, df: DataFrame) -> PipelineModel:
        binning = Binning.by_quantiles(
            df, [Input(name) for name in self.columns], self.max_bins
        )
        # Bucketizer's upper bounds are exclusive, and it requires two buckets even for a constant column.
        upper_bounds = (
            np.nextafter(edges, np.inf).tolist() or [sys.float_info.max]
            for edges in binning.edges
        )
        splits = [[-np.inf, *bounds, np.inf] for bounds in upper_bounds]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=self.columns, outputCols=self.outputs
        )
        # Bucketizer marks its outputs as nominal. A passthrough stage makes them plain numeric columns again.
        numeric_inputs = [Input(name) for name in self.outputs]
        return PipelineModel(
            [
                bucketizer,
                DesignTransformer.of(
                    numeric_inputs,
                    [Term(item.feature, item) for item in numeric_inputs],
                ),
            ]
        )


class Scorer(Transformer):
    """Adds the prediction of a fitted ``model``, applying ``inverse`` to it if given.

    This stage holds Python objects, so save the ``model`` rather than the stage.
    """

    def __init__(
        self, model: Model | Transformer, inverse: ColumnFunction | None = None
    ):
        super().__init__()
        self.model, self.inverse = model, inverse

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(df)
        return (
            scored_df.withColumn("prediction", self.inverse(col("prediction")))
            if self.inverse
            else scored_df
        )


class Learner(Estimator):
    """Wraps one of this library's fit functions as a stage, e.g. ``Learner(lambda df: fit_ridge(df, regression).model)``."""

    def __init__(self, fit_fn: Callable[[DataFrame], Model]):
        super().__init__()
        self.learn = fit_fn

    def _fit(self, df: DataFrame) -> Scorer:
        return Scorer(self.learn(df))


class FoldFits(NamedTuple):
    """One model per entry in ``Folds.fits``, and an array column of their ``predictions`` in the same order."""

    models: list[Transformer]
    predictions: Column


class FoldEstimator(Estimator):
    """An estimator that can fit all cross-validation folds in shared passes over the data."""

    @abstractmethod
    def fit_folds(self, df: DataFrame, folds: Folds) -> FoldFits | None:
        """Return the models ``fit`` would produce on each fold's training rows, or None if they need separate fits."""


def try_fit_folds(estimator: Estimator, df: DataFrame, folds: Folds) -> FoldFits | None:
    """Call :meth:`FoldEstimator.fit_folds` if the estimator supports it, otherwise return None."""
    return (
        estimator.fit_folds(df, folds) if isinstance(estimator, FoldEstimator) else None
    )


class TransformedTarget(FoldEstimator):
    """Fits ``regressor`` on ``forward(target)`` and maps predictions back to the original scale with ``inverse``.

    Fitting fails if ``forward`` returns null for any target, as it would for log(0).
    """

    def __init__(
        self,
        regressor: Estimator,
        target: str,
        forward: ColumnFunction,
        inverse: ColumnFunction,
    ):
        super().__init__()
        self.regressor = regressor
        self.target = target
        self.forward = forward
        self.inverse = inverse

    def _fit(self, df: DataFrame) -> Scorer:
        return Scorer(self.regressor.fit(self._transformed(df)), self.inverse)

    def fit_folds(self, df: DataFrame, folds: Folds) -> FoldFits | None:
        """Fit all folds in shared passes if the wrapped regressor supports it, otherwise return None."""
        fits = try_fit_folds(self.regressor, self._transformed(df), folds)
        if fits is None:
            return None
        predictions = F.transform(
            fits.predictions, lambda prediction: self.inverse(prediction)
        )
        return FoldFits(
            [Scorer(model, self.inverse) for model in fits.models], predictions
        )

    def _transformed(self, df: DataFrame) -> DataFrame:
        target = F.coalesce(
            self.forward(col(self.target)),
            F.raise_error("A target cannot be transformed."),
        )
        return df.withColumn(self.target, target)
