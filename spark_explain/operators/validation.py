"""Cross-validation and coefficient stability for linear models. Each scan is shared by all folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions import metrics
from spark_explain.functions.columns import col, cols, stack
from spark_explain.models.linear import LinearModel, Link
from spark_explain.operators.logistic import LogisticTrainer
from spark_explain.operators.moments import Moments, Regression
from spark_explain.operators.ridge import (
    ALPHAS,
    TINY_ALPHA,
    RidgeFit,
    RidgePath,
    leave_one_out_errors,
)
from spark_explain.operators.sampling import Folds
from spark_explain.plans.bounded import create_local_df

# Identifies a fit by (repeat, held-out fold).
Fit = tuple[int, int]

SCORES_SCHEMA = "repeat_no long, fold long, n_train long, n_test long, train_score double, test_score double"
SUMMARY_QUANTILES = {
    "min_coef": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_coef": 1.0,
}


class RidgeFolds:
    """Cross-validated ridge regression on ``df``, which must contain the columns of ``folds``.

    A single scan computes each fold's moments. Each fit sums the moments of its training folds and derives
    its levels and scaling from that sum, so there is no leakage from held-out rows.
    """

    def __init__(
        self,
        df: DataFrame,
        regression: Regression,
        folds: Folds,
        origin: Sequence[float] | None = None,
    ):
        self.df = df
        self.regression = regression
        self.folds = folds
        self.moments = Moments.measure(df, regression, folds.each_repeat(), origin)

    def _paths(self, without: Sequence[str] = ()) -> dict[Fit, RidgePath]:
        paths = {}
        for repeat, fold in self.folds.fits:
            train_folds = [
                (repeat, other) for other in range(self.folds.k) if other != fold
            ]
            paths[repeat, fold] = RidgePath(
                self.moments, self.moments.total(train_folds), without
            )
        return paths

    def fits(
        self, alpha: float = TINY_ALPHA, without: Sequence[str] = ()
    ) -> dict[Fit, RidgeFit]:
        """Fit each ``(repeat, fold)``, excluding any features in ``without``. Requires no additional scan."""
        return {key: path.fit(alpha) for key, path in self._paths(without).items()}

    def tuned_fits(self, alphas: Sequence[float] = ALPHAS) -> dict[Fit, RidgeFit]:
        """Fit each fold with the alpha that minimizes leave-one-out error on its training rows. Adds one scan."""
        paths = self._paths()
        _, best_indices = leave_one_out_errors(
            self.df, list(paths.values()), alphas, self.folds.trains_on()
        )
        return {
            key: path.fit(alphas[i])
            for (key, path), i in zip(paths.items(), best_indices)
        }

    def predictions(self, alpha: float = TINY_ALPHA) -> DataFrame:
        """Return ``(repeat_no, fold, is_test, truth, prediction)`` for every combination of row and fit."""
        model_rows = [
            (*key, path.shared_weights(alpha)) for key, path in self._paths().items()
        ]
        models_df = create_local_df(
            self.df.sparkSession,
            model_rows,
            "repeat_no long, held_out long, weights array<double>",
        )
        measures = self.regression.measures(self.moments.origin)[:-1]
        numeric_cols = {f"number_{i}": value for i, value in enumerate(measures)}
        position_cols = {
            f"position_{i}": value
            for i, value in enumerate(self.moments.indicator_positions())
        }
        features_df = self.df.withColumns(numeric_cols | position_cols).select(
            self.folds.each_repeat(),
            col(self.regression.target).alias("truth"),
            *numeric_cols,
            *position_cols,
        )
        weights = col("weights")
        effects = [weights[i] * value for i, value in enumerate(cols(numeric_cols), 1)]
        effects += [weights[position] for position in cols(position_cols)]
        return features_df.join(F.broadcast(models_df), "repeat_no").select(
            "repeat_no",
            col("held_out").alias("fold"),
            (col("fold") == col("held_out")).alias("is_test"),
            "truth",
            self.regression.link.to_prediction(sum(effects, weights[0])).alias(
                "prediction"
            ),
        )

    def scores(self, alpha: float = TINY_ALPHA) -> DataFrame:
        """Return each fit's train and test R-squared, computed on the target's original scale."""
        split_scores_df = (
            self.predictions(alpha)
            .groupBy("repeat_no", "fold", "is_test")
            .agg(
                F.count("*").alias("n"),
                metrics.r2("truth", "prediction").alias("score"),
            )
        )
        splits = {"train": ~col("is_test"), "test": col("is_test")}
        return split_scores_df.groupBy("repeat_no", "fold").agg(
            *(
                F.sum(F.when(in_split, col("n")).otherwise(0)).alias(f"n_{split}")
                for split, in_split in splits.items()
            ),
            *(
                F.max(F.when(in_split, col("score"))).alias(f"{split}_score")
                for split, in_split in splits.items()
            ),
        )


def cross_validate_logistic(
    df: DataFrame,
    numeric_cols: Sequence[str],
    label: str,
    classes: tuple[str, str],
    folds: Folds,
    c: float = 1.0,
) -> tuple[DataFrame, dict[Fit, LinearModel]]:
    """Refit the scaling and the model on each fold, and return the balanced accuracy scores and the models."""
    with LogisticTrainer(
        df, numeric_cols, label, classes, folds.trains_on()
    ) as trainer:
        models = trainer.fit(Link.LOGIT, standardize=True, c=c)
        hit_counts = trainer.hits(models)

    def mean_recall(counts: np.ndarray) -> float | None:
        observed = counts[counts.any(axis=1)]
        return (
            float(np.mean(observed[:, 1] / observed.sum(axis=1)))
            if len(observed)
            else None
        )

    scores = [
        (*key, int(train.sum()), int(test.sum()), mean_recall(train), mean_recall(test))
        for key, (test, train) in zip(folds.fits, hit_counts)
    ]
    return create_local_df(df.sparkSession, scores, SCORES_SCHEMA), dict(
        zip(folds.fits, models)
    )


def summarize_scores(scores_df: DataFrame) -> DataFrame:
    """Return ``(score, mean, std)``: the mean and sample standard deviation of train and test scores across folds."""
    long_df = scores_df.unpivot([], ["train_score", "test_score"], "score", "value")
    return long_df.groupBy("score").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )


def fold_coefficients(spark: SparkSession, fits: Mapping[Fit, RidgeFit]) -> DataFrame:
    """Return each fit's coefficients; ``importance`` is ``coef`` times the term's population standard deviation."""
    rows = [
        (*key, feature, fit.alpha, coef, importance)
        for key, fit in fits.items()
        for feature, coef, _, importance in fit.importances(ddof=0)
    ]
    schema = "repeat_no long, fold long, feature string, alpha double, coef double, importance double"
    return create_local_df(spark, rows, schema)


def coefficient_covariation(
    coefficients_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Correlate the coefficients of each pair of ``features`` across fits. Values near +/-1 indicate collinearity."""
    names = sorted(features)
    pivoted_df = (
        coefficients_df.groupBy("repeat_no", "fold")
        .pivot("feature", names)
        .agg(F.max("coef"))
    )
    pairs = [(F.lit(a), F.lit(b), a, b) for a, b in combinations(names, 2)]
    return (
        pivoted_df.select(stack(pairs, ["feature_a", "feature_b", "coef_a", "coef_b"]))
        .groupBy("feature_a", "feature_b")
        .agg(
            F.stddev_samp("coef_a").alias("std_a"),
            F.stddev_samp("coef_b").alias("std_b"),
            metrics.correlation("coef_a", "coef_b").alias("correlation"),
        )
    )


def coefficient_ranges(coefficients_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the five-number summary of each feature's coefficients. Groups are small, with one row per fit."""
    return coefficients_df.groupBy(*cols(by), "feature").agg(
        F.count("*").alias("n_fits"),
        *(
            F.percentile("coef", quantile).alias(name)
            for name, quantile in SUMMARY_QUANTILES.items()
        ),
    )
