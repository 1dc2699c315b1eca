"""Training and explanation helpers for the bundled datasets, shared by several queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import (
    KEY,
    SEED,
    WAGE_CATEGORICAL_FEATURES,
    WAGE_FEATURES,
    WAGE_INDICATOR_ORDER,
    WAGE_NUMERIC_FEATURES,
)
from spark_explain.functions.columns import col
from spark_explain.models.base import Input
from spark_explain.models.linear import Link
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.boosting import BoostedFit, Boosting, fit_boosting
from spark_explain.operators.explanation import Background, Explanation
from spark_explain.operators.features import ColumnTransform, MeanImpute, Ordinal
from spark_explain.operators.forest import Forest, fit_forests
from spark_explain.operators.moments import Regression, estimate_origin
from spark_explain.operators.ranking import union_results
from spark_explain.operators.sampling import IS_TRAIN, Folds, hash_split
from spark_explain.operators.shapley import explain
from spark_explain.operators.validation import RidgeFolds, fold_coefficients
from spark_explain.plans.layout import cut_lineage, spread, run_concurrently

LOG_WAGE = Regression(WAGE_INDICATOR_ORDER, WAGE_NUMERIC_FEATURES, "wage", Link.LOG10)
LOG_WAGE_STANDARDIZED = replace(LOG_WAGE, standardize=True)
OVERFIT_FOREST = Forest(n_trees=100, max_depth=16, min_leaf=1)
CONSTRAINED_FOREST = replace(OVERFIT_FOREST, min_leaf=20)
LEAF_SIZES = (OVERFIT_FOREST.min_leaf, CONSTRAINED_FOREST.min_leaf)
FOREST_BINS = 32
WAGE_BOOSTING = Boosting(rate=0.1, max_leaves=31, min_leaf=20, max_bins=255)


def tree_encoding(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> ColumnTransform:
    """Build the tree preprocessing stage: ordinal-encode categorical columns and mean-impute numeric columns."""
    return ColumnTransform(
        Ordinal(categorical_cols), MeanImpute(numeric_cols, default=0.0)
    )


def fit_tree_inputs(
    train_df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> tuple[Input, ...]:
    """Fit :func:`tree_encoding` on ``train_df`` and return the model inputs."""
    return tree_encoding(categorical_cols, numeric_cols).fit(train_df).inputs


def wage_folds(respondents_df: DataFrame) -> RidgeFolds:
    """Set up 5x5 repeated cross-validation of the standardised log-wage model on the complete responses."""
    folds = Folds()
    complete_df = datasets.COMPLETE_RESPONSES.usable(respondents_df)
    origin = estimate_origin(complete_df, LOG_WAGE_STANDARDIZED)
    return RidgeFolds(
        folds.by_hash(spread(complete_df, KEY), KEY),
        LOG_WAGE_STANDARDIZED,
        folds,
        origin,
    )


def wage_studies(spark: SparkSession, cv: RidgeFolds) -> DataFrame:
    """Return the coefficients of three model variants fitted on the same folds, labelled by ``study``.

    ``plain`` uses a negligible penalty, ``no_age`` drops the collinear age feature and scales each coefficient
    by its feature's standard deviation, and ``tuned`` selects the penalty per fold.
    """
    studies = {
        "plain": fold_coefficients(spark, cv.fits()),
        "no_age": fold_coefficients(spark, cv.fits(without=["age"])).withColumn(
            "coef", col("importance")
        ),
        "tuned": fold_coefficients(spark, cv.tuned_fits()),
    }
    return union_results(studies, "study").drop("importance").coalesce(1)


def boost_wages(df: DataFrame, coded_from: DataFrame | None = None) -> BoostedFit:
    """Fit gradient-boosted trees for wage on all ten features.

    Encodings and imputation values are fitted on ``coded_from`` if given, otherwise on ``df``.
    """
    inputs = fit_tree_inputs(
        df if coded_from is None else coded_from,
        WAGE_CATEGORICAL_FEATURES,
        WAGE_NUMERIC_FEATURES,
    )
    return fit_boosting(df, KEY, inputs, "wage", WAGE_BOOSTING)


def boosted_wage_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, BoostedFit]:
    """Fit boosted trees on the train split; return the wage earners with ``split`` and ``prediction``, and the fit."""
    df = hash_split(
        datasets.load_wage_earners(spark, data_dir), KEY, datasets.BOOSTING_SEED
    )
    fit = boost_wages(df.filter(IS_TRAIN))
    return fit.model.transform(spread(df, KEY)), fit


def fit_survival_forests(
    spark: SparkSession, data_dir: str, *configs: Forest
) -> tuple[DataFrame, list[TreeEnsemble]]:
    """Return the labelled passengers with a ``split`` column, and one forest per config fitted on the train split."""
    df = cut_lineage(
        hash_split(
            spread(datasets.load_labelled_passengers(spark, data_dir), KEY), KEY, SEED
        )
    )
    train_df = df.filter(IS_TRAIN)
    inputs = fit_tree_inputs(
        train_df,
        datasets.PASSENGER_CATEGORICAL_FEATURES,
        datasets.PASSENGER_NUMERIC_FEATURES,
    )
    return df, fit_forests(train_df, KEY, inputs, "survived", configs, FOREST_BINS)


def load_boosted_wage_setup(
    spark: SparkSession, data_dir: str
) -> tuple[TreeEnsemble, DataFrame, Background]:
    """Load the saved boosted model, all respondents and a background sample of 100 respondents."""
    df = datasets.respondents(spark, data_dir)
    model, background = run_concurrently(
        spark,
        lambda: datasets.wage_boost(spark, data_dir),
        lambda: Background.sample(df, KEY, WAGE_FEATURES),
    )
    return model, df, background


def explain_wages(
    spark: SparkSession, data_dir: str, keep_cols: Sequence[str]
) -> Explanation:
    """Compute interventional Shapley values for every respondent, using :func:`load_boosted_wage_setup`."""
    model, df, background = load_boosted_wage_setup(spark, data_dir)
    return explain(model, spread(df, KEY), keep_cols, background)


def explain_wages_by_path(
    spark: SparkSession, data_dir: str, keep_cols: Sequence[str]
) -> Explanation:
    """Compute path-dependent Shapley values for every respondent. No background data is required."""
    return explain(
        datasets.wage_boost(spark, data_dir),
        spread(datasets.respondents(spark, data_dir), KEY),
        keep_cols,
    )
