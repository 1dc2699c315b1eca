"""Distributions of features, targets and predictions, aggregated into tables small enough to plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import AREA, BOOSTING_SEED, KEY
from spark_explain.functions.columns import category_to_string
from spark_explain.operators import bands, boxes, summaries, tree_statistics
from spark_explain.operators.logistic import fit_logistic
from spark_explain.operators.sampling import IS_TRAIN, hash_split
from spark_explain.plans.layout import spread

TOP_WAGE_BIN = 27

_WAGE_AND_NUMBERS = ("wage", *datasets.WAGE_NUMERIC_FEATURES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wage quartiles, whiskers and outlier counts by area."""
    return boxes.box_stats(datasets.load_wage_earners(spark, data_dir), [AREA], "wage")


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric census feature by income class, using quantile sketches."""
    labelled_df = datasets.HAS_INCOME_CLASS.usable(datasets.census(spark, data_dir))
    return boxes.approx_box_stats(
        spread(labelled_df, KEY), ["income_class"], datasets.CENSUS_NUMERIC_FEATURES
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of training wages in 30 equal-width bins, as context for absolute errors."""
    train_df = hash_split(
        datasets.load_wage_earners(spark, data_dir), KEY, BOOSTING_SEED
    ).filter(IS_TRAIN)
    return summaries.histogram(train_df, "wage")


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint and marginal counts of experience and wage by sector."""
    df = datasets.load_wage_earners(spark, data_dir).withColumn(
        "sector", category_to_string("sector")
    )
    return summaries.joint_distribution(df, ["sector"], "experience", "wage")


def regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of wage on education, with a 95% confidence band from 1,000 bootstrap resamples."""
    return bands.regression_band(
        datasets.load_wage_earners(spark, data_dir), "education", "wage"
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of wage, education, experience and age on the training set."""
    return summaries.kernel_density(
        datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN),
        _WAGE_AND_NUMBERS,
    )


def pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise regressions and correlations of wage and the numeric features to reveal collinearity."""
    return summaries.pairwise_regression(
        datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN),
        _WAGE_AND_NUMBERS,
    )


def pairwise_regression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pairwise regression lines for wage and the numeric features, with 95% confidence bands."""
    train_df = datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN)
    return bands.pairwise_bands(spread(train_df, KEY), _WAGE_AND_NUMBERS)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual versus predicted wages for the saved ridge model in unit-width bins."""
    predictions_df = datasets.wage_ridge(spark, data_dir).transform(
        datasets.load_wage_earners(spark, data_dir)
    )
    return summaries.predicted_vs_actual(
        predictions_df, "wage", "prediction", TOP_WAGE_BIN
    )


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on age and education, and predict income class on a grid over each split's range."""
    df = datasets.load_complete_census(spark, data_dir)
    model = fit_logistic(
        df.filter(IS_TRAIN),
        ("age", "education_num"),
        "income_class",
        datasets.INCOME_CLASSES,
    )
    return summaries.decision_grid(model, df, ["split"])


def tree_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and the wage count, mean and variance for each node of the saved boosted model."""
    model = datasets.wage_boost(spark, data_dir)
    df = spread(datasets.load_wage_earners(spark, data_dir), KEY)
    return tree_statistics.node_statistics(model, df, "wage").withColumnRenamed(
        "mean", "mean_wage"
    )
