"""Batch inference and evaluation for saved models, since useful explanations depend on model quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import AREA, INCOME_CLASSES, KEY
from spark_explain.functions import metrics
from spark_explain.functions.columns import col
from spark_explain.models.base import Model
from spark_explain.operators import scoring
from spark_explain.operators.ranking import union_results
from spark_explain.operators.scoring import (
    classify,
    aggregate_with_total,
    predict_with_models,
)
from spark_explain.plans.layout import spread, run_concurrently
from spark_explain.recipes import boosted_wage_predictions
from spark_explain.sources.published import JobOutput


def _load_wage_models(spark: SparkSession, data_dir: str) -> list[Model]:
    return run_concurrently(
        spark,
        lambda: datasets.wage_ridge(spark, data_dir),
        lambda: datasets.wage_boost(spark, data_dir),
    )


def predict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict each respondent's wage with the saved ridge and boosted models and write to ``predictions``."""
    ridge, boost = _load_wage_models(spark, data_dir)
    df = spread(datasets.respondents(spark, data_dir), KEY)
    predictions_df = boost.transform(ridge.transform(df, "ridge_wage"), "boost_wage")
    return JobOutput(spark, output, "predict").publish(
        "predictions", predictions_df.select(KEY, "ridge_wage", "boost_wage")
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and probability per row for three saved classifiers, each on its own dataset."""
    tasks = {
        "income_logit": lambda: classify(
            datasets.income_logit(spark, data_dir), datasets.census(spark, data_dir)
        ),
        "species_softmax": lambda: classify(
            datasets.species_softmax(spark, data_dir), datasets.flowers(spark, data_dir)
        ),
        "survival_forest": lambda: classify(
            datasets.load_survival_forest(spark, data_dir),
            datasets.load_passengers(spark, data_dir),
        ),
    }
    prediction_dfs = (
        df.select(KEY, "predicted", "probability")
        for df in run_concurrently(spark, *tasks.values())
    )
    return union_results(dict(zip(tasks, prediction_dfs)), "model_name")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved survival forest's accuracy, overall and by passenger class."""
    predictions_df = classify(
        datasets.load_survival_forest(spark, data_dir),
        datasets.load_labelled_passengers(spark, data_dir),
    )
    label = col("survived").cast("string")
    return aggregate_with_total(
        predictions_df,
        "pclass",
        "pclass",
        F.count("*").alias("n_rows"),
        metrics.n_correct(label, "predicted").alias("n_correct"),
        metrics.accuracy(label, "predicted").alias("accuracy"),
    )


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved income model's per-class recall and balanced accuracy, overall and by area.

    The classes are imbalanced, so plain accuracy would overrate a model that always predicts low income.
    """
    labelled_df = datasets.HAS_INCOME_CLASS.usable(datasets.census(spark, data_dir))
    return aggregate_with_total(
        classify(datasets.income_logit(spark, data_dir), labelled_df),
        AREA,
        "area",
        F.count("*").alias("n_rows"),
        *(
            metrics.recall("income_class", "predicted", name).alias(f"recall_{name}")
            for name in INCOME_CLASSES
        ),
        metrics.balanced_accuracy("income_class", "predicted", INCOME_CLASSES).alias(
            "balanced_accuracy"
        ),
    )


def _score_wage_models(
    spark: SparkSession, data_dir: str, *scores: Column
) -> DataFrame:
    models = dict(zip(("wage_ridge", "wage_boost"), _load_wage_models(spark, data_dir)))
    df = spread(datasets.load_wage_earners(spark, data_dir), KEY)
    predictions_df = predict_with_models(
        models, df, keep=[AREA, "wage"], label="model_name"
    )
    return aggregate_with_total(
        predictions_df,
        AREA,
        "area",
        F.count("*").alias("n_rows"),
        *scores,
        within=["model_name"],
    )


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE and R-squared for both saved wage models, overall and by area."""
    return _score_wage_models(
        spark,
        data_dir,
        metrics.mean_abs_error("wage", "prediction").alias("mae"),
        metrics.mean_abs_pct_error("wage", "prediction").alias("mape"),
        metrics.r2("wage", "prediction").alias("r2"),
    )


def median_abs_error_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both saved wage models' median absolute error, overall and by area, with single-pass sketches."""
    median = metrics.approx_median_abs_error("wage", "prediction")
    return _score_wage_models(spark, data_dir, median.alias("median_error"))


def median_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ridge model's exact median absolute error in wage units, overall and by area."""
    predictions_df = datasets.wage_ridge(spark, data_dir).transform(
        datasets.load_wage_earners(spark, data_dir)
    )
    return scoring.median_abs_error(predictions_df, AREA, "area", "wage", "prediction")


def _score_boosted_by_split(
    spark: SparkSession, data_dir: str, score: Column
) -> DataFrame:
    predictions_df, _ = boosted_wage_predictions(spark, data_dir)
    return predictions_df.groupBy("split").agg(F.count("*").alias("n_rows"), score)


def mean_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of a boosted wage model on the training and test sets."""
    return _score_boosted_by_split(
        spark, data_dir, metrics.mean_abs_error("wage", "prediction").alias("mae")
    )


def mean_abs_pct_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute percentage error of a boosted wage model on the training and test sets."""
    return _score_boosted_by_split(
        spark, data_dir, metrics.mean_abs_pct_error("wage", "prediction").alias("mape")
    )


def r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R-squared of a boosted wage model on the training and test sets."""
    return _score_boosted_by_split(
        spark, data_dir, metrics.r2("wage", "prediction").alias("r2")
    )
