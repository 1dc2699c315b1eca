"""Cross-validation and coefficient stability across folds. All queries use five repeats of five folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import (
    CENSUS_NUMERIC_FEATURES,
    INCOME_CLASSES,
    KEY,
    WAGE_FEATURES,
)
from spark_explain.functions import metrics
from spark_explain.functions.columns import col
from spark_explain.operators import boxes, estimators, validation
from spark_explain.operators.sampling import Folds
from spark_explain.operators.stages import TransformedTarget
from spark_explain.operators.tree_regressor import TreeRegressor
from spark_explain.operators.validation import fold_coefficients, summarize_scores
from spark_explain.plans.layout import cut_lineage, spread, run_concurrently
from spark_explain.recipes import wage_folds, wage_studies
from spark_explain.sources.model_tables import save_models
from spark_explain.sources.published import JobOutput

_KEYS = ("repeat_no", "fold", "feature")
_MODEL_NAME = "repeat_{}_fold_{}"


def cross_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the wage model's train and test R-squared for each of 25 folds.

    Encoding and scaling are refitted in each fold. Also writes the 25 ``models`` and a ``summary`` of the scores.
    """
    job_output = JobOutput(spark, output, "cross_validate")
    cv = wage_folds(datasets.respondents(spark, data_dir))
    models = {
        _MODEL_NAME.format(*fold_key): fit.model for fold_key, fit in cv.fits().items()
    }
    scores_df, _ = run_concurrently(
        spark,
        lambda: cut_lineage(cv.scores()),
        lambda: save_models(spark, models, job_output.new_folder("models")),
    )
    job_output.publish("summary", summarize_scores(scores_df))
    return scores_df


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of the wage model's train and test scores over 25 folds."""
    return summarize_scores(wage_folds(datasets.respondents(spark, data_dir)).scores())


def cross_validate_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the income model's balanced accuracy on 25 stratified folds and write a ``summary`` of the scores."""
    folds = Folds()
    complete_df = datasets.COMPLETE_CENSUS.usable(datasets.census(spark, data_dir))
    df = folds.round_robin(complete_df, KEY, stratify="income_class")
    scores_df, _ = validation.cross_validate_logistic(
        df, CENSUS_NUMERIC_FEATURES, "income_class", INCOME_CLASSES, folds
    )
    JobOutput(spark, output, "cross_validate_logistic").publish(
        "summary", summarize_scores(scores_df)
    )
    return scores_df


def cross_validate_transformed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return train and test R-squared, on the original wage scale, of a depth-4 log-wage tree over 25 folds.

    Encodings, imputation values and the tree are refitted in each fold through the generic interface, which
    accepts any regressor and target transform. All folds share each pass over the data. Also writes the
    25 ``models``, which predict on the log10 scale.
    """
    folds = Folds()
    metric = metrics.r2("wage", "prediction")
    df = folds.by_hash(
        spread(
            datasets.load_wage_earners(spark, data_dir).select(
                KEY, *WAGE_FEATURES, "wage"
            ),
            KEY,
        ),
        KEY,
    )
    tree = TreeRegressor(
        datasets.WAGE_CATEGORICAL_FEATURES,
        datasets.WAGE_NUMERIC_FEATURES,
        "wage",
        max_depth=4,
    )
    regressor = TransformedTarget(
        tree, "wage", F.log10, lambda log_wage: F.pow(10.0, log_wage)
    )
    scores_df, fits = estimators.cross_validate(regressor, df, folds, metric)
    models = {
        _MODEL_NAME.format(*fold_key): fit.model.model for fold_key, fit in fits.items()
    }
    save_models(
        spark,
        models,
        JobOutput(spark, output, "cross_validate_transformed").new_folder("models"),
    )
    return scores_df


def coef_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wage coefficients for all 25 folds; avoid interpreting high-variance ones in isolation."""
    fits = wage_folds(datasets.respondents(spark, data_dir)).fits()
    return fold_coefficients(spark, fits).select(*_KEYS, "coef")


def coef_covariation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the education, experience and age coefficients covary across folds, to detect collinearity."""
    return validation.coefficient_covariation(
        coef_stability(spark, data_dir), datasets.WAGE_NUMERIC_FEATURES
    )


def drop_feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold coefficients after dropping the collinear age feature.

    ``importance`` is the coefficient scaled by the feature's standard deviation in that fold.
    """
    fits = wage_folds(datasets.respondents(spark, data_dir)).fits(without=["age"])
    return fold_coefficients(spark, fits).select(*_KEYS, "coef", "importance")


def regularized_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold coefficients, tuning each fold's penalty by leave-one-out error to stabilise collinear ones."""
    fits = wage_folds(datasets.respondents(spark, data_dir)).tuned_fits()
    return fold_coefficients(spark, fits).select(*_KEYS, "alpha", "coef")


def coef_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each wage coefficient across folds, to identify outlier folds.

    Uses the same studies as ``wage_stability_study``. Whiskers extend up to 10 * IQR, or 1.5 * IQR for ``no_age``.
    """
    coef_df = wage_studies(spark, wage_folds(datasets.respondents(spark, data_dir)))
    iqr_multiplier = F.when(col("study") == "no_age", 1.5).otherwise(10.0)
    return boxes.small_group_box_stats(
        coef_df, ["study", "feature"], "coef", iqr_multiplier
    ).drop("n_rows")
