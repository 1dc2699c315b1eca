"""Queries that fit linear and tree models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import (
    AREA,
    CENSUS_NUMERIC_FEATURES,
    DELIVERY,
    INCOME_CLASSES,
    KEY,
    SEED,
)
from spark_explain.functions import metrics, sql
from spark_explain.functions.columns import all_finite, col
from spark_explain.models.linear import INTERCEPT
from spark_explain.operators.logistic import class_counts, fit_logistic, fit_softmax
from spark_explain.operators.regression_tree import fit_regression_tree
from spark_explain.operators.ridge import (
    ALPHA_EXPONENTS,
    ALPHAS,
    fit_ridge,
    fit_ridge_cv,
    fit_ridge_by_group,
)
from spark_explain.operators.sampling import IS_TRAIN, hash_split
from spark_explain.operators.scoring import predict_with_models
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import run_concurrently
from spark_explain.recipes import (
    CONSTRAINED_FOREST,
    LEAF_SIZES,
    LOG_WAGE,
    LOG_WAGE_STANDARDIZED,
    OVERFIT_FOREST,
    WAGE_BOOSTING,
    boost_wages,
    boosted_wage_predictions,
    fit_survival_forests,
)
from spark_explain.sources.model_tables import load_linear_model, save_models
from spark_explain.sources.published import JobOutput
from spark_explain.sources.screening import RowValidator


def ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression for log wage and return its coefficients.

    Categorical features are one-hot encoded and numeric features standardised, so coefficients are comparable.
    No level is dropped, so the design matrix is singular; a small penalty makes the coefficients of each
    categorical feature sum to 0.
    """
    train_df = datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN)
    return fit_ridge(train_df, LOG_WAGE_STANDARDIZED).coefficient_table(spark)


def scaled_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wage feature's importance as its unscaled coefficient times the feature's standard deviation."""
    fit = fit_ridge(
        datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN), LOG_WAGE
    )
    return create_local_df(
        spark,
        fit.importances(ddof=1),
        "feature string, coef double, std double, importance double",
    )


def transformed_target(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on log wage to reduce skewness, then transform predictions back to the original scale.

    Rows whose wage cannot be log-transformed are written to ``no_logarithm``.
    """
    df = datasets.load_complete_responses(spark, data_dir)
    rejected_df = datasets.HAS_WAGE.rejected(
        datasets.respondents(spark, data_dir).select(KEY, "wage")
    )
    fit, _ = run_concurrently(
        spark,
        lambda: fit_ridge(df.filter(IS_TRAIN), LOG_WAGE),
        lambda: JobOutput(spark, output, "transformed_target").publish(
            "no_logarithm", rejected_df
        ),
    )
    scored_df = df.select(
        KEY, "split", "wage", fit.model.score().alias("log_prediction")
    )
    return scored_df.withColumn(
        "prediction", fit.model.link.to_prediction(col("log_prediction"))
    )


def ridge_loo_cv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the leave-one-out MSE of 21 ridge penalties and write the best refit to ``coefficients``."""
    fit, errors = fit_ridge_cv(
        datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN),
        LOG_WAGE_STANDARDIZED,
    )
    JobOutput(spark, output, "ridge_loo_cv").publish(
        "coefficients", fit.coefficient_table(spark)
    )
    rows = zip(
        ALPHA_EXPONENTS, ALPHAS, errors, (alpha == fit.alpha for alpha in ALPHAS)
    )
    return create_local_df(
        spark, rows, "exponent long, alpha double, loo_mse double, chosen boolean"
    )


def ridge_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one log-wage ridge model per area to compare the effects of education and experience."""
    features = ("education", "experience")
    df = (
        datasets.load_wage_earners(spark, data_dir)
        .filter(all_finite(features))
        .withColumn("log_wage", F.log10("wage"))
    )
    return fit_ridge_by_group(df, [AREA], features, "log_wage", alpha=1.0)


def fit_store_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the wage model on all complete responses, save it, then reload it to score the delivery feed.

    Records with a missing numeric value or an unseen level are flagged in ``status`` and get a null prediction.
    Writes ``model`` and ``predictions``.
    """
    job_output = JobOutput(spark, output, "fit_store_score")
    model_dir = job_output.new_folder("model")
    train_df = datasets.COMPLETE_RESPONSES.usable(datasets.respondents(spark, data_dir))
    save_models(
        spark, {"wage": fit_ridge(train_df, LOG_WAGE_STANDARDIZED).model}, model_dir
    )

    model = load_linear_model(spark, model_dir, "wage")
    validator = RowValidator(
        {
            "missing_number": sql.all_finite(
                item.feature for item in model.inputs if not item.is_category
            ),
            "unseen_level": " AND ".join(
                f"{item.sql()} >= 0" for item in model.inputs if item.is_category
            ),
        }
    )
    validated_df = datasets.load_deduplicated_feed(spark, data_dir).withColumn(
        "status", validator.reason(otherwise="ok")
    )
    prediction = F.when(col("status") == "ok", model.prediction()).alias("prediction")
    return job_output.publish(
        "predictions", validated_df.select(DELIVERY, "status", prediction)
    )


def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict upper income class probabilities using logistic regression on standardised numeric features."""
    df = datasets.load_complete_census(spark, data_dir)
    model = fit_logistic(
        df.filter(IS_TRAIN), CENSUS_NUMERIC_FEATURES, "income_class", INCOME_CLASSES
    )
    return model.transform(df, "probability").select(
        KEY, "split", "income_class", "probability"
    )


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic income model's coefficients: the change in log-odds per feature standard deviation."""
    train_df = datasets.load_complete_census(spark, data_dir).filter(IS_TRAIN)
    model = fit_logistic(
        train_df, CENSUS_NUMERIC_FEATURES, "income_class", INCOME_CLASSES
    )
    return create_local_df(
        spark, model.coefficients().items(), "feature string, coef double"
    )


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a softmax model on two flower widths and return the intercept and coefficients for each species."""
    train_df = hash_split(
        datasets.COMPLETE_FLOWERS.usable(datasets.flowers(spark, data_dir)), KEY, SEED
    ).filter(IS_TRAIN)
    counts = class_counts(train_df, "species")
    model = fit_softmax(train_df, datasets.FLOWER_WIDTHS, "species", list(counts))
    rows = [
        (species, term, coef, math.exp(coef), counts[species])
        for class_idx, species in enumerate(model.classes)
        for term, coef in (
            {INTERCEPT: float(model.intercepts[class_idx])}
            | model.coefficients(class_idx)
        ).items()
    ]
    return create_local_df(
        spark,
        rows,
        "species string, term string, coef double, odds_factor double, n_train long",
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled passenger's survival probability and class (100 trees, max depth 16, 32 bins)."""
    df, (model,) = fit_survival_forests(spark, data_dir, OVERFIT_FOREST)
    scored_df = model.transform(df, "probability").select(
        KEY, "split", "survived", "probability"
    )
    return scored_df.withColumn("predicted", (col("probability") > 0.5).cast("int"))


def refit_with_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test accuracy of two survival forests that differ only in minimum leaf size.

    The train/test gap indicates overfitting. Both forests use 100 trees, max depth 16 and 32 bins.
    """
    df, models = fit_survival_forests(
        spark, data_dir, OVERFIT_FOREST, CONSTRAINED_FOREST
    )
    scored_df = predict_with_models(
        dict(zip(LEAF_SIZES, models)), df, keep=["split", "survived"], label="min_leaf"
    )
    predicted = (col("prediction") > 0.5).cast("int")
    return scored_df.groupBy("min_leaf", "split").agg(
        F.count("*").alias("n_rows"),
        metrics.accuracy("survived", predicted).alias("accuracy"),
    )


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict wages with gradient-boosted trees, using early stopping on a 10% validation set."""
    scored_df, fit = boosted_wage_predictions(spark, data_dir)
    return scored_df.select(
        KEY,
        "split",
        "wage",
        "prediction",
        F.lit(fit.best_round).cast("long").alias("n_rounds"),
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation MSE for each boosting round until early stopping.

    Encodings, imputation values and bins are fitted without the validation rows.
    """
    earners_df = datasets.load_wage_earners(spark, data_dir)
    fit = boost_wages(
        earners_df, coded_from=earners_df.filter(~WAGE_BOOSTING.validates(KEY))
    )
    rows = [
        (i, *errors, i == fit.best_round)
        for i, errors in enumerate(zip(fit.train_mse, fit.validation_mse))
    ]
    return create_local_df(
        spark,
        rows,
        "round_no long, train_mse double, validation_mse double, best boolean",
    )


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-4 wage tree fitted on education, experience and age with exact split thresholds."""
    df = datasets.COMPLETE_RESPONSES.usable(datasets.respondents(spark, data_dir))
    tree = fit_regression_tree(df, datasets.WAGE_NUMERIC_FEATURES, "wage", max_depth=4)
    return tree.node_table(spark).withColumnRenamed("mean", "mean_wage")
