"""SHAP values for every row of a table. Sampled backgrounds use 100 rows from the same table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import KEY
from spark_explain.functions.columns import col, zero_if_negligible
from spark_explain.models.base import Model, PredictionFunction
from spark_explain.operators import attributions, losses
from spark_explain.operators.explanation import Background, Method
from spark_explain.operators.ranking import rank_features, union_results
from spark_explain.operators.shapley import (
    UnsupportedMethodError,
    explain,
    explain_distinct,
)
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, spread, run_concurrently
from spark_explain.recipes import (
    load_boosted_wage_setup,
    explain_wages,
    explain_wages_by_path,
)

log = logging.getLogger(__name__)


def shap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved income model's log-odds for each person, using the full census as background."""
    df = datasets.census(spark, data_dir)
    explanation = explain(
        datasets.income_logit(spark, data_dir), df, [KEY], Background(df)
    )
    return explanation.long().withColumn(
        "feature_value", zero_if_negligible("feature_value")
    )


def shap_tree_interventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted wage model's interventional SHAP values per respondent, using a sampled background."""
    return explain_wages(spark, data_dir, [KEY]).long()


def shap_tree_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted wage model's path-dependent SHAP values, without a background.

    Splits on a masked feature follow both branches, weighted by training counts.
    """
    return explain_wages_by_path(spark, data_dir, [KEY]).long()


def shap_full_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the boosted wage model using all respondents as background, in time linear in the row count.

    Returns the exact interventional SHAP values, which a sampled background only estimates.
    """
    df = spread(datasets.respondents(spark, data_dir), KEY)
    return (
        explain(datasets.wage_boost(spark, data_dir), df, [KEY], Background(df))
        .long()
        .drop("feature_value")
    )


def shap_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved species model's class probabilities as a black box, enumerating all feature subsets."""
    df = datasets.flowers(spark, data_dir)
    black_box = PredictionFunction.of(datasets.species_softmax(spark, data_dir))
    background = Background.sample(df, KEY, black_box.features)
    return (
        explain(black_box, spread(df, KEY), [KEY], background, Method.EXACT)
        .long()
        .drop("feature_value")
    )


def shap_black_box_full_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved species model's class probabilities as a black box, using all flowers as background.

    Returns the exact SHAP values, which a sampled background only estimates.
    """
    df = datasets.flowers(spark, data_dir)
    black_box = PredictionFunction.of(datasets.species_softmax(spark, data_dir))
    return (
        explain(black_box, df, [KEY], Background(df), Method.EXACT)
        .long()
        .drop("feature_value")
    )


def shap_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved ridge model's wage predictions as a black box, sampling feature permutations.

    Use this method when a model has too many features to enumerate every subset.
    """
    df = datasets.respondents(spark, data_dir)
    black_box = PredictionFunction.of(datasets.wage_ridge(spark, data_dir))
    background = Background.sample(df, KEY, black_box.features)
    explanation = explain(black_box, spread(df, KEY), [KEY], background, Method.SAMPLED)
    return explanation.long(prediction=explanation.output()).drop("feature_value")


def _summarize_explanation(
    model: Model, df: DataFrame, with_background: bool, method: Method | None = None
) -> DataFrame:
    background = Background.sample(df, KEY, model.features) if with_background else None
    try:
        explanation = explain_distinct(model, df, background, method)
    except UnsupportedMethodError as error:
        log.warning("A request is refused. %s", error)
        schema = "method string, n_rows long, base_value double, mean_abs_total double"
        return create_local_df(df.sparkSession, [("refused", None, None, None)], schema)
    total_abs_phi = sum(map(F.abs, explanation.phi))
    return explanation.frame.agg(
        F.lit(explanation.method.value).alias("method"),
        F.zeroifnull(F.sum(COPIES)).alias("n_rows"),
        F.max("base_value").alias("base_value"),
        (F.sum(total_abs_phi * col(COPIES)) / F.sum(COPIES)).alias("mean_abs_total"),
    )


def explain_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five requests through the ``explain`` entry point and report the method selected for each.

    Methods produce different values, so an unsupported request is rejected with no fallback to another method.
    """
    model_loaders = (
        datasets.income_logit,
        datasets.wage_boost,
        datasets.species_softmax,
    )
    table_loaders = (datasets.census, datasets.respondents, datasets.flowers)
    logit, boost, softmax, census_df, wages_df, flowers_df = run_concurrently(
        spark,
        *(partial(loader, spark, data_dir) for loader in model_loaders + table_loaders),
    )
    confidence_fn = PredictionFunction(
        softmax.inputs, lambda columns: softmax.predict(columns).max(axis=0)
    )
    requests = {
        "linear_background": lambda: _summarize_explanation(
            logit, census_df, with_background=True
        ),
        "trees_background": lambda: _summarize_explanation(
            boost, wages_df, with_background=True
        ),
        "trees_alone": lambda: _summarize_explanation(
            boost, wages_df, with_background=False
        ),
        "trees_forced": lambda: _summarize_explanation(
            boost, wages_df, with_background=False, method=Method.INTERVENTIONAL
        ),
        "function_background": lambda: _summarize_explanation(
            confidence_fn, flowers_df, with_background=True
        ),
    }
    return union_results(
        dict(zip(requests, run_concurrently(spark, *requests.values()))), "request"
    )


def shap_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each passenger's base value and SHAP values sum to the saved forest's prediction."""
    model = datasets.load_survival_forest(spark, data_dir)
    predictions_df = model.transform(
        spread(datasets.load_passengers(spark, data_dir), KEY)
    )
    additivity_df = attributions.check_additivity(
        explain(model, predictions_df, [KEY, "prediction"]), "prediction"
    )
    return additivity_df.select(
        KEY, "base_value", "phi_up", "phi_down", "rebuilt", "prediction", "adds_up"
    )


def shap_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved forest's interventional and path-dependent SHAP values by feature."""
    model = datasets.load_survival_forest(spark, data_dir)
    df = datasets.load_passengers(spark, data_dir)
    background = Background.sample(df, KEY, model.features)
    comparison = attributions.compare_attributions(
        spread(df, KEY), [KEY], (model, background), (model, None)
    )
    return attributions.summarize_disagreement(comparison, "interventional", "path")


def shap_background_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted wage model's SHAP values under a sampled background and the full background.

    A difference that is large relative to the feature's importance calls for a larger background sample.
    """
    model, df, sampled_background = load_boosted_wage_setup(spark, data_dir)
    df = spread(df, KEY)
    comparison = attributions.compare_attributions(
        df, [], (model, sampled_background), (model, Background(df))
    )
    return attributions.summarize_disagreement(comparison, "sampled", "full")


def shap_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the saved species model's log loss to the features of each labelled flower."""
    model = datasets.species_softmax(spark, data_dir)
    df = datasets.flowers(spark, data_dir)
    background = Background.sample(df, KEY, model.features)
    explanation = losses.explain_loss(
        model, spread(df, KEY), [KEY], "species", background
    )
    contributions_df = explanation.long(loss=zero_if_negligible(explanation.output()))
    return contributions_df.select(
        KEY, "feature", "phi", col("base_value").alias("base_loss"), "loss"
    )


def sage_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric census feature's contribution to the saved income model's log loss reduction (SAGE)."""
    model = datasets.income_logit(spark, data_dir)
    df = datasets.census(spark, data_dir)
    background = Background.sample(df, KEY, model.features)
    return losses.sage_importance(model, spread(df, KEY), "income_class", background)


def output_vs_loss_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's SHAP (log-odds) and SAGE (loss reduction) importance for the saved income model.

    SHAP importance ignores labels. A feature that ranks high on SHAP and low on SAGE affects predictions
    without improving them. Both are computed on the labelled rows, using the same sampled background.
    """
    model = datasets.income_logit(spark, data_dir)
    df = datasets.census(spark, data_dir)
    background = Background.sample(df, KEY, model.features)
    labelled_df = datasets.HAS_INCOME_CLASS.usable(df)
    output_importance_df = attributions.mean_contributions(
        explain(model, labelled_df, [], background)
    )
    loss_importance_df = losses.sage_importance(
        model, spread(labelled_df, KEY), "income_class", background
    )
    joined_df = output_importance_df.join(loss_importance_df, "feature").select(
        "feature",
        "mean_abs_phi",
        col("feature_rank").alias("output_rank"),
        col("importance").alias("loss_removed"),
    )
    return rank_features(joined_df, "loss_removed", descending=True, name="loss_rank")
