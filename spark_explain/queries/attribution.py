"""SHAP value summaries for the saved wage models, used for plots, audits and debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import AREA, KEY
from spark_explain.operators import attributions
from spark_explain.operators.explanation import Background
from spark_explain.operators.shapley import explain, explain_distinct, explain_terms
from spark_explain.plans.layout import spread
from spark_explain.recipes import (
    load_boosted_wage_setup,
    explain_wages,
    explain_wages_by_path,
)

SENSITIVE_FEATURES = ("sex", "race")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global feature importance for the boosted wage model as the mean absolute SHAP value."""
    explanation = explain_distinct(*load_boosted_wage_setup(spark, data_dir))
    return attributions.mean_contributions(explanation).drop("mean_phi")


def shap_abs_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the boosted wage model's absolute SHAP values, with long whiskers for the tails.

    These distinguish features with a small effect on every row from those with a large effect on a few.
    """
    return attributions.abs_distribution(
        explain_distinct(*load_boosted_wage_setup(spark, data_dir)), whisker=100
    )


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a waterfall from the mean ridge score to each respondent's score: the top nine terms plus the remainder."""
    model = datasets.wage_ridge(spark, data_dir)
    df = datasets.respondents(spark, data_dir)
    return attributions.waterfall(
        explain_terms(model, spread(df, KEY), [KEY], Background(df))
    )


def shap_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each respondent's positive and negative SHAP values for the boosted wage model into force plot segments."""
    return attributions.force_segments(explain_wages(spark, data_dir, [KEY]))


def shap_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the boosted wage model's SHAP values with relative feature values to show the direction of each effect."""
    model, df, background = load_boosted_wage_setup(spark, data_dir)
    explanation = explain(model, spread(df, KEY), [KEY], background)
    return attributions.beeswarm(
        explanation, summary=explain_distinct(model, df, background)
    )


def shap_importance_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted wage model's feature importance by area from mean path-dependent contributions."""
    return attributions.mean_contributions(
        explain_wages_by_path(spark, data_dir, [AREA]), by=[AREA]
    )


def sensitive_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature's contribution and the boosted wage model's error for each level of sex and race."""
    explanation = explain_wages(spark, data_dir, [*SENSITIVE_FEATURES, "wage"])
    return attributions.audit_feature_levels(
        explanation, SENSITIVE_FEATURES, datasets.valid_wage_or_null()
    )


def worst_errors_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's five largest errors per area, with each prediction's top contributing feature."""
    model = datasets.wage_boost(spark, data_dir)
    df = spread(datasets.load_wage_earners(spark, data_dir), KEY)
    top_errors_df = attributions.find_largest_errors(
        model, df, KEY, [AREA], "wage", size=5
    )
    return attributions.top_feature(
        explain(model, top_errors_df, [KEY, AREA, "error_rank", "wage", "prediction"])
    )
