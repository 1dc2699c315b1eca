"""Explain each model's highest and lowest predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import AREA, KEY
from spark_explain.operators.attributions import extreme_waterfalls
from spark_explain.operators.ranking import union_results
from spark_explain.plans.layout import spread, run_concurrently
from spark_explain.sources.published import JobOutput


def extreme_prediction_waterfalls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build waterfalls for the highest and lowest prediction per area from the stored boosted and logistic models.

    Each step is a feature's Shapley value, in wage units or log-odds, with the model's full input table as the
    background. Writes ``waterfalls``. Fails if the contributions do not sum to a row's score.
    """
    respondents_df = spread(datasets.respondents(spark, data_dir), KEY)
    census_df = datasets.census(spark, data_dir)
    wage_waterfalls_df, income_waterfalls_df = run_concurrently(
        spark,
        lambda: extreme_waterfalls(
            datasets.wage_boost(spark, data_dir), respondents_df, KEY, [AREA]
        ),
        lambda: extreme_waterfalls(
            datasets.income_logit(spark, data_dir), census_df, KEY, [AREA]
        ),
    )
    waterfalls_df = union_results(
        {"wage_boost": wage_waterfalls_df, "income_logit": income_waterfalls_df},
        "model_name",
    )
    return JobOutput(spark, output, "extreme_prediction_waterfalls").publish(
        "waterfalls", waterfalls_df
    )
