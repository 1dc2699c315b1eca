"""Incremental queries over the delivery feed.

When rerun with the same ``output``, each query resumes where it stopped and processes only new data. Deliveries
are deduplicated regardless of how far apart they arrive, and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import AREA, DELIVERY, KEY, WAGE_FEATURES
from spark_explain.functions import metrics
from spark_explain.functions.columns import col
from spark_explain.operators.attributions import mean_contributions
from spark_explain.operators.explanation_store import ExplanationStore
from spark_explain.operators.shapley import explain
from spark_explain.recipes import LOG_WAGE
from spark_explain.sources.published import JobOutput
from spark_explain.sources.tables import read_table, table_path
from spark_explain.streaming import runs
from spark_explain.streaming.ridge import IncrementalRidge


def _read_delivery_stream(
    spark: SparkSession, data_dir: str, condition: Column, *columns: Column | str
) -> DataFrame:
    """Read a deduplicated stream of deliveries matching ``condition``, with their features and ``columns``."""
    stream_df = runs.read_stream(
        spark, table_path(data_dir, "wage_feed"), datasets.FEED_SCHEMA
    )
    return runs.deduplicate_stream(
        stream_df.filter(condition).select(DELIVERY, *WAGE_FEATURES, *columns), DELIVERY
    )


def stream_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the saved boosted model's prediction for each delivery to ``predictions``, exactly once."""
    predictions_df = datasets.wage_boost(spark, data_dir).transform(
        _read_delivery_stream(spark, data_dir, F.lit(True), KEY, AREA)
    )
    job_output = JobOutput(spark, output, "stream_predict")
    return runs.append_rows(
        predictions_df.select(DELIVERY, KEY, AREA, "prediction"),
        job_output,
        "predictions",
    )


def stream_daily_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the boosted model's error metrics by survey date in ``daily_scores``, including late-arriving data."""
    day = col("surveyed_at").cast("date")
    deliveries_df = _read_delivery_stream(
        spark,
        data_dir,
        day.isNotNull(),
        day.alias("survey_day"),
        datasets.valid_wage_or_null().alias("wage"),
    )
    predictions_df = datasets.wage_boost(spark, data_dir).transform(deliveries_df)
    daily_df = predictions_df.groupBy("survey_day").agg(
        F.count("*").alias("n_deliveries"),
        F.count("wage").alias("n_labelled"),
        F.avg("prediction").alias("mean_prediction"),
        metrics.mean_abs_error("wage", "prediction").alias("mae"),
        metrics.mean_abs_pct_error("wage", "prediction", floor=0.0).alias("mape"),
        metrics.r2("wage", "prediction").alias("r2"),
    )
    return runs.publish_aggregate(
        daily_df, JobOutput(spark, output, "stream_daily_scores"), "daily_scores"
    )


def stream_shap_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each feature's mean contribution by week in ``weekly_importance`` to monitor attribution drift."""
    week = F.trunc(col("surveyed_at").cast("date"), "week")
    deliveries_df = _read_delivery_stream(
        spark, data_dir, week.isNotNull(), week.alias("week_start")
    )
    weekly_df = mean_contributions(
        explain(datasets.wage_boost(spark, data_dir), deliveries_df, ["week_start"]),
        ["week_start"],
    )
    report_df = weekly_df.drop("feature_rank").withColumnRenamed(
        "n_rows", "n_deliveries"
    )
    return runs.publish_aggregate(
        report_df,
        JobOutput(spark, output, "stream_shap_importance"),
        "weekly_importance",
    )


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update ``coefficients`` to match a batch log-wage fit on all complete deliveries so far, reading each once."""
    complete_df = _read_delivery_stream(
        spark, data_dir, datasets.COMPLETE_RESPONSES.passes(), "wage"
    )
    return IncrementalRidge(
        JobOutput(spark, output, "stream_ridge_refresh"), LOG_WAGE
    ).follow(complete_df)


def explanation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explain each respondent's latest record by upserting the feed into the initial explanations.

    The latest ``surveyed_at`` wins. Ties prefer feed records over initial records, then the highest delivery ID.
    Explanations are not recomputed for unchanged respondents.
    """
    job_output = JobOutput(spark, output, "explanation_upsert")
    store = ExplanationStore(
        job_output,
        datasets.wage_boost(spark, data_dir),
        KEY,
        stamp=["surveyed_at", DELIVERY],
    )
    store.create(
        datasets.respondents(spark, data_dir).withColumn(
            DELIVERY, F.lit(None).cast("long")
        )
    )
    store.merge(read_table(spark, data_dir, "wage_feed"))
    explanation = store.read()
    return explanation.long(prediction=explanation.output()).select(
        KEY, "feature", DELIVERY, "phi", "prediction"
    )
