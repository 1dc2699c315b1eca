"""Jobs that analyse feature importance in wage models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import (
    BOOSTING_SEED,
    COMPLETE_RESPONSES,
    HAS_WAGE,
    KEY,
    SEED,
)
from spark_explain.functions import metrics
from spark_explain.functions.columns import col
from spark_explain.models.base import Model
from spark_explain.operators.attributions import ADDITIVITY_TOLERANCE
from spark_explain.operators.explanation import Background
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.operators.ridge import fit_ridge
from spark_explain.operators.sampling import IS_TEST, IS_TRAIN, TEST, TRAIN, hash_split
from spark_explain.operators.shapley import explain
from spark_explain.operators.validation import coefficient_ranges
from spark_explain.plans.batches import double_schema
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import spread, run_concurrently
from spark_explain.plans.selection import collect_group_quantiles
from spark_explain.recipes import LOG_WAGE, boost_wages, wage_folds, wage_studies
from spark_explain.sources.published import JobOutput


def wage_coefficient_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression on log wage and report scaled coefficients and median absolute errors.

    Raw coefficients depend on feature units, so each is multiplied by its feature's standard deviation to make
    them comparable. Writes ``rejected``, ``test_predictions`` and ``report``.
    """
    job_output = JobOutput(spark, output, "wage_coefficient_report")
    respondents = datasets.respondents(spark, data_dir)
    split_df = hash_split(COMPLETE_RESPONSES.usable(respondents), KEY, SEED)
    fit, _ = run_concurrently(
        spark,
        lambda: fit_ridge(split_df.filter(IS_TRAIN), LOG_WAGE),
        lambda: job_output.publish(
            "rejected", COMPLETE_RESPONSES.rejected(respondents)
        ),
    )
    predictions = fit.model.transform(split_df)
    medians, _ = run_concurrently(
        spark,
        lambda: collect_group_quantiles(
            predictions, ["split"], metrics.abs_error("wage", "prediction"), [0.5]
        ),
        lambda: job_output.publish(
            "test_predictions",
            predictions.filter(IS_TEST).select(KEY, "wage", "prediction"),
        ),
    )
    errors = [medians.get((split,), [None])[0] for split in (TRAIN, TEST)]
    report = [(*feature_stats, *errors) for feature_stats in fit.importances(ddof=1)]
    schema = "feature string, " + double_schema(
        ["coef", "std", "importance", "train_error", "test_error"]
    )
    return job_output.publish("report", create_local_df(spark, report, schema))


def wage_stability_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the range of each coefficient across the same 25 cross-validation folds in three studies.

    ``plain`` uses almost no regularisation, ``no_age`` drops the collinear age feature and scales each coefficient
    by its feature's standard deviation, and ``tuned`` selects the penalty per fold. Writes ``rejected``,
    ``fold_coefficients`` and ``summary``.
    """
    job_output = JobOutput(spark, output, "wage_stability_study")
    respondents = datasets.respondents(spark, data_dir)
    folds, _ = run_concurrently(
        spark,
        lambda: wage_folds(respondents),
        lambda: job_output.publish(
            "rejected", COMPLETE_RESPONSES.rejected(respondents)
        ),
    )
    coefficients = job_output.publish("fold_coefficients", wage_studies(spark, folds))
    return job_output.publish("summary", coefficient_ranges(coefficients, ["study"]))


def wage_boosting_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit boosted trees on wage and compare Shapley importance with permutation importance on the test set.

    Shapley importance measures a feature's effect on predictions; permutation importance measures its effect on
    accuracy. Writes ``rejected``, ``contributions`` (for every test row) and ``report``. Raises ``ArithmeticError``
    if the contributions do not add up to the predictions.
    """
    job_output = JobOutput(spark, output, "wage_boosting_report")
    respondents = datasets.respondents(spark, data_dir)
    split_df = hash_split(HAS_WAGE.usable(respondents), KEY, BOOSTING_SEED)
    train = split_df.filter(IS_TRAIN)
    test = spread(split_df.filter(IS_TEST), KEY)
    fit, background, _ = run_concurrently(
        spark,
        lambda: boost_wages(train),
        lambda: Background.sample(train, KEY, datasets.WAGE_FEATURES),
        lambda: job_output.publish("rejected", HAS_WAGE.rejected(respondents)),
    )
    (mean_abs_phi, max_gap), r2_drops, errors = run_concurrently(
        spark,
        lambda: _write_and_check_contributions(fit.model, test, background, job_output),
        lambda: _r2_permutation_importance(fit.model, test),
        lambda: _compute_errors_by_split(fit.model, spread(split_df, KEY)),
    )
    report = [
        (name, mean_abs_phi.get(name), r2_drops.get(name), *errors.values(), max_gap)
        for name in fit.model.features
    ]
    schema = "feature string, " + double_schema(
        ["mean_abs_phi", "r2_drop", *errors, "max_gap"]
    )
    return job_output.publish("report", create_local_df(spark, report, schema))


def _write_and_check_contributions(
    model: Model, test: DataFrame, background: Background, job_output: JobOutput
) -> tuple[dict[str, float], float | None]:
    """Write the Shapley contributions and check their additivity.

    Returns the mean absolute contribution per feature and the maximum additivity error.
    """
    explanation = explain(model, model.transform(test), [KEY, "prediction"], background)
    additivity_gap = metrics.abs_error("prediction", explanation.output())
    contributions = job_output.publish(
        "contributions", explanation.long(gap=additivity_gap)
    )
    feature_stats = (
        contributions.groupBy("feature")
        .agg(F.avg(F.abs("phi")).alias("size"), F.max("gap").alias("gap"))
        .collect()
    )
    max_gap = max((row.gap for row in feature_stats), default=None)
    if max_gap is not None and max_gap >= ADDITIVITY_TOLERANCE:
        raise ArithmeticError(f"Contributions miss a prediction by {max_gap}.")
    return {row.feature: row.size for row in feature_stats}, max_gap


def _r2_permutation_importance(model: Model, test: DataFrame) -> dict[str, float]:
    importances = permutation_importance(model, test, KEY, "wage", Metric.R2, repeats=5)
    return dict(importances.groupBy("feature").avg("importance").collect())


def _compute_errors_by_split(model: Model, df: DataFrame) -> dict[str, float | None]:
    error_exprs = (
        metric(F.when(col("split") == split, col("wage")), "prediction").alias(
            f"{split}_{name}"
        )
        for name, metric in (
            ("mae", metrics.mean_abs_error),
            ("mape", partial(metrics.mean_abs_pct_error, floor=0.0)),
        )
        for split in (TRAIN, TEST)
    )
    return model.transform(df).agg(*error_exprs).first().asDict()
