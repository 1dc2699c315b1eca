"""Jobs that fit and audit classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import (
    COMPLETE_FLOWERS,
    FLOWER_WIDTHS,
    HAS_SURVIVAL_LABEL,
    INCOME_CLASSES,
    KEY,
    SEED,
)
from spark_explain.functions import sql
from spark_explain.functions.columns import col, zero_if_negligible
from spark_explain.operators.attributions import mean_contributions
from spark_explain.operators.explanation import Background
from spark_explain.operators.forest import fit_forests
from spark_explain.operators.logistic import class_counts, fit_logistic, fit_softmax
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.operators.ranking import union_results
from spark_explain.operators.sampling import (
    IS_TEST,
    IS_TRAIN,
    TEST,
    TRAIN,
    Folds,
    add_noise_probes,
    exact_split,
    hash_split,
)
from spark_explain.operators.shapley import explain
from spark_explain.operators.summaries import decision_grid
from spark_explain.operators.tree_statistics import impurity_importance
from spark_explain.operators.validation import cross_validate_logistic, summarize_scores
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import cut_lineage, spread, run_concurrently
from spark_explain.recipes import (
    CONSTRAINED_FOREST,
    FOREST_BINS,
    LEAF_SIZES,
    OVERFIT_FOREST,
    fit_tree_inputs,
)
from spark_explain.sources.published import JobOutput
from spark_explain.sources.screening import RowValidator
from spark_explain.sources.tables import numeric_columns

PERMUTATION_REPEATS = 10


def survival_importance_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show that impurity importance overrates noise in an overfit forest, unlike test-set permutation importance.

    Adds two noise columns to the passenger features and fits two forests (100 trees, depth 16, 32 bins) that differ
    only in minimum leaf size. Writes ``rejected``, ``shuffles`` (importance per permutation) and ``report``.
    """
    job_output = JobOutput(spark, output, "survival_importance_audit")
    columns = [*datasets.PASSENGER_FEATURES, "survived"]
    passengers_df = cut_lineage(
        add_noise_probes(
            spread(datasets.load_passengers(spark, data_dir, columns), KEY), KEY, SEED
        )
    )
    df, _ = run_concurrently(
        spark,
        lambda: exact_split(
            HAS_SURVIVAL_LABEL.usable(passengers_df), KEY, SEED, stratify="survived"
        ),
        lambda: job_output.publish(
            "rejected", HAS_SURVIVAL_LABEL.rejected(passengers_df.select(KEY, *columns))
        ),
    )
    train_df = df.filter(IS_TRAIN)
    categorical_cols = (*datasets.PASSENGER_CATEGORICAL_FEATURES, "random_cat")
    numeric_cols = (*datasets.PASSENGER_NUMERIC_FEATURES, "random_num")
    inputs = fit_tree_inputs(train_df, categorical_cols, numeric_cols)
    forests = fit_forests(
        train_df,
        KEY,
        inputs,
        "survived",
        [OVERFIT_FOREST, CONSTRAINED_FOREST],
        FOREST_BINS,
    )

    def union_by_leaf_size(results: Sequence[DataFrame]) -> DataFrame:
        combined_df = union_results(dict(zip(LEAF_SIZES, results)), "min_leaf")
        return combined_df.withColumn("min_leaf", col("min_leaf").cast("long"))

    permutation_tasks = (
        partial(
            permutation_importance,
            forest,
            df,
            KEY,
            "survived",
            Metric.ACCURACY,
            PERMUTATION_REPEATS,
            by="split",
        )
        for forest in forests
    )
    permutation_df = job_output.publish(
        "shuffles", union_by_leaf_size(run_concurrently(spark, *permutation_tasks))
    )
    mean_exprs = (
        F.avg(F.when(col("split") == split, col(metric))).alias(f"{split}_{suffix}")
        for metric, suffix in (("importance", "drop"), ("baseline", "accuracy"))
        for split in (TRAIN, TEST)
    )
    impurity_df = union_by_leaf_size(
        [impurity_importance(spark, forest) for forest in forests]
    )
    join_keys = ["min_leaf", "feature"]
    report_df = impurity_df.select(*join_keys, col("importance").alias("mdi")).join(
        permutation_df.groupBy(join_keys).agg(*mean_exprs), join_keys
    )
    return job_output.publish("report", report_df)


def income_model_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and cross-validate the income model, and report coefficients, permutation importance and Shapley values.

    Explanations are only as reliable as the model, so every report row includes the cross-validation scores. Writes
    ``rejected``, ``fold_scores``, ``contributions`` (for every test row) and ``report``.
    """
    job_output = JobOutput(spark, output, "income_model_audit")
    census_df = datasets.census(spark, data_dir)
    numeric_cols = numeric_columns(census_df, exclude=[KEY, datasets.AREA])
    validator = (
        RowValidator({"missing_number": sql.all_finite(numeric_cols)})
        & datasets.HAS_INCOME_CLASS
    )
    df = hash_split(validator.usable(census_df), KEY, SEED)
    scores, importances_df, _ = run_concurrently(
        spark,
        lambda: _cross_validate_income(df, numeric_cols, job_output),
        lambda: _explain_income(df, numeric_cols, job_output),
        lambda: job_output.publish("rejected", validator.rejected(census_df)),
    )
    return job_output.publish(
        "report",
        importances_df.withColumns(
            {name: F.lit(value) for name, value in scores.items()}
        ),
    )


def _cross_validate_income(
    df: DataFrame, numbers: Sequence[str], job_output: JobOutput
) -> dict[str, float]:
    """Return the mean and standard deviation of train and test balanced accuracy over 25 stratified folds."""
    folds = Folds()
    folds_df = spread(folds.balanced(df, KEY, stratify="income_class"), KEY)
    scores_df, _ = cross_validate_logistic(
        folds_df, numbers, "income_class", INCOME_CLASSES, folds
    )
    summary = {
        row.score: row
        for row in summarize_scores(
            job_output.publish("fold_scores", scores_df)
        ).collect()
    }
    return {
        f"cv_{split}_{stat}": summary[f"{split}_score"][stat]
        for split in (TRAIN, TEST)
        for stat in ("mean", "std")
    }


def _explain_income(
    df: DataFrame, numbers: Sequence[str], job_output: JobOutput
) -> DataFrame:
    """Fit on the training split and return ``coef``, ``mean_abs_phi`` and ``score_drop`` for each feature."""
    spark = df.sparkSession
    train_df = df.filter(IS_TRAIN)
    model = fit_logistic(train_df, numbers, "income_class", INCOME_CLASSES)
    explanation, permutation_df = run_concurrently(
        spark,
        lambda: explain(model, df.filter(IS_TEST), [KEY], Background(train_df)),
        lambda: permutation_importance(
            model,
            df,
            KEY,
            "income_class",
            Metric.BALANCED_ACCURACY,
            PERMUTATION_REPEATS,
        ),
    )
    importances_df = (
        create_local_df(
            spark, model.coefficients().items(), "feature string, coef double"
        )
        .join(
            mean_contributions(explanation).select("feature", "mean_abs_phi"), "feature"
        )
        .join(
            permutation_df.groupBy("feature").agg(
                F.avg("importance").alias("score_drop")
            ),
            "feature",
        )
    )
    materialized_df, _ = run_concurrently(
        spark,
        lambda: cut_lineage(importances_df),
        lambda: job_output.publish("contributions", explanation.long()),
    )
    return materialized_df


def species_boundary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a softmax model's decision regions over the train and test ranges of sepal and petal width.

    Writes ``rejected`` and ``grids``.
    """
    job_output = JobOutput(spark, output, "species_boundary_report")
    flowers_df = datasets.flowers(spark, data_dir)
    df = hash_split(COMPLETE_FLOWERS.usable(flowers_df), KEY, SEED)
    train_df = df.filter(IS_TRAIN)
    model, _ = run_concurrently(
        spark,
        lambda: fit_softmax(
            train_df, FLOWER_WIDTHS, "species", list(class_counts(train_df, "species"))
        ),
        lambda: job_output.publish("rejected", COMPLETE_FLOWERS.rejected(flowers_df)),
    )
    grids_df = decision_grid(model, df, ["split"]).select(
        "split",
        col("sepal_width_step").alias("sepal_step"),
        col("petal_width_step").alias("petal_step"),
        *(
            zero_if_negligible(width_col).alias(width_col)
            for width_col in FLOWER_WIDTHS
        ),
        "probability",
        "predicted",
    )
    return job_output.publish("grids", grids_df)
