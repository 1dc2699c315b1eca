"""Global feature importance by impurity and by permutation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import KEY
from spark_explain.functions.columns import col
from spark_explain.operators import boxes, permutation, ranking, tree_statistics
from spark_explain.operators.permutation import Metric
from spark_explain.operators.sampling import TEST, TRAIN
from spark_explain.plans.layout import cut_lineage, run_concurrently
from spark_explain.recipes import (
    CONSTRAINED_FOREST,
    OVERFIT_FOREST,
    fit_survival_forests,
)

# Ten repeats are too few to identify outliers reliably, so use a large IQR multiplier.
PERMUTATION_WHISKER = 10


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's normalised Gini importance over all labelled passengers."""
    model = datasets.load_survival_forest(spark, data_dir)
    node_sums = tree_statistics.compute_node_sums(
        model, datasets.load_labelled_passengers(spark, data_dir), "survived"
    )
    return tree_statistics.impurity_importance(spark, model, node_sums)


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an overfitted forest's impurity importance on the train and test splits, ranked within each split."""
    df, (model,) = fit_survival_forests(spark, data_dir, OVERFIT_FOREST)

    def compute_importance(split: str) -> DataFrame:
        node_sums = tree_statistics.compute_node_sums(
            model, df.filter(col("split") == split), "survived"
        )
        return tree_statistics.impurity_importance(spark, model, node_sums).drop(
            "n_splits"
        )

    train_df, test_df = run_concurrently(
        spark, lambda: compute_importance(TRAIN), lambda: compute_importance(TEST)
    )
    return ranking.rank_features(
        ranking.union_results({TRAIN: train_df, TEST: test_df}, "split"),
        "importance",
        by=["split"],
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved income model's permutation importance (decrease in balanced accuracy, ten repeats)."""
    model = datasets.income_logit(spark, data_dir)
    df = datasets.HAS_INCOME_CLASS.usable(datasets.census(spark, data_dir))
    importance_df = permutation.permutation_importance(
        model, df, KEY, "income_class", Metric.BALANCED_ACCURACY, repeats=10
    )
    return importance_df.drop("n_rows")


def permutation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each numeric census feature's permutation importance over ten repeats.

    Features are ranked by ascending mean. A feature whose whiskers span 0 is indistinguishable from one that
    the saved income model ignores.
    """
    importance_df = cut_lineage(permutation_importance(spark, data_dir))
    stats_df = boxes.few_group_box_stats(
        importance_df, ["feature"], "importance", PERMUTATION_WHISKER
    )
    return ranking.rank_features(
        stats_df.withColumnRenamed("n_rows", "n_repeats"), "mean"
    )


def permutation_importance_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's decrease in R-squared when each raw feature is permuted (five repeats)."""
    model = datasets.wage_boost(spark, data_dir)
    df = datasets.load_wage_earners(spark, data_dir)
    return permutation.permutation_importance(
        model, df, KEY, "wage", Metric.R2, repeats=5
    ).drop("n_rows")


def permutation_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest and compute permutation importance (decrease in accuracy) per split, ranked by the train split.

    A feature that is important only on the train split indicates overfitting. The forest uses 100 trees,
    32 bins, a minimum leaf size of 20 and max depth 30.
    """
    df, (model,) = fit_survival_forests(
        spark, data_dir, replace(CONSTRAINED_FOREST, max_depth=30)
    )
    importance_df = permutation.permutation_importance(
        model, df, KEY, "survived", Metric.ACCURACY, repeats=10, by="split"
    )
    # All features have the same repeat count, so the total drop in correct rows ranks like the mean, with exact ties.
    correct_count_drop = F.when(
        col("split") == TRAIN, F.round(col("importance") * col("n_rows"))
    )
    totals_df = importance_df.withColumn(
        "lost", F.sum(correct_count_drop).over(Window.partitionBy("feature"))
    )
    return ranking.rank_features(totals_df, "lost", name="train_rank").drop("lost")


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved ridge model's features separately by coefficient, Shapley and permutation importance."""
    model = datasets.wage_ridge(spark, data_dir)
    df = datasets.load_wage_earners(spark, data_dir)
    return ranking.rank_features(
        permutation.linear_importances(model, df, "wage"), "importance", by=["method"]
    )
