"""Train/test splits, folds, samples and noise features. All are pseudorandom and stable across runs and row orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import KEY, SEED
from spark_explain.operators.sampling import (
    Folds,
    add_noise_probes,
    exact_split,
    sample_by_hash,
)
from spark_explain.plans.layout import cut_lineage
from spark_explain.sources.tables import FEATURE


def noise_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a categorical and a numeric noise feature to each passenger; any importance they receive indicates bias."""
    return add_noise_probes(
        datasets.load_passengers(spark, data_dir, ["survived"]), KEY, SEED
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of the respondents at random."""
    return exact_split(datasets.respondents(spark, data_dir).select(KEY), KEY, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of the labelled passengers, stratified by survival."""
    labelled_df = cut_lineage(
        datasets.load_labelled_passengers(spark, data_dir, columns=[])
    )
    return exact_split(labelled_df, KEY, SEED, stratify="survived")


def repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign respondents to five equal-sized folds in each of five independent repeats."""
    folds = Folds()
    return folds.balanced(datasets.respondents(spark, data_dir), KEY).select(
        KEY, folds.each_repeat()
    )


def repeated_stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign census rows to five folds in each of five repeats, stratified by income class."""
    folds = Folds()
    labelled_df = datasets.census(spark, data_dir).filter("income_class IS NOT NULL")
    folds_df = folds.balanced(labelled_df, KEY, stratify="income_class").select(
        KEY, "income_class", folds.each_repeat()
    )
    return folds_df.select(KEY, "repeat_no", "income_class", "fold")


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the 100 respondents used as background data for masked features in Shapley queries."""
    feature_cols = (
        field.column() for field in datasets.WAGE_FIELDS if field.role == FEATURE
    )
    return sample_by_hash(datasets.respondents(spark, data_dir), KEY).select(
        KEY, "sample_no", *feature_cols
    )
