"""Feature transforms, fitted on the training set only and applied to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import (
    BOOSTING_SEED,
    KEY,
    SEED,
    WAGE_CATEGORICAL_FEATURES,
    WAGE_INDICATOR_ORDER,
    WAGE_NUMERIC_FEATURES,
)
from spark_explain.functions.columns import finite_or_null, zero_if_negligible
from spark_explain.operators import features
from spark_explain.operators.features import (
    ColumnTransform,
    MeanImpute,
    OneHot,
    Ordinal,
    Passthrough,
    StandardScale,
)
from spark_explain.operators.sampling import IS_TRAIN, hash_split
from spark_explain.operators.vocabulary import Vocabulary, sparse_one_hot
from spark_explain.sources.tables import read_table


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's active one-hot indicators and the columns with categories unseen in training."""
    df = hash_split(datasets.respondents(spark, data_dir), KEY, SEED)
    return sparse_one_hot(
        df.filter(IS_TRAIN), df, WAGE_INDICATOR_ORDER, keep=[KEY, "split"]
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode passenger categories and the high-cardinality ticket column using a sorted training vocabulary."""
    columns = [*datasets.PASSENGER_CATEGORICAL_FEATURES, "ticket"]
    # Duplicates do not affect the vocabulary, so skip deduplication when fitting it.
    train_df = hash_split(read_table(spark, data_dir, "passengers"), KEY, SEED).filter(
        IS_TRAIN
    )
    df = hash_split(datasets.load_passengers(spark, data_dir, columns), KEY, SEED)
    return Vocabulary(train_df, columns).encode(df).drop(*columns)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric passenger features with the training mean and count the imputed values per row."""
    numeric_cols = datasets.PASSENGER_NUMERIC_FEATURES
    n_missing = sum(finite_or_null(name).isNull().cast("long") for name in numeric_cols)
    df = hash_split(
        datasets.load_passengers(spark, data_dir, numeric_cols), KEY, SEED
    ).withColumn("n_missing", n_missing)
    imputed_df = (
        ColumnTransform(MeanImpute(numeric_cols)).fit(df.filter(IS_TRAIN)).transform(df)
    )
    return imputed_df.select(KEY, "split", *numeric_cols, "n_missing")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric census features using the training mean and standard deviation."""
    numeric_cols = datasets.CENSUS_NUMERIC_FEATURES
    df = hash_split(datasets.census(spark, data_dir), KEY, SEED)
    scaled_df = (
        ColumnTransform(StandardScale(numeric_cols))
        .fit(df.filter(IS_TRAIN))
        .transform(df)
    )
    return scaled_df.select(
        KEY, "split", *(zero_if_negligible(name).alias(name) for name in numeric_cols)
    )


def column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one-hot indicators, then standardized numeric features, into an array with names in its metadata."""
    df = datasets.load_complete_responses(spark, data_dir)
    transform = ColumnTransform(
        OneHot(WAGE_INDICATOR_ORDER), StandardScale(WAGE_NUMERIC_FEATURES)
    )
    return transform.fit(df.filter(IS_TRAIN)).as_array(df, keep=[KEY, "split"])


def feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each one-hot indicator and unscaled numeric feature.

    The differences in scale show why raw coefficients are not comparable.
    """
    train_df = datasets.load_complete_responses(spark, data_dir).filter(IS_TRAIN)
    design = ColumnTransform(
        OneHot(WAGE_INDICATOR_ORDER), Passthrough(WAGE_NUMERIC_FEATURES)
    ).fit(train_df)
    return features.compute_feature_std(design, train_df)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed deliveries as tree model inputs, using the categories from the original training set."""
    train_df = hash_split(
        datasets.respondents(spark, data_dir), KEY, BOOSTING_SEED
    ).filter(IS_TRAIN)
    design = ColumnTransform(
        Ordinal(WAGE_CATEGORICAL_FEATURES), Passthrough(WAGE_NUMERIC_FEATURES)
    ).fit(train_df)
    return design.as_long(
        datasets.load_deduplicated_feed(spark, data_dir), keep=[datasets.DELIVERY]
    )
