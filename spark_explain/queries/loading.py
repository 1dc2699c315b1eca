"""Queries that load, validate and preview raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import KEY
from spark_explain.functions.columns import col, cols
from spark_explain.operators.sampling import first_rows
from spark_explain.sources.causal import generate_causal_points
from spark_explain.sources.profiling import profile_fields
from spark_explain.sources.tables import (
    CATEGORY,
    FEATURE,
    NUMBER,
    TARGET,
    columns_with_role,
    build_modelling_table,
    read_fields,
    read_table,
)


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each passenger's target and declared features, excluding columns that leak the target.

    Raises an error if a column is missing or has the wrong type. Each column's role is stored in its metadata.
    """
    fields = read_fields(spark, data_dir)["passengers"]
    df = build_modelling_table(
        read_table(spark, data_dir, "passengers"), fields, keep=[KEY]
    ).distinct()
    (target_col,) = columns_with_role(df, role=TARGET)
    feature_cols = columns_with_role(df, kind=CATEGORY) + columns_with_role(
        df, kind=NUMBER
    )
    return df.select(KEY, col(target_col).alias("target"), *cols(feature_cols))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select wage and its features, excluding age because it is collinear with education and experience."""
    fields = [field for field in datasets.WAGE_FIELDS if field.name != "age"]
    return build_modelling_table(
        datasets.respondents(spark, data_dir), fields, keep=[KEY]
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each census row's declared features as one numeric array and one categorical array."""
    df = build_modelling_table(
        datasets.census(spark, data_dir),
        read_fields(spark, data_dir)["census_income"],
        keep=[KEY],
    )
    numeric_array, categorical_array = (
        F.array(*cols(columns_with_role(df, kind=kind))) for kind in (NUMBER, CATEGORY)
    )
    (target_col,) = columns_with_role(df, role=TARGET)
    return df.select(
        KEY,
        numeric_array.cast("array<double>").alias("numbers"),
        categorical_array.cast("array<string>").alias("categories"),
        col(target_col).alias("target"),
    )


def dataset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and undeclared levels for every dataset's features and target.

    Run this before fitting, because every undeclared level becomes a separate feature.
    """
    profile_inputs = {}
    for dataset, declared_fields in read_fields(spark, data_dir).items():
        fields = [field for field in declared_fields if field.role in (FEATURE, TARGET)]
        df = read_table(spark, data_dir, dataset)
        if dataset not in datasets.UNIQUE_KEY_TABLES:
            df = build_modelling_table(df, fields, keep=[KEY]).distinct()
        profile_inputs[dataset] = df, fields
    return profile_fields(profile_inputs)


def take_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five respondents with the smallest IDs, so the result is independent of storage order."""
    preview_df = first_rows(datasets.respondents(spark, data_dir), KEY)
    return preview_df.select(
        "row_no", KEY, *(field.column() for field in datasets.WAGE_FIELDS)
    )


def causal_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one point per ID in ``bit_pairs`` for each of three causal structures."""
    return generate_causal_points(read_table(spark, data_dir, "bit_pairs"), KEY)
