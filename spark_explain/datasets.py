"""Schemas, validation rules and loaders for the tables and stored models used by the built-in queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import col
from spark_explain.models.linear import LinearModel, Link
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.sampling import hash_split
from spark_explain.sources.model_tables import load_linear_model, load_tree_model
from spark_explain.sources.screening import RowValidator
from spark_explain.sources.tables import (
    CATEGORY,
    NUMBER,
    TARGET,
    Field,
    read_table,
    validate_fields,
)

KEY = "row_id"
AREA = "area_id"
DELIVERY = "delivery_id"
UNIQUE_KEY_TABLES = ("wage_survey", "census_income", "flowers", "bit_pairs")
SEED, BOOSTING_SEED = 42, 0

WAGE_FIELDS = (
    Field("education", NUMBER),
    Field("south", CATEGORY),
    Field("sex", CATEGORY),
    Field("experience", NUMBER),
    Field("union_status", CATEGORY),
    Field("age", NUMBER),
    Field("race", CATEGORY),
    Field("occupation", CATEGORY),
    Field("sector", CATEGORY),
    Field("marr", CATEGORY),
    Field("wage", NUMBER, TARGET),
)
WAGE_FEATURES = tuple(field.name for field in WAGE_FIELDS if field.role != TARGET)
WAGE_NUMERIC_FEATURES = ("education", "experience", "age")
WAGE_CATEGORICAL_FEATURES = tuple(
    field.name for field in WAGE_FIELDS if field.kind == CATEGORY
)
WAGE_INDICATOR_ORDER = (
    "race",
    "occupation",
    "sector",
    "marr",
    "union_status",
    "sex",
    "south",
)
FEED_SCHEMA = ", ".join(
    [
        "delivery_id long, row_id long, area_id long, surveyed_at timestamp_ntz, received_at timestamp_ntz",
        *(
            f"{field.name} {'double' if field.kind == NUMBER else 'string'}"
            for field in WAGE_FIELDS
        ),
    ]
)
# Wages of 0 and -1 are sentinel values for a refusal to answer.
HAS_WAGE = RowValidator(
    {"missing_wage": sql.all_finite(["wage"]), "wage_not_positive": "wage > 0"}
)
COMPLETE_RESPONSES = (
    RowValidator({"missing_number": sql.all_finite(WAGE_NUMERIC_FEATURES)}) & HAS_WAGE
)

CENSUS_NUMERIC_FEATURES = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
INCOME_CLASSES = ("lower", "upper")
HAS_INCOME_CLASS = RowValidator({"unknown_class": f"income_class IN {INCOME_CLASSES}"})
COMPLETE_CENSUS = (
    RowValidator({"missing_number": sql.all_finite(CENSUS_NUMERIC_FEATURES)})
    & HAS_INCOME_CLASS
)

PASSENGER_CATEGORICAL_FEATURES = ("pclass", "sex", "embarked")
PASSENGER_NUMERIC_FEATURES = ("age", "sibsp", "parch", "fare")
PASSENGER_FEATURES = PASSENGER_CATEGORICAL_FEATURES + PASSENGER_NUMERIC_FEATURES
HAS_SURVIVAL_LABEL = RowValidator({"unlabelled": "survived IN (0, 1)"})

FLOWER_WIDTHS = ("sepal_width", "petal_width")
COMPLETE_FLOWERS = RowValidator(
    {
        "missing_width": sql.all_finite(FLOWER_WIDTHS),
        "unlabelled": "species IS NOT NULL",
    }
)


def respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``wage_survey`` and validate its schema."""
    df = read_table(spark, data_dir, "wage_survey")
    validate_fields(df, WAGE_FIELDS)
    return df


def load_wage_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load respondents with a valid wage."""
    return HAS_WAGE.usable(respondents(spark, data_dir))


def valid_wage_or_null() -> Column:
    """Return the wage if it is valid, otherwise null."""
    return F.when(HAS_WAGE.passes(), col("wage"))


def load_complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load respondents with a valid wage and all three numeric features, and add a ``split`` column."""
    return hash_split(
        COMPLETE_RESPONSES.usable(respondents(spark, data_dir)), KEY, SEED
    )


def load_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery ID and feature columns of ``wage_feed``, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "wage_feed")
        .select(DELIVERY, *WAGE_FEATURES)
        .distinct()
    )


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``census_income`` table."""
    return read_table(spark, data_dir, "census_income")


def load_complete_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load census rows with a valid income class and all six numeric features, and add a ``split`` column."""
    return hash_split(COMPLETE_CENSUS.usable(census(spark, data_dir)), KEY, SEED)


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``flowers`` table."""
    return read_table(spark, data_dir, "flowers")


def load_passengers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PASSENGER_FEATURES
) -> DataFrame:
    """Load deduplicated passengers. Duplicates are identical, so comparing the key and ``columns`` is enough."""
    return read_table(spark, data_dir, "passengers").select(KEY, *columns).distinct()


def load_labelled_passengers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PASSENGER_FEATURES
) -> DataFrame:
    """Load passengers with a valid label, including the ``survived`` column."""
    return HAS_SURVIVAL_LABEL.usable(
        load_passengers(spark, data_dir, [*columns, "survived"])
    )


def wage_ridge(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the stored linear model for log wage."""
    return load_linear_model(spark, data_dir, "wage_ridge", Link.LOG10)


def income_logit(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the stored logistic model for the upper income class."""
    return load_linear_model(
        spark, data_dir, "income_logit", Link.LOGIT, INCOME_CLASSES
    )


def species_softmax(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the stored softmax model for flower species."""
    return load_linear_model(spark, data_dir, "species_softmax", Link.SOFTMAX)


def wage_boost(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the stored boosted tree model for wage."""
    return load_tree_model(spark, data_dir, "wage_boost")


def load_survival_forest(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the stored random forest for survival probability."""
    return load_tree_model(spark, data_dir, "survival_forest", ("0", "1"))
