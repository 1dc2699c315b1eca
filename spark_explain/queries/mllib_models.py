"""Queries that build, validate and explain custom MLlib classifier pipelines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.datasets import FLOWER_WIDTHS, KEY, PASSENGER_FEATURES, SEED
from spark_explain.functions import metrics
from spark_explain.functions.columns import col
from spark_explain.operators import estimators
from spark_explain.operators.attributions import mean_contributions
from spark_explain.operators.explanation import Background
from spark_explain.operators.sampling import IS_TEST, IS_TRAIN, Folds, hash_split
from spark_explain.operators.shapley import explain
from spark_explain.operators.stages import UNSAMPLED_MAX_BINS, EvenBins
from spark_explain.plans.layout import (
    COPIES,
    cut_lineage,
    deduplicate_with_counts,
    spread,
)
from spark_explain.recipes import tree_encoding
from spark_explain.sources.mllib import from_mllib, unbin_thresholds


def _survival_classifier() -> Pipeline:
    binner = EvenBins(PASSENGER_FEATURES, max_bins=32)
    return Pipeline(
        stages=[
            tree_encoding(
                datasets.PASSENGER_CATEGORICAL_FEATURES,
                datasets.PASSENGER_NUMERIC_FEATURES,
            ),
            binner,
            VectorAssembler(inputCols=binner.outputs, outputCol="features"),
            DecisionTreeClassifier(
                labelCol="survived", maxDepth=5, maxBins=UNSAMPLED_MAX_BINS, seed=SEED
            ),
        ]
    )


def _split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(
        hash_split(
            spread(datasets.load_labelled_passengers(spark, data_dir), KEY), KEY, SEED
        )
    )


def mllib_classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an MLlib decision tree pipeline and return each passenger's encoded features and survival probability."""
    df = _split_passengers(spark, data_dir)
    scored_df = _survival_classifier().fit(df.filter(IS_TRAIN)).transform(df)
    return scored_df.select(
        KEY,
        "split",
        *PASSENGER_FEATURES,
        vector_to_array("probability")[1].alias("probability"),
    )


def mllib_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an MLlib survival tree's accuracy on five stratified folds, refitting preprocessing in each fold."""
    folds = Folds(repeats=1)
    df = folds.balanced(_split_passengers(spark, data_dir), KEY, stratify="survived")
    accuracy = metrics.accuracy("survived", "prediction")
    scores_df, _ = estimators.cross_validate(
        _survival_classifier(), df, folds, accuracy
    )
    return scores_df


def mllib_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an MLlib survival tree's decrease in test accuracy when each raw feature is permuted (five repeats)."""
    df = _split_passengers(spark, data_dir)
    model = _survival_classifier().fit(df.filter(IS_TRAIN))
    accuracy = metrics.accuracy("survived", "prediction")
    return estimators.permutation_importance(
        model, df.filter(IS_TEST), KEY, PASSENGER_FEATURES, accuracy
    )


def mllib_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an MLlib survival tree's Shapley importance on the test rows, with all training rows as background."""
    df = _split_passengers(spark, data_dir)
    encoder, binner, _, tree = _survival_classifier().fit(df.filter(IS_TRAIN)).stages
    model = unbin_thresholds(from_mllib(spark, tree, encoder.inputs), binner)
    return mean_contributions(
        explain(model, df.filter(IS_TEST), [], Background(df.filter(IS_TRAIN)))
    )


def mllib_black_box_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per species, each width's Shapley importance for the naive Bayes probability of that species.

    Only the model's ``transform`` method is used, so this approach works for MLlib models that cannot be converted.
    """
    df = hash_split(
        datasets.COMPLETE_FLOWERS.usable(datasets.flowers(spark, data_dir)), KEY, SEED
    )
    stages = [
        StringIndexer(
            inputCol="species",
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(FLOWER_WIDTHS), outputCol="features"),
        NaiveBayes(modelType="gaussian"),
    ]
    train_df = df.filter(IS_TRAIN)
    model = Pipeline(stages=stages).fit(train_df)
    background = Background.sample(train_df, KEY, FLOWER_WIDTHS)
    # A species without training rows has probability 0.
    true_class_prob = F.zeroifnull(
        F.get(vector_to_array("probability"), col("label").cast("int"))
    )
    deduped_df = deduplicate_with_counts(df, ["species", *FLOWER_WIDTHS]).withColumn(
        "widths", F.array(*FLOWER_WIDTHS)
    )
    keep_cols = ["species", "widths", COPIES]
    explanation = estimators.explain_transformer(
        model, deduped_df, keep_cols, FLOWER_WIDTHS, true_class_prob, background
    )
    return mean_contributions(replace(explanation, copies=COPIES), by=["species"])
