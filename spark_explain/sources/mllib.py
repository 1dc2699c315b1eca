"""Convert fitted MLlib models to the model types used by this library's explainers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import Model as FittedStage
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.models.base import Input
from spark_explain.models.linear import LinearModel, Link, Term
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.plans.bounded import collect_bounded
from spark_explain.plans.layout import new_folder
from spark_explain.sources.model_tables import MAX_MODEL_ROWS, trees_from_rows

_TREE_CLASSIFIERS = (DecisionTreeClassificationModel, RandomForestClassificationModel)
_TREE_REGRESSORS = (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    GBTRegressionModel,
)


def from_mllib(
    spark: SparkSession, model: FittedStage, inputs: Sequence[Input]
) -> LinearModel | TreeEnsemble:
    """Convert a linear or logistic regression, a tree-based regressor, or a binary tree or forest classifier.

    ``inputs`` describes the feature vector, in order. Tree models must be fitted with all features as continuous.
    Classes are named by their MLlib label: ``"0"``, ``"1"`` and so on.
    """
    if isinstance(model, LinearRegressionModel | LogisticRegressionModel):
        return _convert_linear_model(model, tuple(inputs))
    if isinstance(model, _TREE_REGRESSORS) or (
        isinstance(model, _TREE_CLASSIFIERS) and model.numClasses == 2
    ):
        return _convert_tree_model(spark, model, tuple(inputs))
    raise TypeError(f"Cannot convert this {type(model).__name__}.")


def unbin_thresholds(model: TreeEnsemble, binning_model: PipelineModel) -> TreeEnsemble:
    """Map split thresholds from bin indices back to the original feature values.

    The model's features must be the outputs of the fitted ``EvenBins``, in the same order.
    """
    upper_bounds = [
        np.nextafter(splits[1:], -np.inf)
        for splits in binning_model.stages[0].getSplitsArray()
    ]

    def unbin_tree(tree: Tree) -> Tree:
        thresholds = [
            upper_bounds[i][int(bin_no)] if i >= 0 else 0.0
            for i, bin_no in zip(tree.feature, tree.threshold)
        ]
        return replace(tree, threshold=np.array(thresholds))

    return replace(model, trees=tuple(map(unbin_tree, model.trees)))


def _convert_linear_model(
    model: LinearRegressionModel | LogisticRegressionModel, inputs: tuple[Input, ...]
) -> LinearModel:
    terms = tuple(Term(item.feature, item) for item in inputs)
    if isinstance(model, LinearRegressionModel):
        return LinearModel(
            inputs,
            terms,
            model.coefficients.toArray()[None],
            np.array([model.intercept]),
        )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    link = Link.LOGIT if len(intercepts) == 1 else Link.SOFTMAX
    return LinearModel(
        inputs,
        terms,
        weights,
        intercepts,
        link,
        tuple(map(str, range(model.numClasses))),
    )


def _convert_tree_model(
    spark: SparkSession, model: FittedStage, inputs: tuple[Input, ...]
) -> TreeEnsemble:
    """Save the model to the shared folder and read its nodes back, as MLlib only exposes them in saved models."""
    is_classifier = isinstance(model, _TREE_CLASSIFIERS)
    folder = new_folder(spark, "mllib")
    model.save(folder)
    model_df = spark.read.parquet(f"{folder}/data")
    if "treeID" in model_df.columns:
        model_df = model_df.select("treeID", "nodeData.*")
        n_trees = model.getNumTrees
        weights = (
            model.treeWeights
            if isinstance(model, GBTRegressionModel)
            else [1 / n_trees] * n_trees
        )
    else:
        model_df = model_df.withColumn("treeID", F.lit(0))
        weights = [1.0]

    # impurityStats holds per-class weights for classifiers, or the target's weight, sum and sum of squares otherwise.
    features = [item.feature for item in inputs]
    split = col("split")
    impurity_stats = col("impurityStats")
    cover = (
        impurity_stats[0] + impurity_stats[1] if is_classifier else impurity_stats[0]
    )
    split_check = F.when(
        split["numCategories"] > 0,
        F.raise_error("Splits on sets of levels are not supported."),
    )
    nodes_df = model_df.select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        F.get(F.lit(features), split["featureIndex"]).alias("feature"),
        split_check.otherwise(
            F.zeroifnull(F.get(split["leftCategoriesOrThreshold"], 0))
        ).alias("threshold"),
        (impurity_stats[1] / cover).alias("leaf_value"),
        cover.alias("cover"),
        F.get(F.lit(weights), "treeID").alias("tree_weight"),
    )
    trees = trees_from_rows(
        features, collect_bounded(nodes_df, MAX_MODEL_ROWS, "nodes")
    )
    return TreeEnsemble(inputs, trees, ("0", "1") if is_classifier else ())
