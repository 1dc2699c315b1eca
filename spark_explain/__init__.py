"""Fit, evaluate and explain predictive models on Spark tables of any size.

The exports below cover the typical workflow from a table to an explanation. The rest of the API is in
``operators``; ``queries`` and ``jobs`` apply it to the bundled datasets.
"""

import sys

from pyspark import cloudpickle

from spark_explain.models.base import Input, Model, PredictionFunction
from spark_explain.models.linear import LinearModel, Link
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.boosting import Boosting, fit_boosting
from spark_explain.operators.explanation import Background, Explanation, Method
from spark_explain.operators.features import (
    ColumnTransform,
    MeanImpute,
    OneHot,
    Ordinal,
    Passthrough,
    StandardScale,
)
from spark_explain.operators.forest import Forest, fit_forest
from spark_explain.operators.logistic import fit_logistic, fit_softmax
from spark_explain.operators.moments import Regression
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.operators.regression_tree import fit_regression_tree
from spark_explain.operators.ridge import fit_ridge, fit_ridge_cv
from spark_explain.operators.sampling import Folds, exact_split, hash_split
from spark_explain.operators.shapley import explain
from spark_explain.operators.stages import EvenBins, Learner, TransformedTarget
from spark_explain.operators.tree_regressor import TreeRegressor
from spark_explain.session import get_session
from spark_explain.sources.mllib import from_mllib

__all__ = [
    "Background",
    "Boosting",
    "ColumnTransform",
    "EvenBins",
    "Explanation",
    "Folds",
    "Forest",
    "Input",
    "Learner",
    "LinearModel",
    "Link",
    "MeanImpute",
    "Method",
    "Metric",
    "Model",
    "OneHot",
    "Ordinal",
    "Passthrough",
    "PredictionFunction",
    "Regression",
    "StandardScale",
    "TransformedTarget",
    "TreeEnsemble",
    "TreeRegressor",
    "exact_split",
    "explain",
    "fit_boosting",
    "fit_forest",
    "fit_logistic",
    "fit_regression_tree",
    "fit_ridge",
    "fit_ridge_cv",
    "fit_softmax",
    "from_mllib",
    "get_session",
    "hash_split",
    "permutation_importance",
]

# Pickle helpers by value so they ship with each task; executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
