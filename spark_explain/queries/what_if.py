"""What-if analysis of saved models: ICE curves, partial dependence and counterfactuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_explain import datasets
from spark_explain.datasets import KEY
from spark_explain.operators import dependence
from spark_explain.operators.counterfactuals import search_counterfactuals
from spark_explain.operators.single_edits import find_single_edits
from spark_explain.plans.layout import cut_lineage, spread


def _materialize_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the passengers so that later passes do not repeat the deduplication."""
    return cut_lineage(spread(datasets.load_passengers(spark, data_dir), KEY))


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with the saved forest over a 20-point age grid.

    Differently shaped curves indicate interactions between age and other features, which averaging would hide.
    """
    df = _materialize_passengers(spark, data_dir)
    grid = dependence.percentile_grids(df, ["age"]).get("age", [])
    return dependence.ice_curves(
        datasets.load_survival_forest(spark, data_dir), df, [KEY], "age", grid
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's mean predicted wage at each level or grid value of each feature."""
    model = datasets.wage_boost(spark, data_dir)
    df = datasets.respondents(spark, data_dir)
    grids = dependence.percentile_grids(
        df, [item.feature for item in model.inputs if not item.is_category]
    )
    return dependence.partial_dependence(model, df, grids)


def counterfactual_single_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row predicted as lower income, find the smallest change to each numeric feature that flips the class."""
    return find_single_edits(
        datasets.income_logit(spark, data_dir), datasets.census(spark, data_dir), KEY
    )


def counterfactual_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three close, plausible and diverse counterfactuals per passenger for the saved forest.

    Each result row holds the modified passenger, the ``changed`` features, their ``distance`` and both predictions.
    """
    return search_counterfactuals(
        datasets.load_survival_forest(spark, data_dir),
        _materialize_passengers(spark, data_dir),
        KEY,
    )
