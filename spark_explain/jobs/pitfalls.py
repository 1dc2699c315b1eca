"""Two studies that demonstrate the limitations of model explanations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spark_explain.datasets import KEY
from spark_explain.functions import metrics
from spark_explain.functions.columns import all_finite
from spark_explain.models.base import Input
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators.bands import regression_band
from spark_explain.operators.explanation import Background, Method
from spark_explain.operators.ranking import union_results
from spark_explain.operators.regression_tree import RegressionTree
from spark_explain.operators.shapley import explain
from spark_explain.operators.summaries import joint_distribution
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import spread, run_concurrently
from spark_explain.sources.causal import SCENARIOS, generate_causal_points
from spark_explain.sources.published import JobOutput
from spark_explain.sources.tables import read_table

BINARY_FEATURES = ("x0", "x1")
SPLIT_ORDERS = {"x0_first": ("x0", "x1"), "x1_first": ("x1", "x0")}


def causal_scenario_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scenarios: Sequence[str] = tuple(SCENARIOS),
) -> DataFrame:
    """Show that three causal structures produce the same moments and the same regression line.

    A model learns associations, so its explanations do not imply causation. For each scenario, writes ``counts``
    (joint and marginal), ``bands`` (the regression line's 95% confidence band) and ``report``.
    """
    points_df = generate_causal_points(
        spread(read_table(spark, data_dir, "bit_pairs"), KEY), KEY, scenarios
    )
    slope, intercept = metrics.least_squares_line("x", "y")
    moments_df = points_df.groupBy("scenario").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_samp("x").alias("var_x"),
        F.var_samp("y").alias("var_y"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )
    job_output = JobOutput(spark, output, "causal_scenario_study")
    report_df, _, _ = run_concurrently(
        spark,
        lambda: job_output.publish("report", moments_df),
        lambda: job_output.publish(
            "counts", joint_distribution(points_df, ["scenario"], "x", "y")
        ),
        lambda: job_output.publish(
            "bands", regression_band(points_df, "x", "y", by=["scenario"])
        ),
    )
    return report_df


def twin_tree_shapley_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show that two trees with identical predictions have different path-dependent Shapley values.

    Rows are aggregated into at most four groups, one per feature combination. Weighted by row count, these are
    equivalent to using the full table as the background. Writes ``nodes`` (for both trees) and ``report``.
    """
    df = (
        read_table(spark, data_dir, "bit_pairs")
        .filter("x0 IN (0, 1) AND x1 IN (0, 1)")
        .filter(all_finite(["y"]))
    )
    summary_df = df.groupBy(*BINARY_FEATURES).agg(
        F.count("*").alias("n"),
        F.avg("y").alias("mean"),
        F.var_pop("y").alias("variance"),
    )
    groups = summary_df.collect()
    if not groups:
        raise ValueError("There are no rows to fit.")
    groups_df = create_local_df(spark, groups, summary_df.schema)
    trees = {
        name: _build_tree_with_split_order(groups, order)
        for name, order in SPLIT_ORDERS.items()
    }
    nodes_df = union_results(
        {name: tree.node_table(spark) for name, tree in trees.items()}, "tree"
    )
    shapley_df = union_results(
        {
            name: _explain_with_each_method(tree.model, groups_df)
            for name, tree in trees.items()
        },
        "tree",
    )
    job_output = JobOutput(spark, output, "twin_tree_shapley_study")
    report_df, _ = run_concurrently(
        spark,
        lambda: job_output.publish("report", shapley_df),
        lambda: job_output.publish("nodes", nodes_df.coalesce(1)),
    )
    return report_df


def _build_tree_with_split_order(
    groups: Sequence[Row], order: Sequence[str]
) -> RegressionTree:
    """Build a tree that splits on the binary features in ``order``, skipping splits that would leave a child empty."""
    nodes = []

    def add_node(node_groups: Sequence[Row]) -> int:
        node_id = len(nodes)
        n_rows = sum(group.n for group in node_groups)
        mean = sum(group.n * group.mean for group in node_groups) / n_rows
        variance = (
            sum(
                group.n * (group.variance + (group.mean - mean) ** 2)
                for group in node_groups
            )
            / n_rows
        )
        nodes.append([-1, -1, -1, mean, n_rows, variance])
        split_feature = next(
            (
                name
                for name in order
                if len({group[name] for group in node_groups}) == 2
            ),
            None,
        )
        if split_feature:
            children = [
                add_node(
                    [group for group in node_groups if group[split_feature] == value]
                )
                for value in (0, 1)
            ]
            nodes[node_id][:3] = BINARY_FEATURES.index(split_feature), *children
        return node_id

    add_node(groups)
    feature, left, right, means, covers, variances = map(np.array, zip(*nodes))
    tree = Tree(feature, np.where(feature < 0, 0, 0.5), left, right, means, covers)
    return RegressionTree(
        TreeEnsemble(tuple(map(Input, BINARY_FEATURES)), (tree,)), variances
    )


def _explain_with_each_method(model: TreeEnsemble, groups_df: DataFrame) -> DataFrame:
    full_background = Background(groups_df, weight="n")
    results = {}
    for method, background in (
        (Method.EXACT, full_background),
        (Method.INTERVENTIONAL, full_background),
        (Method.TREE_PATH, None),
    ):
        explanation = explain(
            model, groups_df.coalesce(1), BINARY_FEATURES, background, method
        )
        results[method.value] = explanation.long(prediction=explanation.output()).drop(
            "feature_value"
        )
    return union_results(results, "method")
