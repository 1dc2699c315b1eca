"""Load and save models as three Parquet tables: ``model_inputs``, ``linear_terms`` and ``tree_nodes``.

Any tool that can write Parquet can export a model in this format. The columns ``null_level``, ``link`` and
``is_indicator`` are optional.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Row, SparkSession

from spark_explain.functions.columns import col
from spark_explain.models.base import Input, Model
from spark_explain.models.linear import INTERCEPT, LinearModel, Link, Term
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.plans.bounded import collect_bounded, create_local_df
from spark_explain.plans.layout import run_concurrently
from spark_explain.sources.tables import table_path

MAX_MODEL_ROWS = 2_000_000

_COLUMNS = {
    "model_inputs": (
        "input_no int, is_category boolean, levels array<string>, null_level string, "
        "fill_value double, center double, spread double"
    ),
    "linear_terms": "outcome string, term string, level_name string, is_indicator boolean, weight double, link string",
    "tree_nodes": (
        "tree_no int, node_no int, left_no int, right_no int, "
        "threshold double, leaf_value double, cover long, tree_weight double"
    ),
}


def _schema(*tables: str) -> str:
    return ", ".join(
        ["model_name string, feature string", *(_COLUMNS[table] for table in tables)]
    )


def _read_model_rows(
    spark: SparkSession, folder: str, name: str, params_table: str
) -> tuple[list[Input], list[Row]]:
    """Read a model's inputs and its term or node rows in a single Spark job."""
    tables = ("model_inputs", params_table)
    models_df = spark.read.schema(_schema(*tables)).parquet(
        *(table_path(folder, table) for table in tables)
    )
    rows = collect_bounded(
        models_df.filter(col("model_name") == name).coalesce(1),
        MAX_MODEL_ROWS,
        "model rows",
    )
    inputs = [
        (
            Input(row.feature, tuple(row.levels), row.null_level)
            if row.is_category
            else Input(
                row.feature, fill=row.fill_value, center=row.center, spread=row.spread
            )
        )
        for row in sorted(
            (row for row in rows if row.input_no is not None),
            key=lambda row: row.input_no,
        )
    ]
    if not 0 < len(inputs) < len(rows):
        raise ValueError(f"There is no model {name!r} in {tables} under {folder}.")
    return inputs, [row for row in rows if row.input_no is None]


def load_linear_model(
    spark: SparkSession,
    folder: str,
    name: str,
    link: Link | None = None,
    classes: Sequence[str] = (),
) -> LinearModel:
    """Load a linear model. Pass ``link`` if it is not stored, and the two ``classes`` for a logit model."""
    stored_inputs, rows = _read_model_rows(spark, folder, name, "linear_terms")
    link = link or Link(rows[0].link or Link.IDENTITY)
    outcomes = sorted({row.outcome for row in rows})

    def get_level(row: Row) -> str | None:
        return row.level_name if row.is_indicator or row.level_name else None

    inputs = {item.feature: item for item in stored_inputs}
    keys = sorted(
        {(row.term, row.feature, get_level(row)) for row in rows if row.feature},
        key=lambda key: key[:2],
    )
    for _, feature, level in keys:
        if level is not None and level not in inputs[feature].levels:
            inputs[feature] = replace(
                inputs[feature], levels=(*inputs[feature].levels, level)
            )
    term_indices = {key: i for i, key in enumerate(keys)}
    weights = np.zeros((len(outcomes), len(keys) + 1))
    for row in rows:
        weights[
            outcomes.index(row.outcome),
            term_indices.get((row.term, row.feature, get_level(row)), -1),
        ] += row.weight
    return LinearModel(
        tuple(inputs.values()),
        tuple(Term(term, inputs[feature], level) for term, feature, level in keys),
        weights[:, :-1],
        weights[:, -1],
        link,
        tuple(outcomes if link == Link.SOFTMAX else classes),
    )


def trees_from_rows(features: Sequence[str], rows: Sequence[Row]) -> tuple[Tree, ...]:
    """Build trees from rows with the ``tree_nodes`` schema."""
    feature_indices = {feature: i for i, feature in enumerate(features)}
    nodes_by_tree = defaultdict(list)
    for row in rows:
        nodes_by_tree[row.tree_no].append(row.asDict())
    trees = []
    for tree_no, nodes in sorted(nodes_by_tree.items()):
        nodes.sort(key=lambda node: (node["node_no"] != 0, node["node_no"]))
        node_indices = {node["node_no"]: i for i, node in enumerate(nodes)} | {-1: -1}
        trees.append(
            Tree(
                feature=np.array(
                    [
                        (
                            -1
                            if node["left_no"] == -1
                            else feature_indices[node["feature"]]
                        )
                        for node in nodes
                    ]
                ),
                threshold=np.array([node["threshold"] for node in nodes]),
                left=np.array([node_indices[node["left_no"]] for node in nodes]),
                right=np.array([node_indices[node["right_no"]] for node in nodes]),
                value=np.array([node["leaf_value"] for node in nodes]),
                cover=np.array([node["cover"] for node in nodes], dtype=float),
                weight=nodes[0]["tree_weight"],
                number=tree_no,
                node_numbers=np.array([node["node_no"] for node in nodes]),
            )
        )
    return tuple(trees)


def load_tree_model(
    spark: SparkSession, folder: str, name: str, classes: Sequence[str] = ()
) -> TreeEnsemble:
    """Load a tree ensemble. Pass two ``classes`` if it predicts the probability of the second class."""
    inputs, rows = _read_model_rows(spark, folder, name, "tree_nodes")
    trees = trees_from_rows([item.feature for item in inputs], rows)
    return TreeEnsemble(tuple(inputs), trees, tuple(classes))


def _term_rows(model: LinearModel) -> list[tuple]:
    outcomes = model.classes[-model.n_outputs :] or ("target",)
    rows = []
    for outcome, weights, intercept in zip(outcomes, model.weights, model.intercepts):
        rows.append(("", outcome, INTERCEPT, "", False, intercept, model.link.value))
        rows += [
            (
                term.input.feature,
                outcome,
                term.name,
                term.level or "",
                term.level is not None,
                weight,
                model.link.value,
            )
            for term, weight in zip(model.terms, weights)
        ]
    return rows


def _node_rows(model: TreeEnsemble) -> list[tuple]:
    features = [*model.features, ""]
    return [
        (
            features[feature],
            tree.number,
            node,
            left,
            right,
            threshold,
            value * (feature < 0),
            int(cover),
            tree.weight,
        )
        for tree in model.trees
        for node, (feature, left, right, threshold, value, cover) in enumerate(
            zip(
                tree.feature,
                tree.left,
                tree.right,
                tree.threshold,
                tree.value,
                tree.cover,
            )
        )
    ]


def _input_rows(model: Model) -> list[tuple]:
    return [
        (
            item.feature,
            i,
            item.is_category,
            item.levels or (),
            item.null_level,
            item.fill,
            item.center,
            item.spread,
        )
        for i, item in enumerate(model.inputs)
    ]


def save_models(
    spark: SparkSession, models: Mapping[str, LinearModel | TreeEnsemble], folder: str
) -> None:
    """Write each model's levels, scaling and weights or nodes. ``folder`` must not already contain model tables."""
    rows_by_table = defaultdict(list)
    for name, model in models.items():
        table, to_rows = (
            ("linear_terms", _term_rows)
            if isinstance(model, LinearModel)
            else ("tree_nodes", _node_rows)
        )
        rows_by_table[table] += [(name, *row) for row in to_rows(model)]
        rows_by_table["model_inputs"] += [(name, *row) for row in _input_rows(model)]

    def write_table(table: str) -> None:
        create_local_df(spark, rows_by_table[table], _schema(table)).coalesce(
            1
        ).write.parquet(table_path(folder, table))

    run_concurrently(spark, *(partial(write_table, table) for table in rows_by_table))
