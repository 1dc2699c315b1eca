import pickle
import tracemalloc
from dataclasses import replace

import brute_force
import numpy as np
import pytest
from comparing import assert_same_table
from pyspark.serializers import CloudPickleSerializer

from spark_explain.models import trees
from spark_explain.models.base import Input, PredictionFunction
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators import decision_table, forest, permutation, tree_statistics
from spark_explain.operators.decision_table import (
    DecisionTable,
    optimize_for_permutations,
)
from spark_explain.operators.forest import Forest, fit_forest
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.operators.scoring import predict_with_models
from spark_explain.plans import blocks

INPUTS = tuple(map(Input, "abcde"))
SIZES = np.array([12, 3, 9, 2, 7])


def make_full_tree(rng, depth, weight):
    nodes = np.arange(2 ** (depth + 1) - 1)
    feature = np.where(
        nodes < len(nodes) // 2, rng.integers(len(SIZES), size=len(nodes)), -1
    )
    left, right = np.where(feature < 0, -1, [2 * nodes + 1, 2 * nodes + 2])
    threshold = rng.integers(SIZES[feature] - 1) + 0.5
    value = rng.integers(3, size=len(nodes)) / 2
    return Tree(feature, threshold, left, right, value, np.ones(len(nodes)), weight)


@pytest.fixture
def model(monkeypatch):
    """Return a forest too large for bitmask scoring, with few distinct leaf values so that many scores tie at 0.5."""
    monkeypatch.setattr(trees, "MAX_MASKED_LEAVES", 1000)
    rng = np.random.default_rng(0)
    return TreeEnsemble(
        INPUTS, tuple(make_full_tree(rng, 11, 0.1) for _ in range(10)), ("0", "1")
    )


@pytest.fixture
def table():
    rng = np.random.default_rng(1)
    columns = dict(zip("abcde", rng.integers(SIZES, size=(1500, 5)).astype(float).T))
    return columns | {"id": np.arange(1500), "y": rng.integers(2, size=1500)}


@pytest.fixture
def shipped(monkeypatch):
    """Record the pickled size in bytes of each closure sent to executors."""
    sizes = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(self, function):
        sizes.append(len(pickled := original_dumps(self, function)))
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    return sizes


def count_nodes(model):
    return sum(len(tree.feature) for tree in model.trees)


def build_feature_matrix(columns):
    return np.column_stack([columns[item.feature] for item in INPUTS])


def test_permutation_importance_bounds_closure_size(frame, model, table, shipped):
    df = frame(**table)
    actual = permutation_importance(model, df, "id", "y", Metric.ACCURACY).toArrow()
    assert max(shipped) < 6 * count_nodes(model)
    expected = permutation_importance(
        PredictionFunction.of(model), df, "id", "y", Metric.ACCURACY
    ).toArrow()
    assert_same_table(actual, expected, rtol=1e-12)


def test_packing_bounds_peak_memory_and_preserves_predictions(model, table):
    tracemalloc.start()
    packed = model.packed()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    actual = pickle.loads(pickle.dumps(packed)).predict(
        list(build_feature_matrix(table).T)
    )[0]
    np.testing.assert_allclose(
        actual, brute_force.ensemble(model, build_feature_matrix(table))
    )
    assert peak_bytes < 16 * count_nodes(model)


def assert_same_forest(first, second):
    for first_tree, second_tree in zip(first.trees, second.trees, strict=True):
        for name in ("feature", "threshold", "value", "cover"):
            np.testing.assert_array_equal(
                getattr(first_tree, name), getattr(second_tree, name)
            )


def test_batched_split_search_produces_same_forest(frame, table, monkeypatch):
    df = frame(**table)
    config = Forest(n_trees=2, max_depth=4)
    unbatched_model = fit_forest(df, "id", INPUTS, "y", config)
    monkeypatch.setattr(forest, "SEARCH_BINS", 120)
    assert_same_forest(unbatched_model, fit_forest(df, "id", INPUTS, "y", config))


def test_merged_blocks_produce_same_forest(frame, table, monkeypatch):
    df = frame(**table).repartition(20)
    config = Forest(n_trees=2, max_depth=3)
    merged_blocks_model = fit_forest(df, "id", INPUTS, "y", config)
    monkeypatch.setattr(blocks, "JOINED_BYTES", 0)
    assert_same_forest(merged_blocks_model, fit_forest(df, "id", INPUTS, "y", config))


@pytest.mark.parametrize(
    ("features", "table_bytes", "n_walked"),
    [(3, 1 << 20, 0), (3, 200, 3024), (5, 1 << 20, 0)],
)
def test_decision_table_matches_forest_predictions(
    frame, model, table, monkeypatch, features, table_bytes, n_walked
):
    monkeypatch.setattr(decision_table, "MAX_SLAB_FEATURES", features)
    monkeypatch.setattr(decision_table, "MAX_TABLE_BYTES", table_bytes)
    feature_grid = list(np.indices(SIZES).reshape(len(SIZES), -1).astype(float))
    scores = model.predict(feature_grid)[0]
    assert np.isclose(scores, 0.5).sum() > 100
    lookup_table = optimize_for_permutations(
        model, frame(**table), model.features, repeats=10
    )
    assert isinstance(lookup_table, DecisionTable)

    traversal_counts, score_fn = [], model.walk.scores
    monkeypatch.setattr(
        model.walk,
        "scores",
        lambda bins: traversal_counts.append(len(bins[0])) or score_fn(bins),
    )
    np.testing.assert_array_equal(lookup_table.decide(feature_grid), scores > 0.5)
    assert sum(traversal_counts) == n_walked


def test_permutation_importance_with_decision_table_matches_tree_traversal(
    frame, model, table, monkeypatch
):
    df = frame(**table)
    expected = permutation_importance(
        model, df, "id", "y", Metric.BALANCED_ACCURACY
    ).toArrow()
    monkeypatch.setattr(permutation, "MIN_TABULATED_ROWS", 0)
    monkeypatch.setattr(decision_table, "MAX_TABLE_BYTES", 400)
    actual = permutation_importance(
        model, df, "id", "y", Metric.BALANCED_ACCURACY
    ).toArrow()
    assert_same_table(actual, expected, rtol=1e-12)


def test_predict_with_models_bounds_closure_size(frame, model, table, shipped):
    scored = (
        predict_with_models({1: model, 2: model}, frame(**table), ["id"], "model")
        .orderBy("model", "id")
        .toArrow()
    )
    assert max(shipped) < 6 * count_nodes(model)
    np.testing.assert_allclose(
        scored["prediction"],
        np.tile(brute_force.ensemble(model, build_feature_matrix(table)), 2),
    )


def test_compute_node_sums_bounds_closure_size_per_pass(
    frame, model, table, shipped, monkeypatch
):
    monkeypatch.setattr(tree_statistics, "MAX_PASS_LEAVES", 9000)
    actual = tree_statistics.compute_node_sums(model, frame(**table), "y", origin=-1.0)
    assert max(shipped) < 32 * 9000
    for tree, sums in zip(model.trees, actual, strict=True):
        nodes = np.arange(len(tree.feature))
        leaves = brute_force.walk(
            replace(tree, value=nodes, weight=1), build_feature_matrix(table)
        ).astype(int)
        leaf_sums = [
            np.bincount(leaves, (table["y"] + 1) ** power, len(nodes))
            for power in range(3)
        ]
        np.testing.assert_array_equal(sums, tree.roll_up(np.column_stack(leaf_sums)))
