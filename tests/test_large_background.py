"""Test Shapley values with distributed background datasets that are not collected to the driver."""

import brute_force
import numpy as np
import pandas as pd
import pytest
from brute_force import (
    ensemble,
    inputs,
    linear_scores,
    build_coalition_inputs,
    shapley,
    softmax,
)
from comparing import assert_rows, assert_same_table

from spark_explain import datasets
from spark_explain.models.base import Input, PredictionFunction
from spark_explain.models.linear import LinearModel, Link, Term
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators import explanation, large_background, losses
from spark_explain.operators.explanation import Background, Method, weighted_sample
from spark_explain.operators.shapley import explain
from spark_explain.queries import explaining

INPUTS = tuple(Input(name) for name in "abc")


@pytest.fixture
def values():
    """Return a feature matrix in which every third row is identical."""
    x = np.random.default_rng(0).integers(5, size=(60, 3)).astype(float)
    x[::3] = x[0]
    return x


@pytest.fixture
def rows(frame, values):
    return frame(
        id=range(60),
        label=np.arange(60) % 2,
        weight=np.arange(60) % 4,
        **dict(zip("abc", values.T)),
    )


def use_small_tiles(monkeypatch):
    monkeypatch.setattr(explanation, "MAX_LOCAL_BACKGROUND", 5)
    monkeypatch.setattr(large_background, "TILE_ROWS", 3)


def test_full_background_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    model = datasets.species_softmax(spark, data_dir)
    flowers = pd.read_parquet(f"{data_dir}/flowers.parquet")
    flowers = flowers.replace([np.inf, -np.inf], np.nan).sort_values("row_id")
    x = inputs(model, flowers)
    assert len(np.unique(x, axis=0)) > explanation.MAX_LOCAL_BACKGROUND
    result_df = explaining.shap_black_box_full_background(spark, data_dir)
    actual = result_df.toArrow().to_pandas().set_index(["feature", "row_id", "outcome"])
    assert len(actual) == 12 * len(flowers) and actual.index.is_unique
    assert actual.groupby(["row_id", "feature"]).phi.sum().abs().max() < 1e-8

    sample = actual.loc[
        pd.MultiIndex.from_product(
            [model.features, flowers.row_id[::100], model.classes]
        )
    ]
    phi = shapley(
        lambda coalition: softmax(
            linear_scores(model, build_coalition_inputs(x[::100], x, coalition))
        ).mean(axis=1),
        4,
    )
    np.testing.assert_allclose(sample.phi, phi.ravel(), atol=1e-9)
    np.testing.assert_allclose(
        sample.base_value[:3], softmax(linear_scores(model, x)).mean(axis=0)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("method", [Method.EXACT, Method.INTERVENTIONAL])
def test_small_tiles_and_salted_joins_match_brute_force(
    rows, values, monkeypatch, method
):
    use_small_tiles(monkeypatch)
    monkeypatch.setattr("spark_explain.operators.shapley.MAX_PATTERN_COUNTS", 1)
    monkeypatch.setattr("spark_explain.plans.lookup.MAX_BROADCAST_BYTES", 0)
    model = TreeEnsemble(
        INPUTS, (brute_force.make_random_tree(np.random.default_rng(1), 3, 20),)
    )

    def coalition_value(coalition):
        return np.average(
            ensemble(model, build_coalition_inputs(values, values, coalition)),
            axis=1,
            weights=np.arange(60) % 4,
        )

    actual = explain(model, rows, ["id"], Background(rows, "weight"), method)
    assert_rows(
        actual.frame,
        zip(range(60), coalition_value(set()), *shapley(coalition_value, 3), *values.T),
    )


def test_sampled_permutations_are_exact_for_pairwise_interactions(rows, monkeypatch):
    model = PredictionFunction(INPUTS, lambda x: x[0] * x[1] - x[2])
    expected = explain(model, rows, ["id"], Background(rows)).frame.toArrow()
    use_small_tiles(monkeypatch)
    assert_same_table(
        explain(model, rows, ["id"], Background(rows), Method.SAMPLED).frame.toArrow(),
        expected,
    )
    assert explain(model, rows.limit(0), ["id"], Background(rows)).frame.isEmpty()


def test_loss_attributions_match_for_local_and_distributed_backgrounds(
    rows, monkeypatch
):
    terms = tuple(Term(item.feature, item) for item in INPUTS)
    model = LinearModel(
        INPUTS,
        terms,
        np.array([[1.0, -0.5, -0.25]]),
        np.zeros(1),
        Link.LOGIT,
        ("0", "1"),
    )

    def compute_results():
        per_row_df = losses.explain_loss(
            model, rows, ["id"], "label", Background(rows)
        ).frame
        return (
            per_row_df.toArrow(),
            losses.sage_importance(model, rows, "label", Background(rows)).toArrow(),
        )

    local_results = compute_results()
    use_small_tiles(monkeypatch)
    for actual, expected in zip(compute_results(), local_results):
        assert_same_table(actual, expected)


def test_weighted_sample_preserves_high_weight_rows_and_total_weight(spark):
    weighted_df = spark.range(5000).selectExpr(
        "double(id) AS value_0", "IF(id = 7, 2500D, 1D) AS weight"
    )
    values, weights = weighted_sample(weighted_df, 400)
    assert len(values) == 400 and weights[values == 7].tolist() == [2500]
    assert weights.sum() == pytest.approx(7499, rel=0.1)
