from itertools import product

import brute_force
import numpy as np
import pytest
from brute_force import ensemble, inputs
from comparing import assert_rows, assert_same_table, to_sorted_pandas

from spark_explain import datasets
from spark_explain.models.base import Input
from spark_explain.models.linear import LinearModel, Link, Term
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators import dependence, single_edits
from spark_explain.operators.counterfactuals import (
    CounterfactualConfig,
    search_counterfactuals,
)
from spark_explain.plans.bounded import TooLargeError
from spark_explain.queries import what_if


def build_grid(values):
    return np.linspace(*values.quantile([0.05, 0.95]), 20).round(6)


def test_ice_curves(spark, data_dir, read):
    model = datasets.load_survival_forest(spark, data_dir)
    passengers = read("passengers")
    curves = [
        (age, ensemble(model, inputs(model, passengers.assign(age=age))))
        for age in build_grid(passengers.age)
    ]
    expected = [
        (row_id, step, age, curve[i], curve[i] - curves[0][1][i])
        for step, (age, curve) in enumerate(curves)
        for i, row_id in enumerate(passengers.row_id)
    ]
    assert_rows(what_if.ice_curves(spark, data_dir), expected)
    assert dependence.ice_curves(
        model, datasets.load_passengers(spark, data_dir), ["row_id"], "age", []
    ).isEmpty()


def test_partial_dependence(spark, data_dir, read):
    model = datasets.wage_boost(spark, data_dir)
    survey = read("wage_survey")
    expected = []
    x = inputs(model, survey)
    for i, model_input in enumerate(model.inputs):
        for step, point in enumerate(
            model_input.levels or build_grid(survey[model_input.feature])
        ):
            mean = ensemble(
                model,
                np.where(np.arange(10) == i, step if model_input.levels else point, x),
            ).mean()
            expected.append(
                (
                    model_input.feature,
                    step,
                    *((point, None) if model_input.levels else (None, point)),
                    mean,
                )
            )
    assert_rows(what_if.partial_dependence(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [0, single_edits.MAX_BROADCAST_VALUES])
def test_single_edits_must_strictly_cross_decision_boundary(
    frame, monkeypatch, many_slices, limit
):
    monkeypatch.setattr(single_edits, "MAX_BROADCAST_VALUES", limit)
    model_inputs = tuple(Input(name, fill=1.0) for name in ("up", "down", "idle"))
    terms = tuple(
        Term(model_input.feature, model_input) for model_input in model_inputs
    )
    model = LinearModel(
        model_inputs, terms, np.array([[1.0, -1, 0]]), np.zeros(1), Link.LOGIT
    )
    df = frame(
        id=[1, 2, 3, 4],
        up=[0.0, 2.0, None, 3.0],
        down=[2.0, 2.0, 5.0, -1.0],
        idle=[7.0, 8.0, 9.0, 9.0],
    )
    expected = [
        *[
            (1, "up", -2, 0, 3, 3, True),
            (1, "down", -2, 2, -1, 3, False),
            (1, "idle", -2, 7, None, None, False),
        ],
        *[
            (2, "up", 0, 2, 3, 1, True),
            (2, "down", 0, 2, -1, 3, False),
            (2, "idle", 0, 8, None, None, False),
        ],
        *[
            (3, "up", -4, 1, None, None, False),
            (3, "down", -4, 5, -1, 6, True),
            (3, "idle", -4, 9, None, None, False),
        ],
    ]
    assert_rows(single_edits.find_single_edits(model, df, "id"), expected)


def test_sorted_search_matches_broadcast_search(
    spark, data_dir, monkeypatch, many_slices
):
    broadcast_result = what_if.counterfactual_single_edit(spark, data_dir).toArrow()
    monkeypatch.setattr(single_edits, "MAX_BROADCAST_VALUES", 0)
    assert_same_table(
        what_if.counterfactual_single_edit(spark, data_dir).toArrow(), broadcast_result
    )


def test_counterfactuals_flip_forest_prediction(spark, data_dir, read):
    model = datasets.load_survival_forest(spark, data_dir)
    passengers = read("passengers").set_index("row_id")
    result = to_sorted_pandas(
        what_if.counterfactual_search(spark, data_dir), "row_id", "counterfactual_no"
    )
    assert result.row_id.unique().tolist() == passengers.index.tolist()
    edits = result[result.counterfactual_no > 0]
    assert (
        edits.row_id.nunique() > 0.95 * len(passengers)
        and edits.counterfactual_no.max() == 3
    )

    before = inputs(model, passengers.loc[edits.row_id])
    after = inputs(model, edits)
    np.testing.assert_allclose(edits.prediction, ensemble(model, before))
    np.testing.assert_allclose(edits.new_prediction, ensemble(model, after))
    assert ((edits.prediction > 0.5) != (edits.new_prediction > 0.5)).all()
    changed = [tuple(np.array(model.features)[mask]) for mask in before != after]
    assert changed == edits.changed.map(tuple).tolist() and max(map(len, changed)) > 1
    assert len(set(zip(edits.row_id, changed))) == len(edits)
    assert (edits.groupby("row_id").distance.diff().dropna() >= 0).all()
    for i, feature in enumerate(model.features):
        assert (
            edits[feature][before[:, i] != after[:, i]]
            .isin(passengers[feature].dropna())
            .all()
        )


def test_search_finds_the_nearest_single_edit_and_respects_fixed_features(
    spark, data_dir, read
):
    model = datasets.load_survival_forest(spark, data_dir)
    passengers = read("passengers")
    config = CounterfactualConfig(per_row=7, max_changes=1, fixed=("sex",), min_lift=0)
    result = to_sorted_pandas(
        search_counterfactuals(
            model, datasets.load_passengers(spark, data_dir), "row_id", config
        ),
        "row_id",
    )
    assert not any("sex" in changed for changed in result.changed)

    x = inputs(model, passengers)
    age_idx = model.features.index("age")
    ages = np.sort(passengers.age.dropna().unique())
    edited = brute_force.build_coalition_inputs(
        x, np.tile(ages[:, None], 7), set(range(7)) - {age_idx}
    )
    flips = (ensemble(model, edited) > 0.5) != (ensemble(model, x) > 0.5)[:, None]
    min_dist = np.where(flips, np.abs(ages - x[:, age_idx, None]), np.inf).min(axis=1)
    age_edits = result[result.changed.map(list).map(["age"].__eq__)]
    assert (
        age_edits.row_id.tolist() == passengers.row_id[np.isfinite(min_dist)].tolist()
    )
    np.testing.assert_allclose(
        np.abs(age_edits.age - x[np.isfinite(min_dist), age_idx]),
        min_dist[np.isfinite(min_dist)],
    )


@pytest.mark.parametrize(
    "search, most",
    [
        (CounterfactualConfig(), 6),
        (CounterfactualConfig(max_changes=2), 2),
        (CounterfactualConfig(fixed=("a",)), 6),
    ],
)
def test_search_finds_counterfactuals_requiring_multiple_changes(frame, search, most):
    # A single tree that predicts 1 only if all six binary features are 1.
    nodes = np.arange(13)
    split_features, left, right = np.where(
        (nodes % 2 == 0) & (nodes < 12), [nodes // 2, nodes + 1, nodes + 2], -1
    )
    tree = Tree(
        split_features, np.full(13, 0.5), left, right, 1.0 * (nodes == 12), np.ones(13)
    )
    model = TreeEnsemble(tuple(map(Input, "abcdef")), (tree,))
    x = np.array(list(product([0.0, 1.0], repeat=6)))
    result_df = search_counterfactuals(
        model, frame(id=range(64), **dict(zip("abcdef", x.T))), "id", search
    )
    nearest = to_sorted_pandas(
        result_df.where("counterfactual_no <= 1 AND id < 63"), "id"
    )
    zero_features = [
        [name for name, value in zip("abcdef", row) if not value] for row in x[:63]
    ]
    expected = [
        names if len(names) <= most and not set(names) & set(search.fixed) else []
        for names in zero_features
    ]
    assert nearest.changed.map(list).tolist() == expected
    assert nearest.counterfactual_no.tolist() == [
        int(bool(names)) for names in expected
    ]
    assert nearest.distance.fillna(0).tolist() == [2 * len(names) for names in expected]


def test_search_uses_ranges_for_forest_with_many_thresholds(frame):
    def build_identity_tree(feature, depth=14):
        """Build a complete binary tree whose prediction approximates the value of ``feature`` on [0, 1]."""
        nodes = np.arange(2 ** (depth + 1) - 1)
        midpoints = (nodes + 1.5) / 2 ** np.floor(np.log2(nodes + 1)) - 1
        is_split = nodes < 2**depth - 1
        split_features, left, right = np.where(
            is_split, [0 * nodes + feature, 2 * nodes + 1, 2 * nodes + 2], -1
        )
        return Tree(
            split_features,
            midpoints,
            left,
            right,
            midpoints,
            np.ones(len(nodes)),
            weight=0.5,
        )

    model = TreeEnsemble(
        (Input("a"), Input("b")),
        (build_identity_tree(0), build_identity_tree(1)),
        ("0", "1"),
    )
    a, b = np.random.default_rng(0).random((2, 200))
    df = frame(id=range(200), a=a, b=b)
    assert sum(map(len, model.edges)) > 20_000
    result_df = search_counterfactuals(
        model, df, "id", CounterfactualConfig(max_ranges=12)
    )
    edits = to_sorted_pandas(result_df.where("counterfactual_no > 0"), "id")
    assert (
        edits.id.nunique() == 200
        and ((edits.prediction > 0.5) != (edits.new_prediction > 0.5)).all()
    )
    np.testing.assert_allclose(edits.new_prediction, (edits.a + edits.b) / 2, atol=1e-4)
    with pytest.raises(TooLargeError):
        search_counterfactuals(model, df, "id", CounterfactualConfig(max_ranges=9))
