"""Test operators against hand-computed results on small tables with ties, null groups and single-row groups."""

import math

import numpy as np
import pytest
from comparing import assert_rows
from pyspark.sql import functions as F

from spark_explain.models.base import Input
from spark_explain.models.linear import LinearModel, Term, indicator_terms
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators import attributions, boxes, scoring, summaries
from spark_explain.operators.explanation import Background
from spark_explain.operators.features import (
    ColumnTransform,
    OneHot,
    Passthrough,
    compute_feature_std,
)
from spark_explain.operators.permutation import linear_importances
from spark_explain.operators.ridge import fit_ridge_by_group
from spark_explain.operators.shapley import explain, explain_terms
from spark_explain.operators.tree_statistics import node_statistics
from spark_explain.operators.vocabulary import sparse_one_hot

X = Input("x")
KIND = Input("kind", ("a", "b", "c"))
TERMS = (Term("x", X), *indicator_terms(KIND))
# Predicts 1 + 2x, plus 4 for kind a and 8 for kind b.
LINEAR_MODEL = LinearModel((X, KIND), TERMS, np.array([[2.0, 4, 8, 0]]), np.ones(1))


@pytest.fixture
def rows(frame):
    """Return rows for which ``LINEAR_MODEL`` predicts 5, 7, 13 and 11. Mean x is 2; the mean effect of kind is 4."""
    columns = {
        "id": [1, 2, 3, 4],
        "x": [0.0, 1, 2, 5],
        "kind": ["a", "a", "b", None],
        "area": [7, 7, 7, None],
    }
    return frame(**columns, y=[8.0, 4, 14, 11.5])


def test_ridge_by_group(rows):
    # In area 7, the centred sums are Sxx = 2 and Sxy = 6, so the coefficient is 6 / (2 + 1).
    expected = [(7, 3, 26 / 3 - 2, 2, 2), (None, 1, 11.5, 0, None)]
    assert_rows(fit_ridge_by_group(rows, ["area"], ["x"], "y", alpha=1.0), expected)


def test_null_group_is_distinct_from_grand_total(rows):
    actual = scoring.aggregate_with_total(
        rows, "area", "area", F.sum("x").alias("total")
    )
    assert_rows(actual, [("all", None, 8), ("area", 7, 3), ("area", None, 5)])


def test_median_abs_error_interpolates_only_for_even_sized_groups(rows, many_slices):
    actual = scoring.median_abs_error(
        LINEAR_MODEL.transform(rows), "area", "area", "y", "prediction"
    )
    assert_rows(
        actual, [("all", None, 4, 2), ("area", 7, 3, 3), ("area", None, 1, 0.5)]
    )


def test_largest_errors_break_ties_by_key(rows):
    actual = attributions.find_largest_errors(
        LINEAR_MODEL, rows, "id", ["area"], "y", size=2
    )
    assert_rows(
        actual.select("id", "error_rank", "prediction"),
        [(1, 1, 5), (2, 2, 7), (4, 1, 11)],
    )


def test_linear_importances(rows):
    permutation_rows = []
    y = np.array([8, 4, 14, 11.5])
    effects = {"x": np.array([0.0, 2, 4, 10]), "kind": np.array([4.0, 4, 8, 0])}
    residuals = y - 1 - sum(effects.values())
    for name, effect in effects.items():
        permuted_residuals = (residuals + effect)[:, None] - effect
        permutation_rows.append(
            (
                "permutation",
                name,
                (np.mean(permuted_residuals**2) - np.mean(residuals**2)) / y.var(),
            )
        )
    coefficient_rows = [
        ("coefficient", "x", math.sqrt(56 / 3)),
        ("coefficient", "kind", math.sqrt(32 / 3)),
    ]
    expected = [
        *coefficient_rows,
        ("shapley", "x", 3),
        ("shapley", "kind", 2),
        *permutation_rows,
    ]
    assert_rows(linear_importances(LINEAR_MODEL, rows, "y"), expected)


def test_explain_terms_attributes_each_level_separately(rows):
    actual = explain_terms(
        LINEAR_MODEL, rows.filter("id > 2"), ["id"], Background(rows)
    )
    assert actual.features == ["x", "kind_a", "kind_b", "kind_c"]
    assert_rows(
        actual.frame,
        [(3, 9, 0, -2, 6, 0, 2, 0, 1, 0), (4, 9, 6, -2, -2, 0, 5, 0, 0, 0)],
    )


def test_additivity_check_flags_mismatched_prediction(rows):
    perturbed_df = LINEAR_MODEL.transform(rows).withColumn(
        "prediction", F.expr("prediction + IF(id = 3, 1e-6, 0)")
    )
    actual = attributions.check_additivity(
        explain(LINEAR_MODEL, perturbed_df, ["id", "prediction"], Background(rows)),
        "prediction",
    )
    expected = [
        (1, 0, -4, 5, True),
        (2, 0, -2, 7, True),
        (3, 4, 0, 13, False),
        (4, 6, -4, 11, True),
    ]
    assert_rows(
        actual.select("id", "phi_up", "phi_down", "rebuilt", "adds_up"), expected
    )


def test_compare_attributions_across_backgrounds(rows):
    configs = (LINEAR_MODEL, Background(rows)), (
        LINEAR_MODEL,
        Background(rows.filter("id = 3")),
    )
    actual = attributions.compare_attributions(
        rows.filter("id IN (1, 3)"), ["id"], *configs
    )
    assert_rows(
        actual,
        [(1, "x", -4, -4), (1, "kind", 0, -4), (3, "x", 0, 0), (3, "kind", 4, 0)],
    )


@pytest.mark.parametrize("max_local_background", [1, 4])
def test_compare_tree_attributions_uses_single_map_in_arrow(
    rows, monkeypatch, max_local_background
):
    monkeypatch.setattr(
        "spark_explain.operators.explanation.MAX_LOCAL_BACKGROUND", max_local_background
    )
    # The stump predicts 8 when its input exceeds 1.5, which holds for two rows unscaled and one with x halved.
    stump = Tree(
        *map(
            np.array,
            (
                [0, -1, -1],
                [1.5, 0, 0],
                [1, -1, -1],
                [2, -1, -1],
                [2.0, 0, 8],
                [4.0, 3, 1],
            ),
        )
    )
    model, scaled_model = (
        TreeEnsemble((x, KIND), (stump,)) for x in (X, Input("x", spread=2.0))
    )
    configs = (model, Background(rows)), (
        scaled_model,
        Background(rows.filter("id = 4")),
    )
    actual = attributions.compare_attributions(
        rows.filter("id IN (1, 3)"), ["id"], *configs
    )
    assert (
        actual._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    )
    assert_rows(
        actual,
        [(1, "x", -4, -8), (1, "kind", 0, 0), (3, "x", 4, -8), (3, "kind", 0, 0)],
    )


def test_audit_includes_null_level_and_ignores_null_labels(rows):
    explanation = explain(LINEAR_MODEL, rows, ["id", "kind", "y"], Background(rows))
    actual = attributions.audit_feature_levels(
        explanation, ["kind"], F.expr("IF(id = 3, NULL, y)")
    )
    expected = [
        ("kind", "a", 2, 6, 0, 0, 3),
        ("kind", "b", 1, 13, 4, 4, None),
        ("kind", "nan", 1, 11, -4, 4, 0.5),
    ]
    assert_rows(actual, expected)


def test_extreme_rows_with_near_ties_and_single_row_groups(rows, frame):
    near_tie_df = frame(id=[0], x=[2 - 1e-10], kind=["b"], area=[7], y=[0.0])
    actual = attributions.find_extreme_rows(
        LINEAR_MODEL, rows.unionByName(near_tie_df), "id", ["area"]
    ).select("area", "extreme", "id")
    assert_rows(
        actual,
        [
            (7, "highest", 0),
            (7, "lowest", 1),
            (None, "highest", 4),
            (None, "lowest", 4),
        ],
    )

    waterfall_df = (
        attributions.extreme_waterfalls(LINEAR_MODEL, rows, "id", ["area"])
        .filter("extreme = 'lowest'")
        .drop("extreme")
    )
    expected = [(7, 1, 1, "x", -4, 9, 5, 5), (7, 1, 2, "kind", 0, 9, 9, 5)]
    assert_rows(
        waterfall_df,
        [
            *expected,
            (None, 4, 1, "x", 6, 5, 11, 11),
            (None, 4, 2, "kind", -4, 9, 5, 11),
        ],
    )


def test_node_statistics_route_threshold_ties_left_and_include_empty_nodes(rows):
    feature, left, right = np.array(
        [[0, -1, 0, -1, -1], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1]]
    )
    tree = Tree(
        feature,
        np.array([2.0, 0, 9, 0, 0]),
        left,
        right,
        np.zeros(5),
        np.array([3.0, 1, 2, 1, 1]),
    )
    expected = [
        (0, 0, 0, "x", 2, 4, 9.375, np.var([8, 4, 14, 11.5])),
        (0, 1, 1, None, None, 3, 26 / 3, 152 / 9),
        (0, 2, 1, "x", 9, 1, 11.5, 0),
        (0, 3, 2, None, None, 1, 11.5, 0),
        (0, 4, 2, None, None, 0, None, None),
    ]
    assert_rows(node_statistics(TreeEnsemble((X,), (tree,)), rows, "y"), expected)


def test_predicted_vs_actual_clips_values_to_top_bin(rows):
    actual = summaries.predicted_vs_actual(
        LINEAR_MODEL.transform(rows), "y", "prediction", top=11
    )
    assert_rows(actual, [(8, 5, 1, 3), (4, 7, 1, -3), (11, 11, 2, 0.75)])


def test_feature_std_is_sample_standard_deviation(rows):
    transformer = ColumnTransform(OneHot(["kind"]), Passthrough(["x"])).fit(rows)
    expected = {
        "kind_a": math.sqrt(1 / 3),
        "kind_b": 0.5,
        "kind_nan": 0.5,
        "x": math.sqrt(14 / 3),
    }
    assert_rows(compute_feature_std(transformer, rows), expected.items())
    assert_rows(
        compute_feature_std(transformer, rows.filter("id = 1")),
        dict.fromkeys(expected).items(),
    )


def test_sparse_one_hot_drops_first_level_of_binary_features(rows):
    actual = sparse_one_hot(rows.filter("id < 4"), rows, ["kind", "area"], ["id"])
    assert sorted(map(tuple, actual.collect())) == [
        (1, 2, ["area_7"], []),
        (2, 2, ["area_7"], []),
        (3, 2, ["kind_b", "area_7"], []),
        (4, 2, [], ["kind", "area"]),
    ]


def test_kernel_density_counts_duplicate_values(frame):
    values = np.array([0.0, 0, 0, 1, 4])
    bandwidth = values.std(ddof=1) * 5**-0.2
    grid = np.linspace(-3 * bandwidth, 4 + 3 * bandwidth, 7)
    density = (
        np.exp(-np.square((grid[:, None] - values) / bandwidth) / 2).mean(axis=1)
        / bandwidth
        / math.tau**0.5
    )
    df = frame(x=[*values, None, math.inf], constant=[2.0] * 7)
    expected = [("x", i, grid[i], bandwidth, density[i]) for i in range(7)]
    assert_rows(summaries.kernel_density(df, ["x", "constant"], points=7), expected)


def test_small_group_box_stats_support_per_group_whisker_length(frame):
    df = frame(
        group=["near"] * 5 + ["far"] * 5 + [None], value=[0.0, 1, 2, 3, 9] * 2 + [4.0]
    )
    actual = boxes.small_group_box_stats(
        df, ["group"], "value", F.expr("IF(group = 'far', 3D, 1.5D)")
    )
    assert_rows(
        actual,
        [
            ("near", 5, 0, 1, 2, 3, 3, 1),
            ("far", 5, 0, 1, 2, 3, 9, 0),
            (None, 1, 4, 4, 4, 4, 4, 0),
        ],
    )
