import brute_force
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from brute_force import (
    ensemble,
    inputs,
    linear_scores,
    build_coalition_inputs,
    shapley,
    softmax,
)
from comparing import assert_rows, assert_same_table, to_sorted_pandas
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_explain import datasets
from spark_explain.jobs import extremes, pitfalls
from spark_explain.models.base import Input, PredictionFunction
from spark_explain.models.linear import LinearModel, Link, Term
from spark_explain.models.trees import Tree, TreeEnsemble
from spark_explain.operators import attributions, tree_shapley
from spark_explain.operators.coalitions import CoalitionGame, exact_coefficients
from spark_explain.operators.explanation import Background, Explanation, Method
from spark_explain.operators.shapley import (
    UnsupportedMethodError,
    choose_method,
    explain,
    explain_distinct,
)
from spark_explain.operators.tree_shapley import TreeTables
from spark_explain.queries import explaining

INPUTS = tuple(Input(name) for name in "abcde")


def make_random_case(seed):
    """Trees that never use the last feature, with rows and a background."""
    random = np.random.default_rng(seed)
    trees = tuple(
        brute_force.make_random_tree(random, 4, random.integers(1, 25), random.random())
        for _ in range(3)
    )
    return TreeEnsemble(INPUTS, trees), *(
        random.integers(-1, 6, (size, 5)).astype(float) for size in (20, 9)
    )


def pivot_by_feature(df, features, value="phi", index="row_id"):
    return (
        df.toArrow()
        .to_pandas()
        .pivot(index=index, columns="feature", values=value)[list(features)]
        .to_numpy()
    )


def assert_equals_enumeration(seed):
    model, rows, others = make_random_case(seed)
    bins = model.bins(list(others.T))
    games = [
        (
            lambda _, tree: tree.count(bins, np.ones(9)),
            lambda s: ensemble(model, build_coalition_inputs(rows, others, s)).mean(
                axis=1
            ),
        ),
        (lambda _, tree: tree.training_counts(), lambda s: ensemble(model, rows, s)),
    ]
    for counts, worth in games:
        tables = TreeTables(model, counts)
        base, phi = tables.contributions(list(rows.T))
        np.testing.assert_array_equal(tables.contributions(list(rows.T))[1], phi)
        np.testing.assert_allclose(phi, shapley(worth, 5), atol=1e-12)
        assert base == pytest.approx(worth(set())[0]) and not phi[4].any()


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10**6))
def test_tree_tables_equal_enumeration(seed):
    assert_equals_enumeration(seed)


@pytest.mark.parametrize("longest_in_a_table", [0, 2, 4])
def test_long_paths_and_split_tables_equal_enumeration(monkeypatch, longest_in_a_table):
    monkeypatch.setattr(tree_shapley, "MAX_TABLE_FEATURES", longest_in_a_table)
    monkeypatch.setattr(tree_shapley, "MAX_TABLE_CELLS", 200)
    for seed in range(10):
        assert_equals_enumeration(seed)


def test_a_path_through_forty_features_is_shared_equally(frame):
    # A chain that predicts 1 only if all 40 features are 1. Node 2k splits on feature k.
    nodes = np.arange(81)
    names = [f"x{at}" for at in range(40)]
    splits = (nodes % 2 == 0) & (nodes < 80)
    feature, left, right = (
        np.where(splits, values, -1) for values in (nodes // 2, nodes + 1, nodes + 2)
    )
    tree = Tree(
        feature,
        splits / 2,
        left,
        right,
        (nodes == 80) * 1.0,
        np.where(splits, 41.0 - nodes // 2, 1),
    )
    model = TreeEnsemble(tuple(map(Input, names)), (tree,))
    rows = frame(row_id=[0, 1], **dict.fromkeys(names, [0.0, 1.0]))
    found = explain(model, rows, ["row_id"], Background(rows)).long()
    np.testing.assert_allclose(
        pivot_by_feature(found, names), np.repeat([[-1 / 80], [1 / 80]], 40, axis=1)
    )
    by_path = explain(model, rows, ["row_id"])
    assert_rows(
        by_path.frame.select("row_id", "base_value", by_path.output()),
        [(0, 1 / 41, 0), (1, 1 / 41, 1)],
    )


def test_sampling_meets_its_tolerance_on_a_wide_function():
    random = np.random.default_rng(0)
    rows = random.normal(size=(30, 11))
    others = random.normal(size=(40, 11))
    slopes = random.random(11) / 4
    wide = [Input(str(at)) for at in range(11)]
    function = PredictionFunction.from_matrix_function(
        wide, lambda x: np.exp(x @ slopes)
    )
    game = CoalitionGame(function.predict, list(others.T), np.ones(40))
    coefficients = game.sampled_coefficients(0.02, seed=0)
    exact = game.contributions(list(rows.T), exact_coefficients(11))[:, 0]
    estimate = game.contributions(list(rows.T), coefficients)[:, 0]
    assert len(coefficients) < 500 and np.linalg.norm(
        estimate - exact
    ) < 0.04 * np.linalg.norm(exact)
    np.testing.assert_allclose(
        estimate.sum(axis=0), np.exp(rows @ slopes) - np.exp(others @ slopes).mean()
    )


def test_sampling_does_not_depend_on_the_order_of_the_background():
    random = np.random.default_rng(0)
    others, slopes = random.normal(size=(400, 7)), random.random(7) / 2
    others = others[np.argsort(others @ slopes)]
    function = PredictionFunction(
        tuple(map(Input, "abcdefg")), lambda x: np.exp(sum(map(np.multiply, x, slopes)))
    )
    games = [
        CoalitionGame(function.predict, list(rows.T), np.ones(400))
        for rows in (others, others[::-1])
    ]
    forward, backward = (
        game.contributions(list(others.T), game.sampled_coefficients(0.05, seed=0))
        for game in games
    )
    exact = games[0].contributions(list(others.T), exact_coefficients(7))
    np.testing.assert_allclose(forward, backward, atol=1e-12)
    assert 0 < np.linalg.norm(forward - exact) < 0.05 * np.linalg.norm(exact)


def test_the_reported_method_is_the_one_used(frame):
    product = PredictionFunction(INPUTS[:3], lambda x: x[0] * x[1] * x[2])
    rows = frame(row_id=[0, 1], **dict.fromkeys("abc", [0.0, 1.0]))
    zeros = Background(rows.where("a = 0"))
    for most, method in ((3, Method.EXACT), (2, Method.SAMPLED)):
        found = explain(
            product, rows, ["row_id"], zeros, tolerance=9, max_exact_features=most
        )
        is_exact = np.allclose(pivot_by_feature(found.long(), "abc")[1], 1 / 3)
        assert found.method == method and is_exact == (method == Method.EXACT)


def test_a_large_background_is_counted_on_the_cluster(frame, monkeypatch):
    monkeypatch.setattr("spark_explain.operators.explanation.MAX_LOCAL_BACKGROUND", 10)
    model, rows, others = make_random_case(1)
    expected = shapley(
        lambda s: ensemble(model, build_coalition_inputs(rows, others, s)).mean(axis=1),
        5,
    ).T
    table = frame(row_id=range(20), **dict(zip("abcde", rows.T)))
    repeated = Background(frame(**dict(zip("abcde", np.tile(others, (5, 1)).T))))
    for method in (Method.INTERVENTIONAL, Method.EXACT):
        found = explain(model, table, ["row_id"], repeated, method).long()
        np.testing.assert_allclose(
            pivot_by_feature(found, "abcde"), expected, atol=1e-12
        )


@pytest.mark.parametrize(
    "counts_per_pass, local_rows", [(16 * 20, 5), (16 * 40, 5), (1, 10)]
)
def test_trees_beyond_one_pass_equal_enumeration(
    frame, monkeypatch, counts_per_pass, local_rows
):
    monkeypatch.setattr(
        "spark_explain.operators.explanation.MAX_LOCAL_BACKGROUND", local_rows
    )
    monkeypatch.setattr(
        "spark_explain.operators.shapley.MAX_PATTERN_COUNTS", counts_per_pass
    )
    random, (_, rows, others) = np.random.default_rng(0), make_random_case(3)
    model = TreeEnsemble(
        INPUTS,
        tuple(
            brute_force.make_random_tree(random, 4, size, 0.5)
            for size in (20, 1, 20, 20)
        ),
    )
    table = frame(row_id=range(20), **dict(zip("abcde", rows.T)))
    found = explain(
        model,
        table,
        ["row_id"],
        Background(frame(**dict(zip("abcde", np.tile(others, (5, 1)).T)))),
    )
    expected = shapley(
        lambda s: ensemble(model, build_coalition_inputs(rows, others, s)).mean(axis=1),
        5,
    ).T
    result = to_sorted_pandas(found.frame, "row_id")
    np.testing.assert_allclose(result[found.phi], expected, atol=1e-12)
    np.testing.assert_allclose(result.base_value, ensemble(model, others).mean())
    np.testing.assert_array_equal(result[found.values], rows)


def test_summaries_of_distinct_rows_equal_those_of_all_rows(frame):
    model, rows, _ = make_random_case(2)
    repeated = rows[np.random.default_rng(0).geometric(0.3, size=200) % 20]
    table = frame(row_id=range(200), **dict(zip("abcde", repeated.T)))
    each = explain(model, table, ["row_id"])
    distinct = explain_distinct(model, table)
    for summarize in (
        attributions.mean_contributions,
        lambda own: attributions.abs_distribution(own, whisker=1.5),
    ):
        assert_same_table(summarize(distinct).toArrow(), summarize(each).toArrow())
    assert_same_table(
        attributions.beeswarm(each, distinct).toArrow(),
        attributions.beeswarm(each).toArrow(),
    )


def test_no_method_is_switched_silently(spark, data_dir):
    trees = make_random_case(0)[0]
    linear = datasets.income_logit(spark, data_dir)
    wide = PredictionFunction(tuple(Input(str(at)) for at in range(13)), sum)
    assert choose_method(wide, has_background=True) == Method.SAMPLED
    for model, has_background, method in [
        (trees, False, Method.INTERVENTIONAL),
        (trees, True, Method.TREE_PATH),
        (trees, True, Method.LINEAR),
        (linear, False, None),
        (wide, True, Method.EXACT),
    ]:
        with pytest.raises(UnsupportedMethodError):
            choose_method(model, has_background, method)


def test_linear_scores_of_several_classes(spark, data_dir, read):
    model = datasets.species_softmax(spark, data_dir)
    flowers = spark.read.parquet(f"{data_dir}/flowers.parquet")
    explanation = explain(model, flowers, ["row_id"], Background(flowers))
    rebuilt = to_sorted_pandas(
        explanation.frame.withColumn("score", explanation.output()), "row_id", "outcome"
    )
    np.testing.assert_allclose(
        rebuilt.score,
        linear_scores(model, inputs(model, read("flowers"))).ravel(),
        atol=1e-8,
    )


def test_output_and_loss_importance_equal_enumeration(spark, data_dir, read):
    model = datasets.income_logit(spark, data_dir)
    census = read("census_income")
    used = census[census.income_class.isin(model.classes)]
    rows = inputs(model, used)
    others = inputs(model, brute_force.background(census))
    signs = np.where(used.income_class == "upper", 1, -1)[:, None]

    def scores(members):
        return linear_scores(model, build_coalition_inputs(rows, others, members))[
            ..., 0
        ]

    def minus_loss(members):
        chances = np.exp(-np.logaddexp(0, -signs * scores(members))).mean(axis=1)
        return np.log(np.maximum(chances, 1e-15)).mean()

    sizes = np.abs(shapley(lambda s: scores(s).mean(axis=1), 6)).mean(axis=1)
    removed = shapley(minus_loss, 6)
    output_ranks, loss_ranks = (
        (-values).argsort().argsort() + 1 for values in (sizes, removed)
    )
    expected = zip(model.features, sizes, output_ranks, removed, loss_ranks)
    assert_rows(explaining.output_vs_loss_importance(spark, data_dir), expected)


def test_class_probabilities_and_losses(spark, data_dir, read):
    model = datasets.species_softmax(spark, data_dir)
    flowers = read("flowers")
    rows = inputs(model, flowers)
    others = inputs(model, brute_force.background(flowers))

    def chances(members):
        return softmax(
            linear_scores(model, build_coalition_inputs(rows, others, members))
        )

    found = explaining.shap_exact(spark, data_dir)
    expected = shapley(lambda s: chances(s).mean(axis=1), 4).reshape(4, -1).T
    np.testing.assert_allclose(
        pivot_by_feature(found, model.features, index=["row_id", "outcome"]),
        expected,
        atol=1e-9,
    )

    known = flowers.species.isin(model.classes).to_numpy()
    labels = [model.classes.index(name) for name in flowers.species[known]]

    def loss(members):
        return -np.log(chances(members)[known][np.arange(len(labels)), :, labels]).mean(
            axis=1
        )

    phi = shapley(loss, 4)
    base = loss(set())
    own = loss({0, 1, 2, 3})
    ids = flowers.row_id[known]
    expected = [
        (key, name, phi[j, i], base[i], own[i])
        for i, key in enumerate(ids)
        for j, name in enumerate(model.features)
    ]
    assert_rows(explaining.shap_loss(spark, data_dir), expected)


def test_log_loss_is_right_where_the_probability_underflows():
    one = (INPUTS[:1], (Term("a", INPUTS[0]),))
    far = [np.array([5000.0])]
    logit = LinearModel(*one, np.array([[1.0]]), np.zeros(1), Link.LOGIT, ("no", "yes"))
    three = LinearModel(
        *one, np.array([[-1.0], [0.0], [1.0]]), np.zeros(3), Link.SOFTMAX, tuple("xyz")
    )
    assert [logit.log_loss(far, label).item() for label in range(2)] == [5000, 0]
    assert [three.log_loss(far, label).item() for label in range(3)] == [
        10_000,
        5000,
        0,
    ]


def test_sampled_wages(spark, data_dir, read):
    model = datasets.wage_ridge(spark, data_dir)
    answers = read("wage_survey")
    rows = inputs(model, answers)
    others = inputs(model, brute_force.background(answers))
    # The prediction is a product over the features, so a worth is the row's part times the background's mean part.
    zero = linear_scores(model, others[:1])[0, 0]

    def part(x, members):
        return 10 ** (
            linear_scores(model, build_coalition_inputs(x, others[:1], members))[
                :, 0, 0
            ]
            - zero
        )

    exact = shapley(
        lambda s: 10**zero * part(rows, s) * part(others, set(range(10)) - s).mean(), 10
    ).T
    found = explaining.shap_sampled(spark, data_dir).cache()
    phi, base, prediction = (
        pivot_by_feature(found, model.features, name)
        for name in ("phi", "base_value", "prediction")
    )
    found.unpersist()
    assert np.linalg.norm(phi - exact) < 0.03 * np.linalg.norm(exact)
    np.testing.assert_allclose(prediction[:, 0], 10 ** linear_scores(model, rows)[:, 0])
    np.testing.assert_allclose(
        base[:, 0] + phi.sum(axis=1), prediction[:, 0], atol=1e-7
    )


def test_sage(spark, data_dir, read):
    model = datasets.income_logit(spark, data_dir)
    census = read("census_income")
    used = census[census.income_class.isin(model.classes)]
    rows = inputs(model, used)
    others = inputs(model, brute_force.background(census))
    signs = np.where(used.income_class == "upper", 1, -1)[:, None]

    def loss(members):
        chances = 1 / (
            1
            + np.exp(
                -signs
                * linear_scores(model, build_coalition_inputs(rows, others, members))[
                    ..., 0
                ]
            )
        )
        return -np.log(np.maximum(chances.mean(axis=1), 1e-15)).mean()

    ends = loss(set()), loss(set(range(6)))
    expected = [
        (name, -value, *ends) for name, value in zip(model.features, shapley(loss, 6))
    ]
    assert_rows(explaining.sage_importance(spark, data_dir), expected)


def test_one_entry_point(spark, data_dir, read):
    def summary(phi, base):
        return phi.shape[1], base, np.abs(phi).sum(axis=0).mean()

    def against_background(model, table, output):
        rows = inputs(model, read(table))
        others = inputs(model, brute_force.background(read(table)))
        phi = shapley(
            lambda s: output(
                linear_scores(model, build_coalition_inputs(rows, others, s))
            ).mean(axis=1),
            len(model.inputs),
        )
        return summary(phi, output(linear_scores(model, others)).mean())

    def of_trees(query):
        rows = query(spark, data_dir).toArrow().to_pandas()
        return summary(
            rows.pivot(index="feature", columns="row_id", values="phi").to_numpy(),
            rows.base_value[0],
        )

    logit = datasets.income_logit(spark, data_dir)
    species = datasets.species_softmax(spark, data_dir)
    expected = [
        (
            "linear_background",
            "linear",
            *against_background(logit, "census_income", lambda scores: scores[..., 0]),
        ),
        (
            "trees_background",
            "interventional",
            *of_trees(explaining.shap_tree_interventional),
        ),
        ("trees_alone", "tree_path_dependent", *of_trees(explaining.shap_tree_path)),
        ("trees_forced", "refused", None, None, None),
        (
            "function_background",
            "exact",
            *against_background(species, "flowers", lambda s: softmax(s).max(axis=-1)),
        ),
    ]
    assert_rows(explaining.explain_auto(spark, data_dir), expected)


def test_ties_and_zeros_are_ordered_by_name(frame):
    wide = frame(
        id=[1],
        base_value=[10.0],
        phi_0=[2.0],
        phi_1=[-2.0],
        phi_2=[2.0],
        phi_3=[1e-15],
        phi_4=[0.0],
    )
    explanation = Explanation(wide, ["id"], ["c", "b", "a", "e", "d"], Method.LINEAR)
    steps = [
        (1, "a", 2, 10, 12),
        (2, "b", -2, 12, 10),
        (3, "c", 2, 10, 12),
        (4, "d", 0, 10, 10),
        (5, "e", 0, 10, 10),
    ]
    assert_rows(attributions.waterfall(explanation).drop("id"), steps)
    assert_rows(
        attributions.waterfall(explanation, steps=2).drop("id"),
        [steps[0], (2, "other", 0, 10, 10)],
    )
    segments = [
        ("a", "up", 1, 2, 12, 10),
        ("c", "up", 2, 2, 10, 8),
        ("b", "down", 1, -2, 12, 14),
    ]
    assert_rows(attributions.force_segments(explanation).drop("id"), segments)
    assert_rows(attributions.top_feature(explanation), [(1, "a", 2)])


def run_tree_comparison(spark, folder, cells):
    x0, x1 = np.repeat(list(cells), list(cells.values()), axis=0).T.astype("int32")
    rows = pa.table(
        {
            "row_id": range(len(x0) + 1),
            "x0": [*x0, None],
            "x1": [*x1, 1],
            "y": [*(50.0 * (x0 + x1)), 9.0],
        }
    )
    rows.to_pandas(types_mapper=pd.ArrowDtype).to_parquet(folder / "bit_pairs.parquet")
    report = to_sorted_pandas(
        pitfalls.twin_tree_shapley_study(spark, str(folder), str(folder / "out")),
        "feature",
    )
    return report.set_index(["tree", "method", "x0", "x1"]).sort_index(kind="stable")


def test_twin_trees_differ_only_by_the_path_method(spark, tmp_path):
    report = run_tree_comparison(
        spark, tmp_path, {(0, 0): 400, (0, 1): 100, (1, 0): 100, (1, 1): 400}
    )
    for tree, by_path in (("x0_first", [32.5, 17.5]), ("x1_first", [17.5, 32.5])):
        for method, phi in (
            ("exact", [25, 25]),
            ("interventional", [25, 25]),
            ("tree_path_dependent", by_path),
        ):
            cell = report.loc[tree, method, 1, 1]
            assert [
                *cell.phi,
                cell.base_value.iloc[0],
                cell.prediction.iloc[0],
            ] == pytest.approx([*phi, 50, 100])
    assert len(pd.read_parquet(tmp_path / "out" / "nodes")) == 14


def test_twin_trees_with_missing_cells(spark, tmp_path):
    report = run_tree_comparison(spark, tmp_path, {(0, 0): 3, (1, 1): 1})
    assert report.loc["x0_first", "exact", 1, 1].phi.tolist() == pytest.approx([75, 0])
    assert report.loc["x1_first", "exact", 1, 1].phi.tolist() == pytest.approx([0, 75])


def test_extreme_predictions_are_explained_against_their_whole_table(
    spark, data_dir, read
):
    found = to_sorted_pandas(
        extremes.extreme_prediction_waterfalls(spark, data_dir),
        "extreme",
        "row_id",
        "step_no",
    )
    settings = {
        "wage_boost": (
            datasets.wage_boost(spark, data_dir),
            read("wage_survey"),
            ensemble,
        ),
        "income_logit": (
            datasets.income_logit(spark, data_dir),
            read("census_income"),
            linear_scores,
        ),
    }
    for name, (model, rows, score) in settings.items():
        x = inputs(model, rows)
        own = found[found.model_name == name]
        scores = pd.Series(score(model, x).ravel(), rows.row_id)
        by_area = scores.round(10).groupby(rows.area_id.to_numpy(), dropna=False)
        firsts = own[own.step_no == 1]
        assert firsts.row_id.tolist() == [
            *sorted(by_area.idxmax()),
            *sorted(by_area.idxmin()),
        ]
        np.testing.assert_allclose(
            firsts[["end_value", "score"]].T, [scores[firsts.row_id]] * 2
        )
        np.testing.assert_allclose(
            own.start_value[own.step_no == x.shape[1]], scores.mean()
        )
        np.testing.assert_allclose(own.start_value + own.phi, own.end_value, atol=1e-8)
        assert (
            own.phi.abs().groupby([own.extreme, own.row_id]).diff().dropna() <= 0
        ).all()

    whole = explaining.shap_full_background(spark, data_dir).unionByName(
        explaining.shap_linear(spark, data_dir)
        .where("feature != 'age'")
        .drop("feature_value")
    )
    comparable = found.query("model_name == 'wage_boost' or feature != 'age'")
    both = comparable.merge(
        whole.toArrow().to_pandas(), on=["row_id", "feature"], validate="many_to_one"
    )
    assert len(both) == len(comparable)
    np.testing.assert_allclose(both.phi_x, both.phi_y, atol=1e-9)
