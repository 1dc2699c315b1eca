import math
from dataclasses import replace

import brute_force
import numpy as np
import pandas as pd
import pytest
from brute_force import CATEGORIES, NUMBERS, filter_complete_rows, assign_folds, is_test
from comparing import assert_rows, to_sorted_pandas
from pyspark.sql import functions as F

from spark_explain import datasets
from spark_explain.jobs import classifiers, wages
from spark_explain.models import trees
from spark_explain.models.base import Input
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators import forest, growth, regression_tree
from spark_explain.operators.boosting import Boosting, fit_boosting
from spark_explain.operators.forest import Forest, fit_forest
from spark_explain.operators.growth import Binning
from spark_explain.operators.tree_statistics import (
    impurity_importance,
    compute_node_sums,
)
from spark_explain.plans.bounded import TooLargeError
from spark_explain.queries import evaluation, fitting, importance, stability
from spark_explain.recipes import WAGE_BOOSTING, boost_wages
from spark_explain.sources.model_tables import load_tree_model

INPUTS = tuple(Input(name) for name in "abc")


@pytest.fixture
def planted():
    """Return synthetic data: ``a`` and ``b`` are informative, ``c`` is noise, a third of the rows share their inputs."""
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=3000), rng.integers(3, size=3000), rng.normal(size=3000)]
    )
    x[::3] = x[0]
    y = np.sign(x[:, 0]) * 2 + (x[:, 1] == 1) + rng.normal(size=3000) / 2
    return pd.DataFrame(x, columns=list("abc")).assign(
        id=np.arange(3000), y=y, label=(y > 0.5).astype(int)
    )


@pytest.mark.parametrize("mask_words", [-1, trees.MAX_MASK_WORDS])
@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 32, 33, 64, 65, 200])
def test_scoring_with_and_without_masks_matches_recursive_traversal(
    monkeypatch, leaves, mask_words
):
    monkeypatch.setattr(trees, "MAX_MASK_WORDS", mask_words)
    monkeypatch.setattr(trees, "WALK_CELLS", 256)
    rng = np.random.default_rng(leaves)
    model = TreeEnsemble(
        INPUTS,
        tuple(
            brute_force.make_random_tree(rng, 3, size, 0.5) for size in (leaves, 1, 5)
        ),
    )
    rows = rng.integers(-1, 6, (300, 3)).astype(float)
    background = rng.integers(-1, 6, (7, 3)).astype(float)
    np.testing.assert_allclose(
        model.predict(list(rows.T))[0], brute_force.ensemble(model, rows)
    )
    pairwise = model.predict([rows[:, :1], background[None, :, 1], rows[:, 2:]])[0]
    np.testing.assert_allclose(
        pairwise,
        brute_force.ensemble(
            model, brute_force.build_coalition_inputs(rows, background, {0, 2})
        ),
    )
    for i, varied in model.predict_varied(
        list(rows.T), {i: background[None, :, i] for i in range(3)}
    ).items():
        expected = brute_force.ensemble(
            model, brute_force.build_coalition_inputs(rows, background, {0, 1, 2} - {i})
        )
        np.testing.assert_allclose(varied[0], expected, atol=1e-12)


@pytest.mark.parametrize("mask_words", [-1, trees.MAX_MASK_WORDS])
def test_predict_varied_applies_per_row_substitutes_to_duplicate_rows(
    monkeypatch, mask_words
):
    monkeypatch.setattr(trees, "MAX_MASK_WORDS", mask_words)
    monkeypatch.setattr(trees, "WALK_CELLS", 20)
    monkeypatch.setattr(trees, "WORDS_PER_CURVE", 1)
    monkeypatch.setattr(trees, "MAX_CURVE_CELLS", 2000)
    rng = np.random.default_rng(0)
    model = TreeEnsemble(
        INPUTS, tuple(brute_force.make_random_tree(rng, 3, size) for size in (70, 9))
    )
    rows = rng.integers(3, size=(300, 3)).astype(float)
    substitutes = rng.uniform(-1, 6, (300, 4))
    edited = np.repeat(rows[:, None], 4, axis=1)
    edited[..., 1] = substitutes
    actual = model.predict_varied(list(rows.T), {1: substitutes})[1][0]
    np.testing.assert_allclose(actual, brute_force.ensemble(model, edited), atol=1e-12)


@pytest.mark.parametrize("max_cells", [0, regression_tree.MAX_HISTOGRAM_CELLS])
def test_histogram_and_sort_based_trees_match_brute_force(
    spark, frame, monkeypatch, many_slices, max_cells
):
    monkeypatch.setattr(regression_tree, "MAX_HISTOGRAM_CELLS", max_cells)
    rng = np.random.default_rng(1)
    a = rng.normal(size=200).round(2)
    b = rng.integers(4, size=200).astype(float)
    # ``twin`` ties with ``a`` at every split, and the target is constant where ``b`` is 0.
    rows = pd.DataFrame(
        {
            "a": a,
            "twin": 2 * a,
            "b": b,
            "y": np.where(b == 0, 100.1, a * b + rng.normal(size=200)),
        }
    )
    tree = regression_tree.fit_regression_tree(
        frame(**rows), ["a", "twin", "b"], "y", max_depth=3
    )
    assert_rows(
        tree.node_table(spark),
        brute_force.fit_regression_tree(rows, ["a", "twin", "b"], "y", 3),
    )


def test_tree_regressor(spark, data_dir, read):
    expected = brute_force.fit_regression_tree(
        filter_complete_rows(read("wage_survey")), NUMBERS, "wage", 4
    )
    assert_rows(fitting.tree_regressor(spark, data_dir), expected)


def test_binning_keeps_rare_values_separate_and_rejects_empty_input(spark):
    df = spark.range(200_000).selectExpr(
        "if(id = 7, 'rare', 'usual') AS kind", "if(id = 9, 50, id % 3) AS size"
    )
    binning = Binning.by_quantiles(
        df, [Input("kind", ("rare", "usual")), Input("size")], max_bins=8
    )
    assert [edges.tolist() for edges in binning.edges] == [[-0.5, 0.5], [0.5, 1.5, 26]]
    for model_input in (Input("kind", ("usual",)), Input("size")):
        with pytest.raises(ValueError, match="no rows"):
            Binning.by_quantiles(df.where("size < 0"), [model_input], max_bins=8)


def test_bins_are_balanced_with_repeated_values_and_large_offsets(frame, monkeypatch):
    monkeypatch.setattr(growth, "FEATURES_PER_SCAN", 3)
    continuous = np.random.default_rng(0).normal(size=6000)
    with_ties = np.where(np.arange(6000) % 3, continuous, 0.25)
    columns = {
        "smooth": continuous,
        "offset": 1.7e9 + continuous,
        "heaped": with_ties,
        "constant": np.ones(6000),
    }
    binning = Binning.by_quantiles(
        frame(**columns), list(map(Input, columns)), max_bins=20
    )
    bin_counts = dict(
        zip(columns, map(np.bincount, binning.apply(list(columns.values()))))
    )
    np.testing.assert_allclose(
        [bin_counts["smooth"], bin_counts["offset"]], np.full((2, 20), 300), rtol=0.1
    )
    assert (
        bin_counts["heaped"].max() < 2000 + 330
        and np.sort(bin_counts["heaped"])[-2] < 330
    )
    assert bin_counts["constant"].tolist() == [6000]


def test_forest_learns_signal_regardless_of_row_order_and_partitioning(
    spark, frame, planted
):
    train, test = planted[:2000], planted[2000:]
    config = Forest(n_trees=20, max_depth=6, min_leaf=5)
    model = fit_forest(frame(**train), "id", INPUTS, "label", config)
    refitted = fit_forest(
        frame(**train[::-1]).repartition(5), "id", INPUTS, "label", config
    )
    probabilities = model.predict(list(test[list("abc")].to_numpy().T))[0]
    np.testing.assert_array_equal(
        probabilities, refitted.predict(list(test[list("abc")].to_numpy().T))[0]
    )
    bayes_accuracy = ((np.sign(test.a) * 2 + (test.b == 1) > 0.5) == test.label).mean()
    assert ((probabilities > 0.5) == test.label).mean() > bayes_accuracy - 0.03
    assert (
        min(tree.cover.min() for tree in model.trees) >= 5
        and max(tree.depths().max() for tree in model.trees) == 6
    )
    assert len({tree.cover[0] for tree in model.trees}) > 10
    for node_sums in (None, compute_node_sums(model, frame(**test), "label")):
        importances = dict(
            impurity_importance(spark, model, node_sums).drop("n_splits").collect()
        )
        assert sum(importances.values()) == pytest.approx(1) and importances["a"] > 0.7


def test_multi_pass_forest_matches_single_pass(frame, planted, monkeypatch):
    df = frame(**planted)
    config = Forest(n_trees=3, max_depth=2)
    single_pass = fit_forest(df, "id", INPUTS, "label", config)
    monkeypatch.setattr(forest, "MAX_PASS_BINS", 256)
    for expected, actual in zip(
        single_pass.trees,
        fit_forest(df, "id", INPUTS, "label", config).trees,
        strict=True,
    ):
        np.testing.assert_array_equal(
            [expected.threshold, expected.value], [actual.threshold, actual.value]
        )


@pytest.mark.parametrize("min_leaf", [1, 4])
def test_forest_splits_every_splittable_node_until_max_depth(
    frame, monkeypatch, min_leaf
):
    monkeypatch.setattr(forest, "poisson_table", lambda: np.ones(1 << 16, np.uint8))
    rng = np.random.default_rng(0)
    features = list("abcdef")
    rows = pd.DataFrame(
        rng.integers([2, 2, 2, 3, 1, 9], size=(400, 6)), columns=features
    )
    rows = rows.assign(id=np.arange(400), label=rng.integers(2, size=400))
    config = Forest(n_trees=4, max_depth=7, min_leaf=min_leaf, features_per_split=2)
    for tree in fit_forest(
        frame(**rows), "id", list(map(Input, features)), "label", config
    ).trees:
        node_id_tree = replace(tree, value=np.arange(len(tree.value)), weight=1)
        depths = tree.depths()
        assert depths.max() == 7
        for leaf, group in rows.groupby(
            brute_force.walk(node_id_tree, rows[features].to_numpy())
        ):
            assert (len(group), group.label.mean()) == pytest.approx(
                (tree.cover[leaf], tree.value[leaf])
            )
            left_splits = (
                group.label[group[name] <= value]
                for name in features
                for value in group[name].unique()
            )
            means = [
                labels.mean()
                for labels in left_splits
                if min_leaf <= len(labels) <= len(group) - min_leaf
            ]
            assert depths[leaf] == 7 or np.allclose(means, group.label.mean())


def test_forest_raises_when_max_nodes_exceeded(frame, planted):
    with pytest.raises(TooLargeError, match="nodes"):
        fit_forest(
            frame(**planted), "id", INPUTS, "label", Forest(n_trees=2, max_nodes=10)
        )


def test_unconstrained_forest_overfits_large_dataset(spark, data_root):
    refits = to_sorted_pandas(
        fitting.refit_with_params(spark, str(data_root / "sf0.1")), "min_leaf", "split"
    )
    scores = refits.set_index(["min_leaf", "split"]).accuracy
    unconstrained_gap, constrained_gap = (
        scores[size, "train"] - scores[size, "test"] for size in (1, 20)
    )
    assert (
        refits.n_rows.max() > 40_000
        and unconstrained_gap > 0.04
        and unconstrained_gap > 2.5 * constrained_gap
    )


def test_boosting_rounds_are_exact_gradient_steps(frame, planted):
    config = Boosting(max_rounds=14, validation_share=0, max_leaves=7)
    fit = fit_boosting(frame(**planted), "id", INPUTS, "y", config)
    x = planted[list("abc")].to_numpy()
    residuals = planted.y.to_numpy()
    assert len(fit.model.trees) == len(fit.train_mse) == 15
    for tree, mse in zip(fit.model.trees, fit.train_mse):
        step = brute_force.walk(tree, x)
        leaves = pd.Series(residuals).groupby(step)
        np.testing.assert_allclose(
            leaves.mean() * tree.weight, leaves.mean().index, atol=1e-10
        )
        assert leaves.ngroups <= 7 and leaves.size().min() >= 20
        residuals = residuals - step
        assert np.mean(residuals**2) == pytest.approx(mse)


def test_boosting_stops_early_on_constant_target(frame):
    fit = fit_boosting(
        frame(id=range(60), a=np.arange(60.0), y=[3.0] * 60), "id", INPUTS[:1], "y"
    )
    assert (
        fit.best_round,
        len(fit.train_mse),
        fit.model.predict([np.zeros(1)]).item(),
    ) == (0, 11, 3)


def test_loss_curve_stops_early_without_validation_leakage(
    spark, data_dir, tmp_path, monkeypatch
):
    curve = to_sorted_pandas(fitting.boosting_loss_curve(spark, data_dir), "round_no")
    errors = curve.validation_mse.to_numpy()
    assert (
        curve.round_no.tolist() == list(range(len(curve)))
        and (np.diff(curve.train_mse) <= 0).all()
    )
    assert (
        errors[-10:].min() >= 0.999 * errors[:-10].min()
        and errors.min() < 0.9 * errors[0]
    )
    assert np.flatnonzero(curve.best).tolist() == [errors.argmin()]

    def boost_and_record_fit(*args, **kwargs):
        fits.append(boost_wages(*args, **kwargs))
        return fits[-1]

    fits = []
    overrides = {
        "sector": F.lit("a new sector"),
        "age": F.col("age") + 0.3,
        "education": F.lit(99.0),
    }
    monkeypatch.setattr(fitting, "boost_wages", boost_and_record_fit)
    is_validation = WAGE_BOOSTING.validates("row_id")
    perturbed_cols = {
        name: F.when(is_validation, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    datasets.respondents(spark, data_dir).withColumns(perturbed_cols).write.parquet(
        f"{tmp_path}/wage_survey.parquet"
    )
    joined = to_sorted_pandas(
        fitting.boosting_loss_curve(spark, str(tmp_path)), "round_no"
    ).merge(curve, on="round_no")
    np.testing.assert_allclose(joined.train_mse_x, joined.train_mse_y, rtol=1e-12)
    assert len(joined) > 10 and not any(
        "a new sector" in (model_input.levels or ())
        for model_input in fits[0].model.inputs
    )


def test_boosting_beats_mean_baseline_and_matches_report(
    spark, data_dir, read, tmp_path
):
    rows = to_sorted_pandas(fitting.boosted_regressor(spark, data_dir), "row_id")
    assert rows.row_id.tolist() == read("wage_survey").query("wage > 0").row_id.tolist()
    assert (rows.split == "test").equals(is_test(rows, 0)) and np.isfinite(
        rows.prediction
    ).all()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    mae = (test.wage - test.prediction).abs().mean()
    assert mae < 0.85 * (test.wage - train.wage.mean()).abs().mean()

    report = to_sorted_pandas(
        wages.wage_boosting_report(spark, data_dir, str(tmp_path)), "feature"
    ).set_index("feature")
    assert report.test_mae.iloc[0] == pytest.approx(mae) and report.max_gap.max() < 1e-9
    assert report.mean_abs_phi.idxmax() == report.r2_drop.idxmax() == "education"
    assert len(pd.read_parquet(tmp_path / "contributions")) == 10 * len(test)


def test_per_split_metrics_use_model_fitted_on_training_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        "spark_explain.recipes.WAGE_BOOSTING",
        replace(WAGE_BOOSTING, max_rounds=1, max_leaves=4),
    )
    scored = to_sorted_pandas(
        fitting.boosted_regressor(spark, data_dir), "row_id"
    ).eval("error = abs(wage - prediction)")
    metrics = {
        evaluation.mean_abs_error: lambda rows: rows.error.mean(),
        evaluation.mean_abs_pct_error: lambda rows: 100
        * (rows.error / rows.wage).mean(),
        evaluation.r_squared: lambda rows: 1
        - np.mean(rows.error**2) / rows.wage.var(ddof=0),
    }
    for query, metric in metrics.items():
        assert_rows(
            query(spark, data_dir),
            [
                (split, len(rows), metric(rows))
                for split, rows in scored.groupby("split")
            ],
        )


def test_log_wage_tree_is_refitted_on_every_fold(spark, data_dir, read, tmp_path):
    actual = to_sorted_pandas(
        stability.cross_validate_transformed(spark, data_dir, str(tmp_path)),
        "repeat_no",
        "fold",
    )
    rows = read("wage_survey").query("wage > 0")
    features = sorted(CATEGORIES + NUMBERS)
    assert len(actual) == 25 and (actual.n_train + actual.n_test == len(rows)).all()
    for repeat, fold in [(0, 0), (2, 3), (4, 4)]:
        is_train = assign_folds(rows, repeat) != fold
        x = (
            rows[NUMBERS]
            .fillna(rows[NUMBERS][is_train].mean())
            .assign(target=np.log10(rows.wage))
        )
        for name in CATEGORIES:
            x[name] = pd.Index(
                sorted(rows[name][is_train].dropna().unique())
            ).get_indexer(rows[name])
        paths = pd.Series("T", x.index)
        predictions = pd.Series(np.nan, x.index)
        for path, feature, threshold, _, mean, _ in brute_force.fit_regression_tree(
            x[is_train], features, "target", 4
        ):
            predictions[paths == path] = 10**mean
            if feature:
                paths = paths.mask(
                    paths == path,
                    path + (x[feature] > threshold).map({False: "L", True: "R"}),
                )
        errors = np.square(rows.wage - predictions)
        scores = [
            1 - errors[mask].mean() / rows.wage[mask].var(ddof=0)
            for mask in (is_train, ~is_train)
        ]
        expected = [repeat, fold, is_train.sum(), (~is_train).sum(), *scores]
        assert actual.iloc[5 * repeat + fold].tolist() == pytest.approx(expected)
    saved_model = load_tree_model(
        spark, str(next((tmp_path / "models").iterdir())), "repeat_4_fold_4"
    )
    np.testing.assert_allclose(
        10 ** brute_force.ensemble(saved_model, brute_force.inputs(saved_model, rows)),
        predictions,
    )


def test_forest_queries(spark, data_dir):
    rows = to_sorted_pandas(fitting.random_forest(spark, data_dir), "row_id")
    test = rows[rows.split == "test"]
    accuracy = (test.predicted == test.survived).mean()
    assert (
        rows.probability.between(0, 1).all()
        and accuracy > test.survived.value_counts(normalize=True).max() + 0.04
    )

    refits = to_sorted_pandas(
        fitting.refit_with_params(spark, data_dir), "min_leaf", "split"
    )
    scores = refits.set_index(["min_leaf", "split"]).accuracy
    assert scores[1, "test"] == pytest.approx(accuracy)
    assert (
        scores[1, "train"] - scores[1, "test"]
        > scores[20, "train"] - scores[20, "test"]
    )

    drops = to_sorted_pandas(
        importance.permutation_by_split(spark, data_dir),
        "split",
        "feature",
        "repeat_no",
    )
    assert len(drops) == 140 and drops[drops.split == "test"].baseline.iloc[
        0
    ] == pytest.approx(scores[20, "test"])
    np.testing.assert_allclose(
        drops.importance * drops.n_rows,
        (drops.importance * drops.n_rows).round(),
        atol=1e-8,
    )
    means = drops[drops.split == "train"].groupby("feature").importance.mean()
    ranking = means.round(12).sort_values(kind="stable").index
    assert (
        drops.groupby("feature").train_rank.max()[ranking].tolist() == list(range(1, 8))
        and ranking[-1] == "sex"
    )


def test_noise_inflates_impurity_importance_but_not_test_permutation_importance(
    spark, data_dir, read, tmp_path
):
    report = to_sorted_pandas(
        classifiers.survival_importance_audit(spark, data_dir, str(tmp_path)),
        "min_leaf",
        "feature",
    )
    unconstrained, constrained = (
        report[report.min_leaf == size].set_index("feature") for size in (1, 20)
    )
    labels = read("passengers").survived.dropna()
    for audit in (unconstrained, constrained):
        assert (
            len(audit) == 9
            and audit.mdi.sum() == pytest.approx(1)
            and audit.test_drop.idxmax() == "sex"
        )
        assert abs(audit.test_drop["random_num"]) < 1 / math.sqrt(len(labels) / 4)
        assert audit.test_accuracy.iloc[0] > labels.value_counts(normalize=True).max()
    assert unconstrained.mdi["random_num"] > constrained.mdi["random_num"]
    assert unconstrained.train_accuracy.iloc[0] > constrained.train_accuracy.iloc[0]
    assert len(pd.read_parquet(tmp_path / "shuffles")) == 2 * 2 * 9 * 10


def test_unioned_importances_are_ranked_per_split(spark, data_dir):
    for _, group in to_sorted_pandas(
        importance.stack_results(spark, data_dir), "importance"
    ).groupby("split"):
        assert group.feature_rank.tolist() == list(
            range(1, 8)
        ) and group.importance.sum() == pytest.approx(1)
