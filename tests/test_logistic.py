import math

import brute_force
import numpy as np
import pandas as pd
import pytest
from brute_force import is_test, md5
from comparing import assert_rows, to_sorted_pandas

from spark_explain.datasets import CENSUS_NUMERIC_FEATURES, FLOWER_WIDTHS
from spark_explain.jobs import classifiers
from spark_explain.operators.logistic import fit_logistic, fit_softmax
from spark_explain.queries import distributions, fitting, stability

NUMBERS = list(CENSUS_NUMERIC_FEATURES)
WIDTHS = list(FLOWER_WIDTHS)


@pytest.fixture(scope="module")
def people(read):
    census = read("census_income").dropna(subset=NUMBERS)
    return census[census.income_class.isin(["lower", "upper"])].assign(
        y=lambda pdf: pdf.income_class == "upper"
    )


def fit(train, numbers=NUMBERS):
    """Fit a reference logistic regression and return its weights, standardisation function and decision function."""

    def standardise(pdf):
        return (
            (pdf[numbers] - train[numbers].mean()) / train[numbers].std(ddof=0)
        ).to_numpy()

    theta = brute_force.logistic(standardise(train), train.y.to_numpy())
    return theta[1:], standardise, lambda pdf: theta[0] + standardise(pdf) @ theta[1:]


def mean_recall(pdf, scores):
    return ((scores > 0) == pdf.y).groupby(pdf.y).mean().mean()


def softmax_gradient(x, y_one_hot, theta):
    design_matrix = np.insert(x, 0, 1, axis=1)
    return (
        brute_force.softmax(design_matrix @ theta.T) - y_one_hot
    ).T @ design_matrix + theta * [0, *[1] * x.shape[1]]


def test_logistic_on_separable_data_with_constant_feature_and_outlier(frame):
    x = np.array([*np.linspace(-1, 1, 39), 1e4])
    df = frame(x=x, constant=[0.1] * 40, y=np.where(x > 0.2, "b", "a"))
    model = fit_logistic(df, ["x", "constant"], "y", ("a", "b"))
    expected = brute_force.logistic(((x - x.mean()) / x.std())[:, None], x > 0.2)
    assert [*model.intercepts, *model.weights[0]] == pytest.approx(
        [*expected, 0], abs=1e-8
    )


def test_softmax_with_single_row_class(frame):
    rng = np.random.default_rng(0)
    labels = np.array([*rng.integers(3, size=200), 3])
    x = rng.normal(size=(201, 2)) * [1, 50] + labels[:, None] * [5, -40] + 100
    model = fit_softmax(
        frame(a=x[:, 0], b=x[:, 1], y=labels), ["a", "b"], "y", list("0123")
    )
    theta = np.column_stack([model.intercepts, model.weights])
    assert np.abs(softmax_gradient(x, np.eye(4)[labels], theta)).max() < 1e-6
    assert np.abs(theta.sum(axis=0)).max() < 1e-8


def test_single_class_is_predicted_with_certainty(frame):
    df = frame(x=[1.0, 2.0, 3.0], y=["a", "a", "a"])
    assert (
        fit_logistic(df, ["x"], "y", ("a", "b")).predict([np.array([0.0])]).item()
        < 1e-9
    )


def test_unknown_class_is_rejected(frame):
    with pytest.raises(Exception, match="unlisted class"):
        fit_logistic(frame(x=[1.0, 2.0], y=["a", "c"]), ["x"], "y", ("a", "b"))


def test_binary_classification_queries(spark, data_dir, people):
    weights, _, score = fit(people[~is_test(people)])
    splits = np.where(is_test(people), "test", "train")
    expected = zip(
        people.row_id, splits, people.income_class, 1 / (1 + np.exp(-score(people)))
    )
    assert_rows(fitting.logistic_binary(spark, data_dir), expected)
    assert_rows(fitting.coefficients(spark, data_dir), zip(NUMBERS, weights))

    grid = to_sorted_pandas(
        distributions.decision_grid(spark, data_dir),
        "split",
        "age_step",
        "education_num_step",
    )
    scores = fit(people[~is_test(people)], ["age", "education_num"])[2](grid)
    assert (
        len(grid) == 20_000
        and grid.predicted.tolist() == np.where(scores > 0, "upper", "lower").tolist()
    )


def test_cross_validation(spark, data_dir, people):
    expected = []
    for repeat in range(5):
        stratified = people.assign(
            draw=md5(f"fold/{repeat}", people.row_id)
        ).sort_values(["income_class", "draw"])
        for fold in range(5):
            train, test = (
                stratified[np.arange(len(stratified)) % 5 != fold],
                stratified[fold::5],
            )
            score = fit(train)[2]
            recalls = [
                mean_recall(split_pdf, score(split_pdf)) for split_pdf in (train, test)
            ]
            expected.append((repeat, fold, len(train), len(test), *recalls))
    assert_rows(stability.cross_validate_logistic(spark, data_dir), expected)


def test_income_audit(spark, data_dir, people, tmp_path):
    weights, standardise, score = fit(people[~is_test(people)])
    audit_df = classifiers.income_model_audit(spark, data_dir, str(tmp_path))
    report = to_sorted_pandas(audit_df, "feature").set_index("feature").loc[NUMBERS]
    np.testing.assert_allclose(report.coef, weights, atol=1e-8)
    contributions = standardise(people[is_test(people)]) * weights
    np.testing.assert_allclose(
        report.mean_abs_phi, np.abs(contributions).mean(axis=0), atol=1e-8
    )
    tolerance = 1 / math.sqrt(people.y.sum())
    baseline = mean_recall(people, score(people))
    assert (
        np.abs(report[["cv_train_mean", "cv_test_mean"]] - baseline).max().max()
        < tolerance
    )
    rng = np.random.default_rng(0)
    for name in NUMBERS:
        permuted_pdfs = (
            people.assign(**{name: rng.permutation(people[name])}) for _ in range(20)
        )
        permuted_recalls = [mean_recall(people, score(pdf)) for pdf in permuted_pdfs]
        assert (
            abs(report.score_drop[name] - (baseline - np.mean(permuted_recalls)))
            < tolerance / 2
        )
    assert len(pd.read_parquet(tmp_path / "fold_scores")) == 25
    assert len(pd.read_parquet(tmp_path / "contributions")) == 6 * is_test(people).sum()


def test_species_model_and_decision_regions(spark, data_dir, read):
    flowers = read("flowers").dropna(subset=[*WIDTHS, "species"])
    train = flowers[~is_test(flowers)]
    actual = to_sorted_pandas(fitting.logistic_multinomial(spark, data_dir), "species")
    theta = actual.pivot(index="species", columns="term", values="coef")[
        ["intercept", *WIDTHS]
    ]
    gradient = softmax_gradient(
        train[WIDTHS].to_numpy(),
        pd.get_dummies(train.species).to_numpy(),
        theta.to_numpy(),
    )
    assert np.abs(gradient).max() < 1e-6
    assert (
        actual.groupby("species").n_train.first().to_dict()
        == train.species.value_counts().to_dict()
    )

    grids = to_sorted_pandas(
        classifiers.species_boundary_report(spark, data_dir),
        "split",
        "sepal_step",
        "petal_step",
    )
    probabilities = brute_force.softmax(
        np.insert(grids[WIDTHS].to_numpy(), 0, 1, axis=1) @ theta.to_numpy().T
    )
    np.testing.assert_allclose(grids.probability, probabilities.max(axis=1), rtol=1e-8)
    assert (
        grids.predicted.tolist() == theta.index[probabilities.argmax(axis=1)].tolist()
    )
    for split, split_pdf in flowers.groupby(
        np.where(is_test(flowers), "test", "train")
    ):
        sepal_axis, petal_axis = (
            np.linspace(split_pdf[name].min() - 1, split_pdf[name].max() + 1, 100)
            for name in WIDTHS
        )
        np.testing.assert_allclose(
            grids[grids.split == split].sepal_width, sepal_axis.repeat(100), atol=1e-9
        )
        np.testing.assert_allclose(
            grids[grids.split == split].petal_width, np.tile(petal_axis, 100), atol=1e-9
        )
