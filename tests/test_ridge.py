import brute_force
import numpy as np
import pandas as pd
import pytest
from brute_force import (
    NUMBERS,
    filter_complete_rows,
    build_design_matrix,
    assign_folds,
    is_test,
)
from comparing import assert_rows, to_sorted_pandas

from spark_explain.jobs import wages
from spark_explain.models.linear import Link
from spark_explain.operators.moments import Regression
from spark_explain.operators.ridge import ALPHAS, fit_ridge, fit_ridge_cv
from spark_explain.operators.sampling import Folds
from spark_explain.operators.validation import RidgeFolds
from spark_explain.queries import feed, fitting, stability


def fit(train, standardize, alpha=1e-10, numbers=NUMBERS):
    x = build_design_matrix(train, train, standardize, numbers=numbers)
    intercept, weights = brute_force.ridge(
        x.to_numpy(), np.log10(train.wage.to_numpy()), alpha
    )
    return intercept, pd.Series(weights, x.columns), x


def predict(train, eval_pdf, standardize):
    intercept, weights, _ = fit(train, standardize)
    return intercept + build_design_matrix(train, eval_pdf, standardize) @ weights


@pytest.fixture(scope="module")
def answers(read):
    return filter_complete_rows(read("wage_survey"))


@pytest.fixture(scope="module")
def train(answers):
    return answers[~is_test(answers)]


@pytest.fixture(scope="module")
def folds(answers):
    fold_ids = [assign_folds(answers, repeat) for repeat in range(5)]
    return {
        (r, f): (answers[fold_ids[r] != f], answers[fold_ids[r] == f])
        for r in range(5)
        for f in range(5)
    }


@pytest.fixture(scope="module")
def tuned(folds):
    fits = {}
    for key, (train_pdf, _) in folds.items():
        errors = brute_force.compute_loo_errors(
            build_design_matrix(train_pdf, train_pdf, True).to_numpy(),
            np.log10(train_pdf.wage.to_numpy()),
            ALPHAS,
        )
        fits[key] = (
            ALPHAS[np.argmin(errors)],
            fit(train_pdf, True, ALPHAS[np.argmin(errors)])[1],
        )
    return fits


@pytest.fixture
def awkward():
    """Return data that produces a singular design matrix.

    Includes exactly collinear columns, a constant column, a column with a large offset, a single-level
    categorical column, and two category levels that each occur only once, in the same row.
    """
    rng = np.random.default_rng(3)
    a, b = rng.integers(20, size=(2, 40)).astype(float)
    pdf = pd.DataFrame(
        {
            "a": a,
            "b": b,
            "sum": a + b + 6,
            "constant": 0.1,
            "far": 1e9 + rng.integers(9, size=40),
        }
    )
    pdf["kind"], pdf["other"], pdf["same"] = (
        rng.choice(["x", "y", None], 40),
        rng.choice(["p", "q"], 40),
        "s",
    )
    pdf.loc[5, ["kind", "other"]] = "rare"
    return pdf.assign(y=0.3 * a - 0.1 * b + (pdf.kind == "x") + rng.normal(size=40))


@pytest.mark.parametrize("standardize", [False, True])
def test_ridge_and_loo_cv_handle_singular_design_matrix(frame, awkward, standardize):
    categorical_cols = ["kind", "other", "same"]
    numeric_cols = ["a", "b", "sum", "constant", "far"]
    regression = Regression(
        categorical_cols, numeric_cols, "y", standardize=standardize
    )
    x = build_design_matrix(
        awkward,
        awkward.assign(far=awkward.far - 1e9 * (not standardize)),
        standardize,
        categorical_cols,
        numeric_cols,
    )
    for alpha in (1e-10, 3.0):
        expected = brute_force.ridge(x.to_numpy(), awkward.y.to_numpy(), alpha)[1]
        actual = fit_ridge(frame(**awkward), regression, alpha).model.coefficients()
        assert actual == pytest.approx(dict(zip(x.columns, expected)), abs=1e-9)
    best_fit, errors = fit_ridge_cv(frame(**awkward), regression)
    expected = [
        brute_force.compute_loo_mse_by_refitting(
            x.to_numpy(), awkward.y.to_numpy(), alpha
        )
        for alpha in ALPHAS
    ]
    assert errors == pytest.approx(expected, rel=1e-8)
    assert best_fit.alpha == ALPHAS[np.argmin(expected)]


def test_fit_raises_on_invalid_rows_or_empty_input(frame):
    regression = Regression([], ["x"], "y", Link.LOG10)
    with pytest.raises(Exception, match="no logarithm"):
        fit_ridge(frame(x=[1.0, 2.0], y=[1.0, 0.0]), regression)
    with pytest.raises(Exception, match="x is missing"):
        fit_ridge(frame(x=[1.0, None], y=[1.0, 2.0]), regression)
    with pytest.raises(ValueError, match="no rows"):
        fit_ridge(frame(x=[1.0], y=[1.0]).where("x < 0"), regression)


def test_single_row_fits_intercept_only(frame):
    model = fit_ridge(
        frame(kind=["a"], x=[4.0], y=[7.0]), Regression(["kind"], ["x"], "y")
    ).model
    assert (model.intercepts[0], model.coefficients()) == (7, {"kind_a": 0, "x": 0})


def test_ridge(spark, data_dir, train):
    intercept, weights, _ = fit(train, True)
    expected = [
        (name, weight, len(train))
        for name, weight in [("intercept", intercept), *weights.items()]
    ]
    assert_rows(fitting.ridge(spark, data_dir), expected)


def test_coefficient_report(spark, data_dir, read, answers, train, tmp_path):
    _, weights, x = fit(train, False)
    errors = (
        (answers.wage - 10 ** predict(train, answers, False))
        .abs()
        .groupby(is_test(answers))
        .median()
    )
    expected = [
        (name, weight, x[name].std(), weight * x[name].std())
        for name, weight in weights.items()
    ]
    assert_rows(fitting.scaled_coefficients(spark, data_dir), expected)
    assert_rows(
        wages.wage_coefficient_report(spark, data_dir, str(tmp_path)),
        [(*row, *errors) for row in expected],
    )
    assert len(pd.read_parquet(tmp_path / "rejected")) == len(
        read("wage_survey")
    ) - len(answers)
    assert len(pd.read_parquet(tmp_path / "test_predictions")) == len(answers) - len(
        train
    )


def test_transformed_target(spark, data_dir, read, answers, train, tmp_path):
    log_predictions = predict(train, answers, False)
    splits = np.where(is_test(answers), "test", "train")
    actual = fitting.transformed_target(spark, data_dir, str(tmp_path))
    assert_rows(
        actual,
        zip(answers.row_id, splits, answers.wage, log_predictions, 10**log_predictions),
    )
    assert (
        len(pd.read_parquet(tmp_path / "no_logarithm"))
        == (~(read("wage_survey").wage > 0)).sum()
    )


def test_loo_cv_selects_best_alpha(spark, data_dir, train):
    errors = brute_force.compute_loo_errors(
        build_design_matrix(train, train, True).to_numpy(),
        np.log10(train.wage.to_numpy()),
        ALPHAS,
    )
    expected = [
        (i - 10, alpha, errors[i], i == np.argmin(errors))
        for i, alpha in enumerate(ALPHAS)
    ]
    assert_rows(fitting.ridge_loo_cv(spark, data_dir), expected, atol=0)


def test_saved_model_scores_feed_records(spark, data_dir, read, answers):
    feed_pdf = read("wage_feed")
    is_known_level = [
        feed_pdf[name].fillna("nan").isin(answers[name].fillna("nan"))
        for name in brute_force.CATEGORIES
    ]
    invalid_masks = [
        feed_pdf[NUMBERS].isna().any(axis=1),
        ~np.all(is_known_level, axis=0),
    ]
    status = np.select(invalid_masks, ["missing_number", "unseen_level"], "ok")
    predictions = np.where(status == "ok", 10 ** predict(answers, feed_pdf, True), None)
    assert_rows(
        fitting.fit_store_score(spark, data_dir),
        zip(feed_pdf.delivery_id, status, predictions),
    )


def test_streaming_fit_matches_batch_fit(spark, data_dir, read):
    feed_pdf = filter_complete_rows(read("wage_feed"))
    intercept, weights, _ = fit(feed_pdf, False)
    expected = [
        (name, weight, len(feed_pdf))
        for name, weight in [("intercept", intercept), *weights.items()]
    ]
    assert_rows(feed.stream_ridge_refresh(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, folds, tmp_path):
    def r2(train_pdf, eval_pdf):
        return 1 - np.mean(
            (eval_pdf.wage - 10 ** predict(train_pdf, eval_pdf, True)) ** 2
        ) / eval_pdf.wage.var(ddof=0)

    expected = [
        (
            *key,
            len(train_pdf),
            len(test_pdf),
            r2(train_pdf, train_pdf),
            r2(train_pdf, test_pdf),
        )
        for key, (train_pdf, test_pdf) in folds.items()
    ]
    assert_rows(stability.cross_validate(spark, data_dir, str(tmp_path)), expected)
    scores = {
        "train_score": [row[4] for row in expected],
        "test_score": [row[5] for row in expected],
    }
    summary = [
        (name, np.mean(values), np.std(values, ddof=1))
        for name, values in scores.items()
    ]
    assert_rows(stability.score_summary(spark, data_dir), summary)
    (terms_path,) = tmp_path.glob("models/*/linear_terms.parquet")
    assert pd.read_parquet(terms_path).model_name.nunique() == 25


def test_fold_coefficients(spark, data_dir, folds, tuned):
    baseline_weights = {
        key: fit(train_pdf, True)[1] for key, (train_pdf, _) in folds.items()
    }
    expected = [
        (*key, *pair)
        for key, weights in baseline_weights.items()
        for pair in weights.items()
    ]
    assert_rows(stability.coef_stability(spark, data_dir), expected)

    weights_pdf = pd.DataFrame(baseline_weights).T
    pairs = [("age", "education"), ("age", "experience"), ("education", "experience")]
    expected = [
        (
            a,
            b,
            weights_pdf[a].std(),
            weights_pdf[b].std(),
            weights_pdf[a].corr(weights_pdf[b]),
        )
        for a, b in pairs
    ]
    assert_rows(stability.coef_covariation(spark, data_dir), expected)
    assert expected[1][-1] < -0.9

    expected = [
        (*key, name, alpha, weight)
        for key, (alpha, weights) in tuned.items()
        for name, weight in weights.items()
    ]
    assert_rows(stability.regularized_stability(spark, data_dir), expected)


def test_stability_study(spark, data_dir, folds, tuned):
    no_age_fits = {
        key: fit(train_pdf, True, numbers=NUMBERS[:2])[1:]
        for key, (train_pdf, _) in folds.items()
    }
    expected = [
        (*key, name, weight, weight * x[name].std(ddof=0))
        for key, (weights, x) in no_age_fits.items()
        for name, weight in weights.items()
    ]
    assert_rows(stability.drop_feature_stability(spark, data_dir), expected)

    studies = {
        "plain": [fit(train_pdf, True)[1] for train_pdf, _ in folds.values()],
        "no_age": [weights * x.std(ddof=0) for weights, x in no_age_fits.values()],
        "tuned": [weights for _, weights in tuned.values()],
    }
    expected = [
        (study, name, column.count(), *column.quantile([0, 0.25, 0.5, 0.75, 1]))
        for study, fits in studies.items()
        for name, column in pd.DataFrame(fits).items()
    ]
    actual = wages.wage_stability_study(spark, data_dir)
    assert_rows(actual, expected)
    ranges = to_sorted_pandas(
        actual.where("feature = 'experience'").selectExpr(
            "study", "max_coef - min_coef AS width"
        ),
        "width",
    )
    assert ranges.study.iloc[-1] == "plain"

    def compute_box_stats(weights, iqr_factor):
        q1, median, q3 = weights.quantile([0.25, 0.5, 0.75])
        inliers = weights[
            weights.between(
                q1 - iqr_factor * (q3 - q1) - 1e-9, q3 + iqr_factor * (q3 - q1) + 1e-9
            )
        ]
        return (
            min(q1, *inliers),
            q1,
            median,
            q3,
            max(q3, *inliers),
            len(weights) - len(inliers),
        )

    box_stats = [
        (
            study,
            name,
            *compute_box_stats(column.dropna(), 1.5 if study == "no_age" else 10),
        )
        for study, fits in studies.items()
        for name, column in pd.DataFrame(fits).items()
    ]
    assert_rows(stability.coef_boxes(spark, data_dir), box_stats)


@pytest.mark.parametrize("link", [Link.IDENTITY, Link.LOG10])
def test_fold_scores_are_null_for_constant_or_empty_splits(frame, link):
    x = np.arange(10.0)
    y = np.array([7.1, 7.1, 7.1, 1.0, 4.0, 2.5, 9.0, 12.0, 30.0, 5.0])
    fold_ids = np.array([0, 0, 0, 1, 1, 1, 2, 2, 2, 3])
    is_log_link = link == Link.LOG10

    def build_expected_row(test_fold):
        is_train = fold_ids != test_fold
        scores = np.polyval(
            np.polyfit(x[is_train], (np.log10(y) if is_log_link else y)[is_train], 1), x
        )
        errors = np.square((10**scores if is_log_link else scores) - y)
        r2 = (
            1 - errors[mask].mean() / y[mask].var() if len(set(y[mask])) > 1 else None
            for mask in (is_train, ~is_train)
        )
        return 0, test_fold, is_train.sum(), (~is_train).sum(), *r2

    ridge_folds = RidgeFolds(
        frame(x=x, y=y, fold_0=fold_ids),
        Regression([], ["x"], "y", link),
        Folds(repeats=1),
    )
    assert_rows(ridge_folds.scores(), map(build_expected_row, range(5)))
