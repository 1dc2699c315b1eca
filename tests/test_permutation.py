import math

import brute_force
import numpy as np
import pytest
from comparing import assert_same_table, to_sorted_pandas

from spark_explain import datasets
from spark_explain.models.base import Input, PredictionFunction
from spark_explain.operators import permutation
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.queries import importance

IDENTITY_MODEL = PredictionFunction(
    (Input("x"), Input("unused")), lambda columns: columns[0]
)


def test_permutation_preserves_values_within_each_group(frame, monkeypatch):
    monkeypatch.setattr(permutation, "BUCKET_ROWS", 16)
    monkeypatch.setattr(permutation, "MAX_BUCKET_CELLS", 0)
    x = np.arange(200.0)
    # The label is constant within each group, so the score depends on the values but not on their order.
    model = PredictionFunction(
        IDENTITY_MODEL.inputs, lambda columns: columns[0] % 3 == 0, ("0", "1")
    )
    df = frame(
        id=range(200),
        x=x,
        unused=x,
        y=(x < 50).astype(int),
        side=np.where(x < 50, "a", "b"),
    )
    importances = to_sorted_pandas(
        permutation_importance(model, df, "id", "y", Metric.ACCURACY, 4, by="side"),
        "side",
    )
    assert np.abs(importances.importance).max() < 1e-12
    assert importances.groupby("side").baseline.first().tolist() == pytest.approx(
        [17 / 50, 100 / 150]
    )
    assert importances.groupby("side").n_rows.first().tolist() == [50, 150]


def test_small_buckets_approximate_global_permutation_regardless_of_partitioning(
    frame, monkeypatch
):
    monkeypatch.setattr(permutation, "BUCKET_ROWS", 32)
    monkeypatch.setattr(permutation, "MAX_BUCKET_CELLS", 0)
    x = np.arange(4000.0)
    df = frame(id=range(4000), x=x, unused=-x, y=x)
    actual = permutation_importance(IDENTITY_MODEL, df, "id", "y", Metric.R2, 20)
    importances = to_sorted_pandas(actual, "repeat_no").set_index("feature").importance
    assert not importances["unused"].any() and importances["x"].nunique() == 20
    assert (
        abs(importances["x"].mean() - 2) < 4 * 2 / math.sqrt(4000 * 20)
        and 1 < importances["x"].std() * math.sqrt(4000) < 3
    )
    coalesced = permutation_importance(
        IDENTITY_MODEL, df.orderBy(df.id.desc()).coalesce(1), "id", "y", Metric.R2, 20
    )
    assert_same_table(actual.toArrow(), coalesced.toArrow(), rtol=1e-12)


def test_rows_are_shuffled_once_for_all_features_and_repeats(spark):
    df = spark.range(50_000).selectExpr("id", "id AS x", "id AS unused", "id AS y")
    plan = (
        permutation_importance(IDENTITY_MODEL, df, "id", "y", Metric.R2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.split("FlatMapGroupsInArrow")[1].count("Exchange") == 1


def test_r_squared_of_a_constant_target_is_null(frame):
    df = frame(id=[1, 2, 3], x=[1.0, 2.0, 3.0], unused=[0.0] * 3, y=[0.1] * 3)
    assert {
        row[-2:]
        for row in permutation_importance(
            IDENTITY_MODEL, df, "id", "y", Metric.R2
        ).collect()
    } == {(None, None)}


def assert_matches_reference_importance(actual, model, x, score):
    rng = np.random.default_rng(0)
    importances = to_sorted_pandas(actual, "repeat_no").set_index("feature")
    assert importances.baseline.to_numpy() == pytest.approx(score(x))
    for i, feature in enumerate(model.features):
        reference = [
            score(x)
            - score(np.where(np.arange(x.shape[1]) == i, rng.permutation(x), x))
            for _ in range(30)
        ]
        assert np.abs(
            importances.importance[feature] - np.mean(reference)
        ).max() <= 5 * np.std(reference) + 2 / len(x)


def test_stored_logit_balanced_accuracy_importance_matches_reference(
    spark, data_dir, read
):
    model = datasets.income_logit(spark, data_dir)
    census = read("census_income")
    valid_pdf = census[census.income_class.isin(model.classes)]
    is_upper = (valid_pdf.income_class == "upper").to_numpy()

    def score(x):
        predicted = brute_force.linear_scores(model, x)[:, 0] > 0
        return (predicted[is_upper].mean() + 1 - predicted[~is_upper].mean()) / 2

    actual = importance.permutation_importance(spark, data_dir)
    assert_matches_reference_importance(
        actual, model, brute_force.inputs(model, valid_pdf), score
    )


def test_permutation_spread_returns_box_plot_stats(spark, data_dir):
    by_feature = (
        to_sorted_pandas(importance.permutation_importance(spark, data_dir), "feature")
        .groupby("feature")
        .importance
    )
    box_stats = to_sorted_pandas(
        importance.permutation_spread(spark, data_dir), "feature_rank"
    )
    assert (
        box_stats.feature.tolist()
        == by_feature.mean().sort_values(kind="stable").index.tolist()
    )
    for row in box_stats.itertuples():
        importances = by_feature.get_group(row.feature)
        q1, median, q3 = importances.quantile([0.25, 0.5, 0.75])
        inliers = importances[
            importances.between(q1 - 10 * (q3 - q1), q3 + 10 * (q3 - q1))
        ]
        expected = (
            importances.mean(),
            10,
            inliers.min(),
            q1,
            median,
            q3,
            inliers.max(),
            10 - len(inliers),
        )
        assert row[2:10] == pytest.approx(expected)


def test_stored_ensemble_r_squared_importance_matches_reference(spark, data_dir, read):
    model = datasets.wage_boost(spark, data_dir)
    valid_pdf = read("wage_survey").query("wage > 0")

    def score(x):
        return 1 - np.mean(
            (valid_pdf.wage.to_numpy() - brute_force.ensemble(model, x)) ** 2
        ) / valid_pdf.wage.var(ddof=0)

    actual = importance.permutation_importance_r2(spark, data_dir)
    assert_matches_reference_importance(
        actual, model, brute_force.inputs(model, valid_pdf), score
    )
