import math

import brute_force
import numpy as np
import pandas as pd
import pytest
from comparing import assert_rows, assert_same_table, to_sorted_pandas

from spark_explain import datasets
from spark_explain.jobs import pitfalls
from spark_explain.operators import summaries
from spark_explain.operators.bands import regression_band
from spark_explain.operators.bootstrap import draw_poisson_weights
from spark_explain.operators.boxes import QUARTILES, box_stats
from spark_explain.queries import distributions, evaluation


def assert_band_matches_robust_errors(band, values, target):
    x = np.column_stack([np.ones(len(values)), values])
    coefficients = np.linalg.lstsq(x, target)[0]
    gram_inverse = np.linalg.inv(x.T @ x)
    covariance = (
        gram_inverse
        @ (x.T * np.square(target - x @ coefficients).to_numpy())
        @ x
        @ gram_inverse
    )
    grid = np.column_stack([np.ones(100), np.linspace(values.min(), values.max(), 100)])
    margin = 1.96 * np.sqrt(np.einsum("ij,jk,ik->i", grid, covariance, grid))
    np.testing.assert_allclose(
        band[["x", "fitted"]],
        np.column_stack([grid[:, 1], grid @ coefficients]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        [band.fitted - band.band_low, band.band_high - band.fitted],
        [margin, margin],
        rtol=0.2,
    )


def assert_near_quantile(actual, values, probability):
    values, size = np.sort(values), len(values)
    min_rank = math.floor((probability - 0.001) * size)
    max_rank = math.ceil((probability + 0.001) * size + 1)
    assert values[max(min_rank, 1) - 1] <= actual <= values[min(max_rank, size) - 1]


def test_box_stats_handles_edge_case_groups(frame, many_slices):
    groups = {
        "single": [4.0],
        "fence": [1.0, 2.0, 3.0, 4.0, 7.0],
        None: [1.0, 1.0, 1.0, 100.0, math.nan, None],
    }
    df = frame(
        group=[name for name, values in groups.items() for _ in values],
        value=sum(groups.values(), []),
    )
    expected = [
        ("single", 1, 4, 4, 4, 4, 4, 0),
        ("fence", 5, 1, 2, 3, 4, 7, 0),
        (None, 4, 1, 1, 1, 25.75, 25.75, 1),
    ]
    assert_rows(box_stats(df, ["group"], "value"), expected)


def test_histogram_handles_edge_cases(frame):
    histogram_df = summaries.histogram(frame(x=[0.0, 0.1, 0.3]), "x", 3)
    assert_rows(histogram_df.select("bin_no", "n_rows"), [(0, 1), (1, 1), (2, 1)])
    assert_rows(
        summaries.histogram(frame(x=[2.0, 2.0]), "x", 2),
        [(0, 1.5, 2, 0, 0), (1, 2, 2.5, 2, 2)],
    )
    assert summaries.histogram(frame(x=[math.nan]), "x").collect() == []


def test_summaries_handle_constant_columns(frame):
    df = frame(x=[0.1] * 3, y=[1.0, 2.0, 4.0], group=["g"] * 3)
    expected_fits = [("x", "y", 3, None, None, None), ("y", "x", 3, 0, 0.1, None)]
    assert_rows(summaries.pairwise_regression(df, ["x", "y"]), expected_fits)
    assert {
        row.variable for row in summaries.kernel_density(df, ["x", "y"]).collect()
    } == {"y"}
    assert {
        row.x_bin
        for row in summaries.joint_distribution(df, ["group"], "x", "y").collect()
    } == {0, -1}
    assert regression_band(df, "x", "y").collect() == []


@pytest.mark.parametrize("broadcast", [True, False])
def test_approx_box_stats_are_within_tolerance(
    spark, data_dir, read, monkeypatch, broadcast
):
    if not broadcast:
        for module in ("operators.boxes", "plans.lookup"):
            monkeypatch.setattr(f"spark_explain.{module}.MAX_BROADCAST_BYTES", 0)
    census = read("census_income")
    boxes = distributions.box_stats_approx(spark, data_dir).collect()
    assert len(boxes) == 12
    for box in boxes:
        values = census[census.income_class == box.income_class][box.feature].dropna()
        assert (box.n_values, box.min_value, box.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in QUARTILES.items():
            assert_near_quantile(box[name], values, probability)
        fence_offset = 1.5 * (box.q3 - box.q1)
        assert (
            box.n_outliers
            == (
                (values < box.q1 - fence_offset) | (values > box.q3 + fence_offset)
            ).sum()
        )


def test_approx_median_errors_are_within_tolerance(spark, data_dir, read):
    valid_rows = read("wage_survey").query("wage > 0")
    ridge = datasets.wage_ridge(spark, data_dir)
    boost = datasets.wage_boost(spark, data_dir)
    errors = {
        "wage_ridge": (
            valid_rows.wage
            - 10
            ** brute_force.linear_scores(ridge, brute_force.inputs(ridge, valid_rows))[
                :, 0
            ]
        ).abs(),
        "wage_boost": (
            valid_rows.wage
            - brute_force.ensemble(boost, brute_force.inputs(boost, valid_rows))
        ).abs(),
    }
    medians = evaluation.median_abs_error_approx(spark, data_dir).collect()
    assert len(medians) == 2 * (1 + valid_rows.area_id.nunique(dropna=False))
    for row in medians:
        group_errors = errors[row.model_name][
            (row.scope == "all")
            | (valid_rows.area_id.fillna(-1) == (row.area_id or -1))
        ]
        assert row.n_rows == len(group_errors)
        assert_near_quantile(
            np.float32(row.median_error), group_errors.astype("float32"), 0.5
        )


def test_band_matches_robust_standard_errors(spark, data_dir, read):
    valid_rows = read("wage_survey").query("wage > 0").dropna(subset="education")
    band = to_sorted_pandas(distributions.regression_band(spark, data_dir), "grid_no")
    assert_band_matches_robust_errors(
        band.rename(columns={"education": "x"}), valid_rows.education, valid_rows.wage
    )


def test_pairwise_bands_match_robust_standard_errors(spark, data_dir, read):
    complete_rows = brute_force.filter_complete_rows(read("wage_survey"))
    train = complete_rows[~brute_force.is_test(complete_rows, 42)]
    bands = to_sorted_pandas(
        distributions.pairwise_regression_bands(spark, data_dir), "grid_no"
    ).groupby(["x_name", "y_name"])
    assert bands.ngroups == 12
    for (x_name, y_name), band in bands:
        assert_band_matches_robust_errors(band, train[x_name], train[y_name])


def test_poisson_weight_mean_and_variance_match_row_counts():
    row_counts = np.array([1] * 300 + [2, 7, 32, 33, 5000, 2])
    indices, weights = map(
        np.concatenate,
        zip(*draw_poisson_weights(row_counts, 40_000, np.random.default_rng(0))),
    )
    assert sorted(indices) == list(range(len(row_counts)))
    np.testing.assert_allclose(
        [weights.mean(axis=1), weights.var(axis=1)],
        [row_counts[indices]] * 2,
        rtol=0.04,
    )


def test_band_is_independent_of_row_order_and_partitioning(frame):
    rng = np.random.default_rng(0)
    input_df = frame(
        x=rng.integers(9, size=500) * 1.0, y=rng.integers(5, size=500) * 1.0
    )
    assert_same_table(
        *(
            regression_band(df, "x", "y").toArrow()
            for df in (input_df, input_df.orderBy("y").coalesce(1))
        )
    )


def test_causal_scenarios_have_similar_summary_statistics(spark, data_dir, tmp_path):
    report = to_sorted_pandas(
        pitfalls.causal_scenario_study(spark, data_dir, str(tmp_path)), "scenario"
    ).set_index("scenario")
    tolerance = 10 / math.sqrt(report.n.iloc[0])
    abs_errors = np.abs(report.drop(columns="n") - [0, 1, 1, 4, 1, 1]).to_numpy()
    assert len(report) == 3
    assert (abs_errors < tolerance * np.array([1, 1, 1, 3, 1, 1])).all()
    np.testing.assert_allclose(report.loc["X causes y"], report.loc["Z causes X and y"])
    assert len(pd.read_parquet(tmp_path / "bands")) == 300
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "counts").groupby(["scenario", "kind"]).share.sum(),
        [1] * 9,
    )
    with pytest.raises(ValueError, match="Unknown scenarios"):
        pitfalls.causal_scenario_study(spark, data_dir, scenarios=["y causes Z"])
