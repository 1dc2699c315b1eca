import math

import numpy as np
import pandas as pd
import pytest
from brute_force import md5
from comparing import to_sorted_pandas

from spark_explain.operators import sampling
from spark_explain.operators.sampling import Folds, exact_split, hash_split
from spark_explain.queries import loading, splitting


def assert_balanced_folds(folds: pd.Series) -> None:
    sizes = np.bincount(folds, minlength=5)
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("size", [0, 1, 2, 7, 30_001])
def test_exact_split_holds_out_a_quarter_rounded_up(spark, size):
    assert exact_split(spark.range(size), "id", seed=1).where(
        "split = 'test'"
    ).count() == math.ceil(size / 4)


def test_splits_depend_on_seed_but_not_partitioning(spark):
    def get_test_ids(split_fn, df, seed):
        return sorted(
            row.id for row in split_fn(df, "id", seed).where("split = 'test'").collect()
        )

    for split_fn in (exact_split, hash_split):
        baseline_ids = get_test_ids(split_fn, spark.range(0, 500, 1, 1), 1)
        assert (
            baseline_ids
            == get_test_ids(split_fn, spark.range(499, -1, -1, 7), 1)
            != get_test_ids(split_fn, spark.range(500), 2)
        )


def test_stratified_split_uses_largest_remainder_allocation(frame):
    labels = ["a"] * 10 + ["b"] * 7 + [None] * 3 + ["c"]
    split_df = exact_split(
        frame(id=range(len(labels)), label=labels), "id", 0, stratify="label"
    )
    assert dict(
        split_df.where("split = 'test'").groupBy("label").count().collect()
    ) == {"a": 3, "b": 2, None: 1}


def test_stratified_split_matches_across_low_and_high_cardinality_paths(
    frame, monkeypatch, many_slices
):
    labels = ["hot"] * 150 + [None] * 5 + [f"class {i % 90}" for i in range(302)]
    df = frame(id=range(len(labels)), label=labels)
    monkeypatch.setattr("spark_explain.plans.lookup.MAX_BROADCAST_BYTES", 0)
    rank_based_pdf = to_sorted_pandas(exact_split(df, "id", 3, stratify="label"), "id")
    by_class = (rank_based_pdf.split == "test").groupby(
        rank_based_pdf.label, dropna=False
    )
    assert (
        by_class.sum().sum() == 115
        and (abs(by_class.sum() - by_class.size() * 115 / 457) < 1).all()
    )
    monkeypatch.setattr(sampling, "MAX_CLASSES", 100)
    pd.testing.assert_frame_equal(
        rank_based_pdf,
        to_sorted_pandas(exact_split(df, "id", 3, stratify="label"), "id"),
    )


def test_balanced_folds_match_across_low_and_high_cardinality_paths(
    frame, monkeypatch, many_slices
):
    labels = ["big"] * 403 + ["three"] * 3 + ["it's one"] + ["four"] * 4 + [None] * 7
    df = frame(id=range(len(labels)), label=labels)
    folds_pdf = to_sorted_pandas(Folds().balanced(df, "id", "label"), "id")
    monkeypatch.setattr(sampling, "MAX_CLASSES", 2)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(Folds().balanced(df, "id", "label"), "id"), folds_pdf
    )
    assert len(folds_pdf) == len(labels)
    for column in Folds().columns:
        assert_balanced_folds(folds_pdf[column])
        for _, group_pdf in folds_pdf.groupby("label", dropna=False):
            assert_balanced_folds(group_pdf[column])


def test_round_robin_follows_class_and_md5_order(frame, many_slices):
    pdf = pd.DataFrame(
        {"id": np.arange(300), "label": np.where(np.arange(300) % 7, "a", "b")}
    )
    actual = to_sorted_pandas(Folds().round_robin(frame(**pdf), "id", "label"), "id")
    for repeat in range(5):
        order = (
            pdf.assign(draw=md5(f"fold/{repeat}", pdf.id))
            .sort_values(["label", "draw"])
            .index
        )
        assert actual[f"fold_{repeat}"][order].tolist() == [
            rank % 5 for rank in range(300)
        ]


def test_split_queries(spark, data_dir, read):
    pdf = to_sorted_pandas(splitting.train_test_split(spark, data_dir), "row_id")
    assert pdf.row_id.tolist() == read("wage_survey").row_id.tolist()
    assert (pdf.split == "test").sum() == math.ceil(len(pdf) / 4)
    for decile in np.array_split((pdf.split == "test").to_numpy(), 10):
        assert abs(decile.mean() - 0.25) < 3 / math.sqrt(len(decile))

    pdf = to_sorted_pandas(splitting.stratified_split(spark, data_dir), "row_id")
    assert (
        pdf.row_id.tolist()
        == read("passengers").dropna(subset="survived").row_id.tolist()
    )
    n_test = math.ceil(len(pdf) / 4)
    assert (pdf.split == "test").sum() == n_test
    for _, group_pdf in pdf.groupby("survived"):
        assert (
            abs((group_pdf.split == "test").sum() - n_test * len(group_pdf) / len(pdf))
            <= 0.5
        )


@pytest.mark.parametrize(
    "query", [splitting.repeated_kfold, splitting.repeated_stratified_kfold]
)
def test_kfold_repeats_are_balanced_and_independent(spark, data_dir, query):
    pdf = to_sorted_pandas(query(spark, data_dir), "row_id")
    for _, group_pdf in pdf.groupby(
        [name for name in ("repeat_no", "income_class") if name in pdf]
    ):
        assert_balanced_folds(group_pdf.fold)
    folds = pdf.pivot(index="row_id", columns="repeat_no", values="fold")
    for repeat in range(5):
        assert_balanced_folds(folds[repeat])
        joint_frequencies = np.bincount(
            folds[repeat] * 5 + folds[(repeat + 1) % 5]
        ) / len(folds)
        assert np.abs(joint_frequencies - 1 / 25).max() < 2 / math.sqrt(len(folds))


def test_noise_probes_are_uncorrelated_with_survival(spark, data_dir, read):
    pdf = to_sorted_pandas(splitting.noise_probes(spark, data_dir), "row_id")
    tolerance = 1 / math.sqrt(len(pdf))
    assert pdf.row_id.tolist() == read("passengers").row_id.tolist()
    assert np.abs(np.bincount(pdf.random_cat) / len(pdf) - 1 / 3).max() < 3 * tolerance
    assert (
        np.abs(pdf[["survived", "random_cat", "random_num"]].corr() - np.eye(3))
        .max()
        .max()
        < 5 * tolerance
    )


def test_causal_scenarios_share_noise_terms(spark, data_dir):
    pdf = to_sorted_pandas(
        loading.causal_scenarios(spark, data_dir), "row_id"
    ).set_index("scenario")
    x_causes_y, y_causes_x, confounded = (
        pdf.loc[name] for name in ("X causes y", "y causes X", "Z causes X and y")
    )
    e1 = x_causes_y.x.to_numpy()
    e2 = ((x_causes_y.y - x_causes_y.x - 1) / math.sqrt(3)).to_numpy()
    np.testing.assert_allclose(y_causes_x.y, 1 + 2 * e1)
    np.testing.assert_allclose(
        y_causes_x.x, (y_causes_x.y - 1) / 4 + math.sqrt(3) * e2 / 2, atol=1e-12
    )
    np.testing.assert_array_equal(confounded, x_causes_y)
