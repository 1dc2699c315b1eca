"""Tests that skew-safe execution patterns match their single-task equivalents."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from comparing import assert_rows, to_sorted_pandas
from pyspark import SparkFiles

from spark_explain.plans import blocks, lookup, selection
from spark_explain.plans.batches import sum_batches
from spark_explain.plans.blocks import RowBlocks
from spark_explain.plans.bounded import TooLargeError, collect_bounded
from spark_explain.plans.layout import cut_lineage, get_shared_dir
from spark_explain.plans.ordering import (
    SLICE,
    group_quantiles,
    row_numbers,
    slice_by_range,
    sliced_value_counts,
)
from spark_explain.plans.selection import column_quantiles, collect_group_quantiles

QUANTILES = {"least": 0.0, "low": 0.05, "median": 0.5, "high": 0.75, "greatest": 1.0}


@pytest.fixture
def skewed():
    rng = np.random.default_rng(0)
    groups = [
        None if draw < 0.1 else "hot" if draw < 0.7 else f"g{int(draw * 100)}"
        for draw in rng.random(3000)
    ]
    values = np.where(rng.random(3000) < 0.3, 5.0, rng.normal(size=3000).round(2))
    return pd.DataFrame(
        {"id": np.arange(3001), "group": [*groups, "single"], "value": [*values, 1.0]}
    )


def test_row_numbers_span_slices_for_skewed_group(frame, many_slices, skewed):
    df = frame(**skewed)
    slice_counts = (
        slice_by_range(df, ["group", "value", "id"])
        .where("group = 'hot'")
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < len(skewed) / 4
    expected = (
        skewed.sort_values(["value", "id"])
        .groupby("group", dropna=False)
        .cumcount()
        .sort_index()
    )
    assert (
        to_sorted_pandas(row_numbers(df, ["group"], ["value", "id"], "rank"), "id")[
            "rank"
        ].tolist()
        == expected.tolist()
    )


def test_group_quantiles(frame, many_slices, skewed):
    actual = group_quantiles(
        sliced_value_counts(frame(**skewed), ["group"], "value"),
        ["group"],
        "value",
        QUANTILES,
    )
    expected = [
        (
            None if pd.isna(group) else group,
            len(group_pdf),
            *np.quantile(group_pdf.value, list(QUANTILES.values())),
        )
        for group, group_pdf in skewed.groupby("group", dropna=False)
    ]
    assert_rows(actual.drop("slices"), expected)


def test_column_quantiles_handle_numeric_edge_cases(frame):
    rng = np.random.default_rng(1)
    columns = {
        "narrow": 1e9 + rng.random(5000) * 1e-3,
        "clustered": np.where(
            rng.random(5000) < 0.9, 1 + rng.random(5000) * 1e-12, 1.001
        ),
        "wide": rng.choice([-1, 0, 1], 5000) * 10.0 ** rng.uniform(-300, 300, 5000),
        "gaps": np.where(rng.random(5000) < 0.5, np.inf, rng.integers(3, size=5000)),
        "empty": np.full(5000, np.nan),
    }
    actual = column_quantiles(frame(**columns), list(columns), list(QUANTILES.values()))
    assert set(actual) == set(columns) - {"empty"}
    for name, values in actual.items():
        finite = columns[name][np.isfinite(columns[name])]
        np.testing.assert_allclose(
            values, np.quantile(finite, list(QUANTILES.values())), rtol=1e-15
        )


def test_weighted_quantiles_converge_over_multiple_scans(frame, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BUCKETS", 60)
    rng = np.random.default_rng(2)
    values = 1e6 + rng.random(4000) ** 8
    weights = rng.integers(1, 4, size=4000)
    df = frame(group=[None, "b"] * 2000, value=values, copies=weights)
    actual = collect_group_quantiles(
        df, ["group"], "value", list(QUANTILES.values()), "copies"
    )
    for offset, group in enumerate([None, "b"]):
        expected = np.quantile(
            values[offset::2].repeat(weights[offset::2]), list(QUANTILES.values())
        )
        np.testing.assert_allclose(actual[(group,)], expected, rtol=1e-15)


@pytest.mark.parametrize("limit", [0, lookup.MAX_BROADCAST_BYTES])
def test_lookup_with_and_without_broadcast(frame, monkeypatch, skewed, limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    labels = {None: 0, "hot": 1, "g80": 2, "absent": 3}
    lookup_df = cut_lineage(frame(group=list(labels), label=list(labels.values())))
    actual = lookup.lookup(frame(**skewed), lookup_df, ["group"]).select("id", "label")
    assert_rows(
        actual, [(row.id, labels.get(row.group)) for row in skewed.itertuples()]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")


def test_sum_batches_with_and_without_rows(spark):
    def aggregate_batch(columns):
        return np.array([len(columns[0]), columns[0].sum(), 0])

    assert sum_batches(
        spark.range(0, 100, 1, 7), ["id"], aggregate_batch, [3]
    ).tolist() == [100, 4950, 0]
    assert sum_batches(
        spark.range(100).where("id < 0"), ["id"], aggregate_batch, [3]
    ).tolist() == [0, 0, 0]


def test_row_blocks_recover_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_CHAINED_UPDATES", 3)
    with RowBlocks(spark.range(0, 100, 1, 3), ["id"], tuple) as row_blocks:
        for n_updates in range(1, 5):
            row_blocks.update(lambda block: (block[0] + 1,))
            assert row_blocks.total(lambda block: [block[0].sum()]) == [
                4950 + 100 * n_updates
            ]
            if n_updates % 2:
                for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                    cached_rdd.unpersist(True)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("tasks_per_core", [1, blocks.TASKS_PER_CORE])
def test_tree_aggregation_merges_partial_sums(spark, monkeypatch, tasks_per_core):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "TASKS_PER_CORE", tasks_per_core)

    def sum_by_parity(block):
        return [(parity, [block[0][block[0] % 2 == parity].sum()]) for parity in (0, 1)]

    with RowBlocks(spark.range(0, 100, 1, 11), ["id"], tuple) as row_blocks:
        assert row_blocks.total(lambda block: [block[0].sum(), len(block[0])]) == [
            4950,
            100,
        ]
        assert row_blocks.total_by_key(
            sum_by_parity, lambda _, sums: [-sums[0]], n_keys=2
        ) == {0: [-2450], 1: [-2500]}


def test_checkpoint_dir_is_required_outside_local_mode(spark):
    def mock_session_without_checkpoint_dir(master):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(conf={}, sparkContext=context)

    assert get_shared_dir(mock_session_without_checkpoint_dir("local[2]")).startswith(
        SparkFiles.getRootDirectory()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(mock_session_without_checkpoint_dir(master))
