"""Check that streaming results are unaffected by arrival order, batch boundaries, duplicates and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from comparing import assert_same_table

from spark_explain import datasets
from spark_explain.operators import explanation_store
from spark_explain.operators.explanation_store import ExplanationStore
from spark_explain.queries import feed
from spark_explain.sources.published import JobOutput, PublishedTable
from spark_explain.streaming import runs


class StreamingFeed:
    """A copy of the input tables that delivers the wage feed as three overlapping files, newest records first."""

    def __init__(self, data_dir, work_dir):
        for name in ("wage_survey", "model_inputs", "tree_nodes"):
            pq.write_table(
                pq.read_table(f"{data_dir}/{name}.parquet"),
                work_dir / f"{name}.parquet",
            )
        self.data_dir = str(work_dir)
        self.output = str(work_dir / "out")
        self._feed = work_dir / "wage_feed.parquet"
        self._feed.mkdir()
        table = pq.read_table(f"{data_dir}/wage_feed.parquet").sort_by(
            [("received_at", "descending")]
        )
        first, second, third = np.array_split(
            np.arange(table.num_rows), [7, table.num_rows // 2]
        )
        self._files = [
            table.take(indices)
            for indices in (first, second, np.concatenate([third, first, second[::5]]))
        ]

    def deliver(self):
        pq.write_table(
            self._files.pop(0), self._feed / f"part-{len(self._files)}.parquet"
        )


@pytest.fixture
def arrivals(data_dir, tmp_path):
    return StreamingFeed(data_dir, tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        feed.stream_predict,
        feed.stream_daily_scores,
        feed.stream_shap_importance,
        feed.stream_ridge_refresh,
        feed.explanation_upsert,
    ],
)
def test_incremental_runs_match_single_run(
    spark, data_dir, arrivals, monkeypatch, query
):
    monkeypatch.setattr(explanation_store, "MAX_PENDING_MERGES", 3)
    for _ in range(3):
        arrivals.deliver()
        query(spark, arrivals.data_dir, arrivals.output)
    assert_same_table(
        query(spark, arrivals.data_dir, arrivals.output).toArrow(),
        query(spark, data_dir).toArrow(),
    )


def test_backlog_is_split_into_micro_batches(spark, data_dir, arrivals, monkeypatch):
    monkeypatch.setattr(runs, "MAX_BATCH_BYTES", 1)
    for _ in range(3):
        arrivals.deliver()
    incremental_df = feed.stream_ridge_refresh(
        spark, arrivals.data_dir, arrivals.output
    )
    assert_same_table(
        incremental_df.toArrow(), feed.stream_ridge_refresh(spark, data_dir).toArrow()
    )
    assert list(PublishedTable(spark, f"{arrivals.output}/moments").versions()) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("query", [feed.stream_daily_scores, feed.stream_ridge_refresh])
def test_batch_failing_after_write_is_counted_exactly_once(
    spark, data_dir, arrivals, monkeypatch, query
):
    original_publish = PublishedTable.publish

    def publish_then_fail(table, df, version=None):
        original_publish(table, df, version)
        raise RuntimeError("stopped")

    arrivals.deliver()
    query(spark, arrivals.data_dir, arrivals.output)
    arrivals.deliver()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(PublishedTable, "publish", publish_then_fail)
        query(spark, arrivals.data_dir, arrivals.output)
    arrivals.deliver()
    assert_same_table(
        query(spark, arrivals.data_dir, arrivals.output).toArrow(),
        query(spark, data_dir).toArrow(),
    )


@pytest.mark.parametrize(
    "query", [feed.stream_predict, feed.stream_daily_scores, feed.stream_ridge_refresh]
)
def test_empty_feed_returns_no_rows(spark, arrivals, query):
    assert query(spark, arrivals.data_dir, arrivals.output).collect() == []


def test_merge_explains_only_new_or_updated_rows(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(explanation_store, "MAX_PENDING_MERGES", 2)
    template_df = (
        datasets.respondents(spark, data_dir).orderBy("row_id").limit(1).drop("row_id")
    )

    def make_records(*rows):
        structs_sql = ", ".join(
            f"struct({key} AS row_id, CAST({stamp} AS INT) AS stamp)"
            for key, stamp in rows
        )
        return template_df.selectExpr("*", f"inline(array({structs_sql}))")

    def collect_versions(df):
        return sorted((row.row_id, row.stamp) for row in df.collect())

    job_output = JobOutput(spark, str(tmp_path), "store")
    store = ExplanationStore(
        job_output, datasets.wage_boost(spark, data_dir), "row_id", ["stamp"]
    )
    store.create(make_records((1, 5), (2, 5), (3, "NULL"), (4, 5)))
    changes_df = make_records(
        (1, 6), (1, 7), (1, 7), (2, 4), (3, 0), (4, "NULL"), (5, "NULL")
    )
    assert collect_versions(store.merge(changes_df)) == [(1, 7), (3, 0), (5, None)]
    assert collect_versions(store.merge(changes_df)) == []
    assert list(job_output.table("snapshots").versions()) == [0, 2]
    assert collect_versions(store.merge(make_records((2, 9), (1, 6)))) == [(2, 9)]
    assert collect_versions(store.read().frame) == [
        (1, 7),
        (2, 9),
        (3, 0),
        (4, 5),
        (5, None),
    ]
