import pytest

from llm.helpers import get_executed_plan
from spark_explain.llm import ids
from spark_explain.llm.ids import deduplicate_by_id, exclude_ids


@pytest.mark.parametrize("fits", [True, False])
def test_excludes_ids_with_and_without_broadcast_join(spark, table, monkeypatch, fits):
    monkeypatch.setattr(ids, "MAX_BROADCAST_BYTES", 1000 if fits else 10)
    docs = table(
        [("a", 1), ("b", 2), ("c", 2), ("d", None), (None, 3)], "text string, id long"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filtered = exclude_ids(
            docs, "id", table([(2,), (2,), (None,), (7,)], "doc_id long")
        )
        assert ("BroadcastHashJoin" in get_executed_plan(filtered)) == fits
        assert {tuple(row) for row in filtered.collect()} == {("a", 1), (None, 3)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_deduplication_uses_window_only_when_duplicate_ids_exist(table):
    def order_by_count_desc(row):
        return [row["count"].desc()]

    schema = "id long, count int, row string"
    unique_rows = [(1, 5, "a"), (2, None, "b"), (None, 9, "c")]
    assert "Window" not in get_executed_plan(
        deduplicate_by_id(table(unique_rows, schema), "id", order_by_count_desc)
    )
    deduped = deduplicate_by_id(
        table([*unique_rows, *[(1, 4, "d")] * 50, (1, 6, "e")], schema),
        "id",
        order_by_count_desc,
    )
    assert sorted(map(tuple, deduped.collect())) == [(1, 6, "e"), (2, None, "b")]
