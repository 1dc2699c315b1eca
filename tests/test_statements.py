"""Check that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from comparing import assert_same_table

from spark_explain.catalog import discover_queries
from spark_explain.queries.statements import load_statement, list_statement_names


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, data_dir, database, name):
    result_df = discover_queries()[name](spark, data_dir)
    assert_same_table(
        result_df.toArrow(), database.sql(load_statement(name)).to_arrow_table()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
