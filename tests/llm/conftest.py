from __future__ import annotations

import pytest

from spark_explain.plans.bounded import create_local_df


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Build a multi-partition DataFrame from rows."""

    def create_df(rows, schema="doc_id long, text string"):
        return create_local_df(spark, rows, schema).repartition(3)

    return create_df
