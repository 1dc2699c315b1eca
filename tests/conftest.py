from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spark_explain.session import get_session

DATA_TABLES = (
    "wage_survey",
    "wage_feed",
    "wage_lines",
    "census_income",
    "passengers",
    "flowers",
    "bit_pairs",
)
FIXED_TABLES = ("dataset_fields", "model_inputs", "linear_terms", "tree_nodes")
TABLES_WITH_DUPLICATES = ("wage_feed", "wage_lines", "passengers")
NON_NULL_COLUMNS = (
    "row_id",
    "delivery_id",
    "received_at",
    "line_id",
    "file_name",
    "line_no",
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        help="use this folder under TEST_DATA_DIR as it is, instead of a roughened sf0.001",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups in small datasets span partitions, as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _inject_data_quality_issues(
    name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Inject synthetic missing values, key skew (a third of the rows in one area) and a heavily duplicated row."""
    _, first_indices = np.unique(table.column(0).to_numpy(), return_index=True)
    table = table.take(first_indices)
    for column_index, field in enumerate(table.schema):
        if field.name not in NON_NULL_COLUMNS:
            values = table[field.name].to_pylist()
            missing_values = (
                [None, float("nan"), float("inf")]
                if pa.types.is_floating(field.type)
                else [None]
            )
            for row in np.flatnonzero(rng.random(len(values)) < 0.015):
                values[row] = missing_values[row % len(missing_values)]
            if field.name == "area_id":
                values[::3] = [17] * len(values[::3])
            table = table.set_column(column_index, field, pa.array(values, field.type))
    indices = np.arange(table.num_rows)
    if name in TABLES_WITH_DUPLICATES:
        indices = np.concatenate(
            [indices, indices[::20], np.full(len(indices) // 2, len(indices) // 2)]
        )
    return table.take(rng.permutation(indices))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=1,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    if scale := request.config.getoption("--scale"):
        return str(data_root / scale)
    folder = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(7)
    for name in DATA_TABLES + FIXED_TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            (
                _inject_data_quality_issues(name, table, rng)
                if name in DATA_TABLES
                else table
            ),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def read(data_dir):
    """Read a table into pandas, deduplicating by ID and replacing infinities with NaN."""

    def read_table(name: str) -> pd.DataFrame:
        pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
        pdf = pdf.drop_duplicates(pdf.columns[0]).sort_values(
            pdf.columns[0], ignore_index=True
        )
        float_columns = pdf.select_dtypes("float").columns
        pdf[float_columns] = pdf[float_columns].where(np.isfinite(pdf[float_columns]))
        return pdf

    return read_table


@pytest.fixture
def frame(spark):
    """Build a multi-partition DataFrame from named columns."""

    def create_df(**columns):
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return create_df
