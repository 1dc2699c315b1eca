"""Helpers for comparing result tables regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not pa.types.is_floating(data_type) and not pa.types.is_list(data_type)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert that two tables match, ignoring row order. The non-float, non-list columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert (
                pc.is_null(actual_col).to_pylist()
                == pc.is_null(expected_col).to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.cast(pa.float64()).to_numpy(),
                rtol,
                atol,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_rows(
    df: DataFrame, expected_rows: Iterable[Sequence], **tolerances: float
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual = df.toArrow()
    columns = list(zip(*expected_rows)) or [()] * actual.num_columns
    arrays = [
        pa.array(column, field.type)
        for field, column in zip(actual.schema, columns, strict=True)
    ]
    expected = pa.table(arrays, names=actual.column_names)
    assert_same_table(actual, expected, **tolerances)


def to_sorted_pandas(df: DataFrame, *by: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(by), ignore_index=True)
