"""Apply NumPy functions to Arrow batches, for computations that SQL cannot express.

Spark evaluates the ``arguments``, partitions the rows and aggregates partial results. Each function
receives one batch at a time, as one array per argument.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spark_explain.functions.columns import ColumnOrName, cols

Columns = Sequence[np.ndarray]
Batches = Iterator[pa.RecordBatch]
# Row indices within a batch (None for all rows), and the new columns for those rows.
NewRows = tuple[np.ndarray | None, Sequence]

BATCH_ROWS = 60_000


def select_arguments(
    df: DataFrame, arguments: Sequence[ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the required columns, since Spark cannot prune columns through a Python function."""
    names = (f"_argument_{i}" for i in range(len(arguments)))
    return df.select(*cols(keep), *cols(arguments)).toDF(*keep, *names)


def to_arrays(columns: Iterable[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays. Numeric nulls become NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def double_schema(names: Iterable[str]) -> str:
    """Build a DDL schema of DOUBLE columns. ``names`` must not need quoting."""
    return ", ".join(f"{name} double" for name in names)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.take(indices)``, skipping the bounds check for speed. Indices must be in range."""
    return values.take(indices, mode="wrap")


def factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode ``values`` and return the codes and the cardinality."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), len(encoded.dictionary)


def distinct_rows(
    columns: Iterable[tuple[np.ndarray, int]], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, and the inverse index. Each column is a ``(codes, cardinality)`` pair."""
    keys, n_keys = np.zeros(n_rows, dtype=np.intp), 1
    for codes, cardinality in columns:
        if n_keys * cardinality >= 1 << 62:
            keys, n_keys = factorize(keys)
        keys = keys * cardinality + codes
        n_keys = n_keys * cardinality
    if n_keys > 4 * n_rows:
        keys, n_keys = factorize(keys)
    row_by_key = np.full(n_keys, -1)
    row_by_key[keys] = np.arange(n_rows)
    is_present = row_by_key >= 0
    return row_by_key[is_present], (is_present.cumsum() - 1).take(keys)


def distinct_values(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Factorize arbitrary numeric columns and deduplicate the rows with :func:`distinct_rows`."""
    return distinct_rows(map(factorize, columns), len(columns[0]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = BATCH_ROWS
) -> Batches:
    """Merge consecutive batches until they reach ``target_rows``, as duplicates within a batch share computation."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= target_rows:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending_rows:
        yield pa.concat_batches(pending)


def expand_batches(
    df: DataFrame,
    keep: Sequence[str],
    arguments: Sequence[ColumnOrName],
    func: Callable[[Columns], Iterable[NewRows]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch and return the ``keep`` columns plus the new columns described by ``schema``."""
    input_df = select_arguments(df, arguments, keep)
    n_keep = len(keep)
    output_schema = StructType(
        input_df.schema.fields[:n_keep] + StructType.fromDDL(schema).fields
    )
    names = output_schema.names

    def expand_partition(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            for indices, computed in func(to_arrays(batch.columns[n_keep:])):
                passthrough = [
                    column if indices is None else column.take(indices)
                    for column in batch.columns[:n_keep]
                ]
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, computed)], names=names
                )

    return input_df.mapInArrow(expand_partition, output_schema)


def sum_batches(
    df: DataFrame,
    arguments: Sequence[ColumnOrName],
    func: Callable[[Columns], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Apply ``func`` to each batch and sum the resulting arrays of fixed ``shape``.

    Partial sums are merged in a shuffle, so the amount collected does not depend on the number of tasks.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial = np.zeros(shape)
        for batch in coalesce_batches(batches):
            partial += func(to_arrays(batch.columns))
        indices = np.flatnonzero(partial)
        yield pa.record_batch({"slot": indices, "part": partial.ravel()[indices]})

    partials_df = select_arguments(df, arguments).mapInArrow(
        sum_partition, "slot long, part double"
    )
    indices, sums = to_arrays(partials_df.groupBy("slot").sum("part").toArrow().columns)
    total = np.zeros(shape)
    total.ravel()[indices] = sums
    return total
