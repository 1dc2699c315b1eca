"""Cached row blocks for iterative model fitting.

Fitting makes tens of passes over the same rows, and converting them to NumPy costs more than a pass does.
They are therefore serialized once into a DataFrame with one block of arrays per row. It is checkpointed and
cached, so passes read from memory and a lost executor's blocks are recovered from the checkpoint directory.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col
from spark_explain.plans.batches import (
    Batches,
    Columns,
    coalesce_batches,
    select_arguments,
    to_arrays,
)
from spark_explain.plans.layout import cut_lineage

Block = Sequence[np.ndarray]
Keyed = Iterable[tuple[int, Block]]
Add = Callable[[Block, Block], Block]

# Maximum number of partial sums per key merged by one task or the driver.
FAN_IN = 64
# Every task emits its own partial sums, so the task count scales with cluster size rather than data size.
TASKS_PER_CORE = 4
# Each update reads the previous cached result. Replay from the checkpoint at this interval to keep plans short.
MAX_CHAINED_UPDATES = 8
PACK_BYTES, JOINED_BYTES = 1 << 22, 1 << 24

_SCHEMA = "key int, arrays binary"


def add_arrays(first: Block, second: Block) -> Block:
    """Add the corresponding arrays of two blocks."""
    return [a + b for a, b in zip(first, second, strict=True)]


class RowBlocks:
    """Context manager that caches the ``arguments`` of ``df`` as blocks built by ``prepare``.

    Set ``large_sums`` when partial sums cost as much to transfer and merge as to compute. Each pass then runs one
    task per core, which concatenates its blocks along their last axis until they reach ``JOINED_BYTES``.
    """

    def __init__(
        self,
        df: DataFrame,
        arguments: Sequence[ColumnOrName],
        prepare: Callable[[Columns], Block],
        large_sums: bool = False,
    ):
        def pack_rows(batches: Batches) -> Batches:
            for batch in coalesce_batches(batches):
                yield _serialize_blocks({0: prepare(to_arrays(batch.columns))})

        self._stored = cut_lineage(
            select_arguments(df, arguments).mapInArrow(pack_rows, _SCHEMA)
        )
        self._blocks = self._stored.persist()
        self._updates = []
        (max_partition_id,) = (
            self._blocks.select(F.spark_partition_id().alias("task"))
            .agg(F.max("task"))
            .first()
        )
        self._n_partitions = 1 + (max_partition_id or 0)
        self._tasks_per_core, self._joined_bytes = (
            (1, JOINED_BYTES) if large_sums else (TASKS_PER_CORE, 0)
        )

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def total(self, func: Callable[[Block], Block]) -> Block:
        """Sum each array returned by ``func`` across all blocks. Return an empty list if there are no rows."""
        partials_df = self._partial_sums(
            lambda block: [(0, func(block))], 1, add_arrays
        )
        return _sum_by_key(
            _deserialize_blocks(partials_df.toArrow().to_batches()), add_arrays
        ).get(0, [])

    def total_by_key(
        self,
        func: Callable[[Block], Keyed],
        finalize: Callable[[int, Block], Block],
        n_keys: int,
        add: Add = add_arrays,
    ) -> dict[int, Block]:
        """Sum arrays by key (0 to ``n_keys - 1``) and apply ``finalize`` to each sum on the executors.

        Use this when the sums are too large to collect to the driver.
        """

        def finalize_sums(batches: Batches) -> Batches:
            yield _serialize_blocks(
                {
                    key: finalize(key, sums)
                    for key, sums in _sum_by_key(
                        _deserialize_blocks(batches), add
                    ).items()
                }
            )

        partitioned_df = self._partial_sums(func, n_keys, add).repartitionById(
            min(n_keys, self._n_tasks), "key"
        )
        return dict(
            _deserialize_blocks(
                partitioned_df.mapInArrow(finalize_sums, _SCHEMA).toArrow().to_batches()
            )
        )

    def update(self, func: Callable[[Block], Block]) -> None:
        """Apply ``func`` to every block, in the cache only. Lost blocks are recomputed by replaying the updates."""
        self._updates.append(func)
        from_checkpoint = len(self._updates) % MAX_CHAINED_UPDATES == 0
        source_df, updates = (
            (self._stored, list(self._updates))
            if from_checkpoint
            else (self._blocks, [func])
        )

        def update_blocks(batches: Batches) -> Batches:
            for key, block in _deserialize_blocks(batches):
                yield _serialize_blocks(
                    {key: reduce(lambda arrays, update: update(arrays), updates, block)}
                )

        updated_df = source_df.mapInArrow(update_blocks, _SCHEMA).persist()
        updated_df.count()
        self._blocks.unpersist()
        self._blocks = updated_df

    @property
    def _n_tasks(self) -> int:
        return min(
            self._n_partitions,
            self._tasks_per_core
            * self._blocks.sparkSession.sparkContext.defaultParallelism,
        )

    def _partial_sums(
        self, func: Callable[[Block], Keyed], n_keys: int, add: Add
    ) -> DataFrame:
        """Compute per-task partial sums and tree-aggregate them down to at most ``FAN_IN`` rows per key."""
        target_bytes = self._joined_bytes

        def sum_blocks(batches: Batches) -> Batches:
            blocks = _coalesce_blocks(
                (block for _, block in _deserialize_blocks(batches)), target_bytes
            )
            return _drain_to_batches(
                _sum_by_key((result for block in blocks for result in func(block)), add)
            )

        def merge_sums(batches: Batches) -> Batches:
            return _drain_to_batches(_sum_by_key(_deserialize_blocks(batches), add))

        rows_per_key = self._n_tasks
        partials_df = self._blocks.coalesce(rows_per_key).mapInArrow(
            sum_blocks, _SCHEMA
        )
        partition_id = F.spark_partition_id()
        while rows_per_key > FAN_IN:
            rows_per_key = math.ceil(rows_per_key / FAN_IN)
            routed_df = partials_df.withColumn(
                "task", col("key") * rows_per_key + partition_id % rows_per_key
            )
            partials_df = routed_df.repartitionById(
                n_keys * rows_per_key, "task"
            ).mapInArrow(merge_sums, _SCHEMA)
        return partials_df


def _serialize_blocks(blocks: Mapping[int, Block]) -> pa.RecordBatch:
    serialized = pa.array(
        [pickle.dumps(list(arrays), protocol=5) for arrays in blocks.values()],
        pa.binary(),
    )
    return pa.record_batch(
        {"key": pa.array(list(blocks), pa.int32()), "arrays": serialized}
    )


def _drain_to_batches(blocks: dict[int, Block]) -> Batches:
    """Drain ``blocks`` into small batches, so a task never holds two full copies of its sums in memory."""
    pending, pending_bytes = {}, 0
    for key in list(blocks):
        pending[key] = blocks.pop(key)
        pending_bytes += _bytes(pending[key])
        if pending_bytes >= PACK_BYTES or not blocks:
            yield _serialize_blocks(pending)
            pending, pending_bytes = {}, 0


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Keyed:
    for batch in batches:
        for key, serialized in zip(batch["key"].to_pylist(), batch["arrays"]):
            yield key, pickle.loads(serialized.as_buffer())


def _coalesce_blocks(blocks: Iterable[Block], size: int) -> Iterator[Block]:
    """Concatenate consecutive blocks along their last axis until they reach ``size`` bytes."""

    def concat_blocks(parts: list[Block]) -> Block:
        return (
            parts[0]
            if len(parts) == 1
            else [np.concatenate(arrays, axis=-1) for arrays in zip(*parts)]
        )

    pending = []
    for block in blocks:
        pending.append(block)
        if sum(map(_bytes, pending)) >= size:
            yield concat_blocks(pending)
            pending = []
    if pending:
        yield concat_blocks(pending)


def _bytes(block: Block) -> int:
    return sum(np.asarray(array).nbytes for array in block)


def _sum_by_key(results: Keyed, add: Add) -> dict[int, Block]:
    sums: dict[int, Block] = {}
    for key, arrays in results:
        sums[key] = add(sums[key], arrays) if key in sums else arrays
    return sums
