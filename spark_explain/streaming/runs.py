"""Helpers for reading file streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spark_explain.functions.columns import col
from spark_explain.plans.batches import Batches, coalesce_batches
from spark_explain.plans.bounded import create_local_df
from spark_explain.sources.published import JobOutput

# Keys are never evicted, so use RocksDB to keep state on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Split a backlog into micro-batches so that a failure replays one batch rather than the whole run.
MAX_BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file source treats a plain path as a folder, whereas a glob can match either a file or a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key``. There is no watermark, so state never expires and late data is accepted.

    Streaming deduplication has no map-side step. Each Arrow batch is deduplicated first, so that a
    heavily duplicated key does not overload a single task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return (
        stream.filter(col(key).isNotNull())
        .mapInArrow(deduplicate_batches, stream.schema)
        .dropDuplicates([key])
    )


def run_available_now(writer: DataStreamWriter, output: JobOutput) -> None:
    """Process all data that has arrived since the last checkpoint in ``output``, then stop."""
    conf = output.spark.conf
    missing_settings = [name for name in STATE_SETTINGS if conf.get(name, None) is None]
    for name in missing_settings:
        conf.set(name, STATE_SETTINGS[name])
    try:
        query = (
            writer.option("checkpointLocation", f"{output.path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name in missing_settings:
            conf.unset(name)
    query.awaitTermination()


def append_rows(stream: DataFrame, output: JobOutput, name: str) -> DataFrame:
    """Append a stream to a table with exactly-once semantics and return the table."""
    path = f"{output.path}/{name}"
    run_available_now(stream.writeStream.format("parquet").option("path", path), output)
    return output.spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent for a given batch ID."""
    run_available_now(stream.writeStream.foreachBatch(process_batch), output)


def publish_aggregate(
    aggregate_df: DataFrame, output: JobOutput, name: str
) -> DataFrame:
    """Publish a low-cardinality aggregate (e.g. daily totals) after each micro-batch and return the latest version."""
    table = output.table(name)
    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(table.publish),
        output,
    )
    latest_df = table.latest()
    return (
        create_local_df(output.spark, [], aggregate_df.schema)
        if latest_df is None
        else latest_df
    )
