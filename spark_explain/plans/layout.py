"""Helpers for partitioning, parallelism, checkpointing and caching."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import cols

COPIES = "n_copies"
MIN_TASK_BYTES = 64 << 10
FULL_TASK_BYTES = 16 << 20
MAX_CONCURRENT_STEPS = 8

_FOLDER_LOCK = threading.Lock()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small input across cores before expensive per-row work; return a large one unchanged.

    An input with only a few Parquet row groups would otherwise leave most cores idle. Inputs with at least
    one file per core need no repartitioning. ``keys`` must not be skewed.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if (
        not MIN_TASK_BYTES < size_bytes < n_cores * FULL_TASK_BYTES
        or len(df.inputFiles()) >= n_cores
    ):
        return df
    return df.repartition(min(n_cores, 1 + size_bytes // MIN_TASK_BYTES), *cols(keys))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions, which is the maximum useful number of splits for a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns``, with its row count in ``n_copies``."""
    return df.groupBy(*cols(dict.fromkeys(columns))).agg(F.count("*").alias(COPIES))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors are its own threads, may do without the setting. It then uses the scratch
    folder that Spark made for it and removes when it stops.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = f"{SparkFiles.getRootDirectory()}/shared"
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context and unpersist it on exit."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
