"""Versioned Parquet tables with atomic writes.

Every write goes to a new version subfolder, which is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so an interrupted write leaves the table unchanged and can be retried.
Assumes a single writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spark_explain.plans.layout import new_folder


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table stored under ``path``."""

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield ``(version, folder)`` for each committed version, newest first, checking ``_SUCCESS`` lazily."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = (
            [entry.getPath().getName() for entry in fs.listStatus(root)]
            if fs.exists(root)
            else []
        )
        last_yielded = None
        for name in sorted(
            (name for name in names if name.startswith("version-")), reverse=True
        ):
            version = int(name.split("-")[1])
            if version != last_yielded and fs.exists(root.suffix(f"/{name}/_SUCCESS")):
                last_yielded = version
                yield version, f"{self.path}/{name}"

    def versions(self) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        return dict(sorted(self.newest_first()))

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version for version, _ in self.newest_first()), -1)

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (the next one by default) and return a DataFrame over the written files."""
        if version is None:
            version = self.last_version() + 1
        folder = f"{self.path}/version-{version:012d}-{uuid.uuid4().hex}"
        writer = (df.coalesce(1) if df.isLocal() else df).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def latest(self, before: float = math.inf) -> DataFrame | None:
        """Read the latest version of a snapshot table, optionally limited to versions lower than ``before``."""
        folder = next(
            (folder for version, folder in self.newest_first() if version < before),
            None,
        )
        return self.spark.read.parquet(folder) if folder else None

    def appended(self) -> DataFrame | None:
        """Read the union of all versions of an append-only table."""
        folders = list(self.versions().values())
        return self.spark.read.parquet(*folders) if folders else None

    def append_new(self, df: DataFrame, key: str) -> DataFrame:
        """Append the rows whose ``key`` is not already in the table and return the full table."""
        existing_df = self.appended()
        if existing_df is None:
            return self.publish(df)
        return existing_df.unionByName(
            self.publish(df.join(existing_df.select(key), key, "left_anti"))
        )


class JobOutput:
    """The output folder for a job's tables. Defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None, job_name: str):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_folder(spark, job_name)

    def table(self, name: str) -> PublishedTable:
        """Return a handle to an output table, which may not exist yet."""
        return PublishedTable(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table and return a DataFrame over the written files."""
        return self.table(name).publish(df)

    def new_folder(self, name: str) -> str:
        """Return a unique path for an artifact other than a single table, such as a saved model."""
        return f"{self.path}/{name}/{uuid.uuid4().hex}"
