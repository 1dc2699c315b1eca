"""A persisted table of explanations, updated incrementally as new and corrected rows arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.explanation import Explanation, Method
from spark_explain.operators.shapley import explain
from spark_explain.plans.layout import spread
from spark_explain.sources.published import JobOutput

MAX_PENDING_MERGES = 32


@dataclass(frozen=True)
class ExplanationStore:
    """Merge-on-read table of the latest path-dependent explanation per ``key``, by ``stamp`` (nulls sort lowest).

    A merge publishes only changed rows, so it never rewrites the table and is safe to interrupt or retry.
    Readers apply the changes on top of the latest snapshot, and :meth:`compact` writes a new snapshot.
    A folder holds the explanations of one model; a new model needs a new folder.
    """

    folder: JobOutput
    model: TreeEnsemble
    key: str
    stamp: Sequence[str]

    def create(self, df: DataFrame) -> None:
        """Explain ``df`` and write the initial snapshot, unless the table already exists. Keys must be unique."""
        snapshots = self.folder.table("snapshots")
        if snapshots.last_version() < 0:
            snapshots.publish(self._explain(spread(df, self.key)), version=0)

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, ignoring stale rows, and return the newly computed explanations."""
        version, current_df = self._current()
        stamp = F.struct(*cols(self.stamp))
        stored_df = current_df.select(col(self.key), stamp.alias("_stored"))
        latest_df = self._newest(
            updates_df.select(*cols([self.key, *self.stamp, *self.model.features]))
        )
        upsert_df = latest_df.join(stored_df, self.key, "left").filter(
            col("_stored").isNull() | (stamp > col("_stored"))
        )
        changes_df = self.folder.table("changes").publish(
            self._explain(upsert_df), version + 1
        )
        if (
            version + 1 - self.folder.table("snapshots").last_version()
            >= MAX_PENDING_MERGES
        ):
            self.compact()
        return changes_df

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so readers skip the join. Run periodically by :meth:`merge`."""
        version, current_df = self._current()
        self.folder.table("snapshots").publish(current_df, version)

    def read(self) -> Explanation:
        """Return the current explanations."""
        _, current_df = self._current()
        return Explanation(
            current_df, [self.key, *self.stamp], self.model.features, Method.TREE_PATH
        )

    def _explain(self, df: DataFrame) -> DataFrame:
        return explain(self.model, df, [self.key, *self.stamp]).frame

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Tasks deduplicate before the shuffle, so hot keys do not cause skew."""
        window = Window.partitionBy(col(self.key)).orderBy(
            *(column.desc_nulls_last() for column in cols(self.stamp))
        )
        return (
            df.withColumn("_age", F.row_number().over(window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _current(self) -> tuple[int, DataFrame]:
        """Return the latest version number and the table as of that version."""
        snapshot = next(self.folder.table("snapshots").newest_first(), None)
        spark = self.folder.spark
        if snapshot is None:
            raise ValueError(
                f"There is no table of explanations at {self.folder.path}."
            )
        version, path = snapshot
        snapshot_df = spark.read.parquet(path)
        pending = dict(
            takewhile(
                lambda change: change[0] > version,
                self.folder.table("changes").newest_first(),
            )
        )
        if not pending:
            return version, snapshot_df
        changes_df = spark.read.schema(snapshot_df.schema).parquet(*pending.values())
        unchanged_df = snapshot_df.join(
            changes_df.select(col(self.key)), self.key, "left_anti"
        )
        return max(pending), unchanged_df.unionByName(
            self._newest(changes_df) if len(pending) > 1 else changes_df
        )
