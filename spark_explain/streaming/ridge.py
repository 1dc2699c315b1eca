"""Incremental ridge regression over a stream, without reprocessing earlier batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.operators.moments import (
    Moments,
    Regression,
    merge_moment_tables,
    moment_table,
    estimate_origin,
)
from spark_explain.operators.ridge import COEFFICIENTS_SCHEMA, TINY_ALPHA, RidgePath
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import cached
from spark_explain.sources.published import JobOutput
from spark_explain.streaming.runs import for_each_batch


@dataclass(frozen=True)
class IncrementalRidge:
    """Maintains cumulative moments and publishes them with the coefficients after each micro-batch.

    Each batch is merged with the latest moments from an earlier batch, so replaying it after a restart is idempotent.
    """

    output: JobOutput
    regression: Regression
    alpha: float = TINY_ALPHA

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the ``moments`` and ``coefficients`` tables as of ``batch_id``."""
        spark = self.output.spark
        table = self.output.table("moments")
        previous_df = table.latest(before=batch_id)
        origin_row = (
            previous_df.select("origin").first() if previous_df is not None else None
        )
        with cached(batch_df) as cached_df:
            origin = (
                origin_row.origin
                if origin_row
                else estimate_origin(cached_df, self.regression)
            )
            moments_df = moment_table(cached_df, self.regression, origin)
            if origin_row:
                moments_df = merge_moment_tables(
                    moments_df.unionByName(previous_df.drop("origin"))
                )
            published_df = table.publish(
                moments_df.withColumn("origin", F.lit(origin)), batch_id
            )
        moments = Moments.from_table(
            published_df.drop("origin"), self.regression, origin
        )
        if moments.sums:
            fit = RidgePath(moments, moments.total()).fit(self.alpha)
            self.output.table("coefficients").publish(
                fit.coefficient_table(spark), batch_id
            )

    def follow(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the latest coefficients."""
        for_each_batch(stream, self.output, self.add_batch)
        latest_df = self.output.table("coefficients").latest()
        return (
            create_local_df(self.output.spark, [], COEFFICIENTS_SCHEMA)
            if latest_df is None
            else latest_df
        )
