"""Build a training mix: filter out toxic, low-quality, near-duplicate and contaminated documents, then mix sources.

Run it with ``spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage consumes the previous stage's
output, and all but the last preserve every input column. Null text is treated as empty, text is never truncated,
and an empty input table produces an empty output table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spark_explain.llm import queries
from spark_explain.llm.decontamination import decontaminate
from spark_explain.llm.mixing import mix_sources
from spark_explain.llm.simhash import drop_near_duplicates
from spark_explain.plans.layout import spread
from spark_explain.session import get_session
from spark_explain.sources.published import JobOutput
from spark_explain.sources.tables import read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Text columns fill Spark's default 64 MB batches, and each task holds several copies in memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. The score depends only on the row's text."""
    _limit_arrow_batches(spark)
    score = queries.toxicity_model(spark, sf_dir).score("text")
    return spread(docs, "doc_id").filter(score < queries.TOXIC_FROM)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score at or above the quality threshold. The score depends only on the row's text."""
    _limit_arrow_batches(spark)
    score = queries.quality_model(spark, sf_dir).score("text")
    return spread(docs, "doc_id").filter(score >= queries.GOOD_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates. Rows with a null ID are dropped."""
    _limit_arrow_batches(spark)
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, all rows that share their IDs, and rows with a null ID."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents into shards by source weight. Null counts as a source, and the input is deduplicated by ID."""
    return mix_sources(docs, queries.TRAINING_MIX)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back for the next stage.

    Results are written under ``output``, or by default to a new folder in the shared checkpoint directory.
    Rerunning with the same ``output`` resumes after the last fully written stage.
    """
    job_output = JobOutput(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        existing_df = job_output.table(name).latest()
        docs = (
            job_output.publish(name, stage(spark, docs, sf_dir))
            if existing_df is None
            else existing_df
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="where each stage's result is written; a stopped run resumes from it",
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.output)
