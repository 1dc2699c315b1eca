"""Queries that run each of this package's operators on its full input table in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.llm.decontamination import find_benchmark_items
from spark_explain.llm.html_text import render_html_column
from spark_explain.llm.license_templates import FAMILY_NAMES, TEMPLATES
from spark_explain.llm.licenses import scan_licenses
from spark_explain.llm.mixing import MixConfig, Source, plan_mix
from spark_explain.llm.neighbours import SearchConfig, build_index
from spark_explain.llm.quality import QualityModel, fit_quality
from spark_explain.llm.simhash import find_near_duplicates
from spark_explain.llm.toxicity import ToxicityModel, fit_toxicity
from spark_explain.llm.warc import write_warc
from spark_explain.plans.layout import new_folder, spread
from spark_explain.sources.tables import read_table

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def _cyclic_weights(sources: Sequence[Source]) -> list[float]:
    return list(islice(cycle((3.0, 1.0, 2.0)), len(sources)))


TRAINING_MIX = MixConfig(_cyclic_weights, total_share=1.5, max_epochs=2)


def _is_toxicity_holdout() -> Column:
    return F.crc32(col("doc_id").cast("string")) % 3 == 1


def _is_quality_holdout() -> Column:
    return F.crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out a fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def _scores(
    docs: DataFrame,
    model: ToxicityModel | QualityModel,
    is_holdout: Column,
    threshold: float,
) -> DataFrame:
    texts = spread(docs.select("doc_id", "text"), "doc_id")
    scored = texts.select(
        "doc_id", is_holdout.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction (score >= 0.7) and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return _scores(
        docs, toxicity_model(spark, data_dir), _is_toxicity_holdout(), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction (score >= 0.3) and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return _scores(
        docs, quality_model(spark, data_dir), _is_quality_holdout(), GOOD_FROM
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).nearest(
        embeddings.filter("vec_id % 20 = 0"), search=SearchConfig(k=20)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then read back each page's record type and the size and SHA-1 of its full payload."""
    archive = write_warc(
        read_table(spark, data_dir, "pages"), output_dir or new_folder(spark, "warc")
    )
    return archive.pages(archive.index()).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and all visible text, preserving the layout of blocks, lists and tables."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return pages.select(
        "page_id", "url", render_html_column("html").alias("page")
    ).select("page_id", "url", "page.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match position."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min_by(
        F.struct("item_id", "first_word", "similarity"),
        F.struct(-col("similarity"), "item_id"),
    )
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    doc_stats = (
        docs.select("doc_id").join(match_stats, "doc_id", "left").fillna({"n_items": 0})
    )
    return doc_stats.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    components = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. The base columns cover only the MIT, Apache and GPL names."""

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    is_base = col("template_no").isin([TEMPLATES.index(name) for name in FAMILY_NAMES])
    base_start = F.when(is_base, col("first_word"))
    return (
        scan.documents.join(scan.spans, "doc_id", "left")
        .groupBy("doc_id", "n_words")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_distinct(F.when(is_base, col("label"))).alias("base_labels"),
            concat_distinct(col("label")).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix.

    Source weights cycle through 3, 1 and 2, with a total budget of 150% of the corpus and at most two epochs.
    """
    mix = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    token_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_tokens").alias("taken"))
    documents = mix.documents.join(token_counts, "doc_id", "left")
    return documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )
