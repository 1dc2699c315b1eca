"""Detect license names and notices in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to its positions in the templates. A match votes for a diagonal:
its document position minus its template position. Matches from an exact copy share one diagonal, while insertions
and deletions shift later matches to a nearby one, so neighbouring diagonals are merged into a span. Each span is
then aligned with its template by longest common subsequence.

The templates are broadcast and each match includes its words, so the corpus is read once and never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.llm.license_templates import TEMPLATES, LicenseTemplate
from spark_explain.llm.texts import apply_arrow_udf, select_id_and_text
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import cut_lineage

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_NGRAMS = 1_000_000


@dataclass(frozen=True)
class LicenseMatchConfig:
    """Thresholds for matching a span to a template.

    A span must contain at least a ``min_score`` fraction of the template's words in order, in runs of at least
    ``gram_words``, with at most ``max_shift`` words inserted or deleted at any one position. Templates shorter than
    ``exact_below`` words are treated as license names, where every word matters, and must match exactly.
    """

    gram_words: int = 3
    min_score: float = 0.8
    max_shift: int = 8
    exact_below: int = 12


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan.

    ``documents`` contains every ``doc_id`` and its ``n_words``. ``spans`` contains ``doc_id``, ``template_no``,
    ``label``, ``first_word`` and ``last_word`` (0-based, inclusive) and ``score``, the fraction of template words
    matched.
    """

    documents: DataFrame
    spans: DataFrame


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseMatchConfig = LicenseMatchConfig(),
) -> LicenseScan:
    """Scan the full text of each document for ``templates``, ignoring ASCII punctuation and ASCII case.

    Null or empty texts have no words and no spans. Overlapping spans are all reported. Rows with the same id are
    treated as duplicates and counted once, and rows with a null id are dropped. Empty input produces no rows.
    """
    wordings = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not wordings or not all(wordings):
        raise ValueError("There must be templates, and each must have a word.")
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_docs = select_id_and_text(docs, key, text).select(
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    matches = cut_lineage(
        _find_ngram_matches(tokenized_docs, wordings, config.gram_words)
    )

    thresholds = _build_match_thresholds(docs.sparkSession, templates, wordings, config)
    spans = _merge_diagonals(
        matches.filter("template_no IS NOT NULL").join(thresholds, "template_no")
    )
    lcs_length = apply_arrow_udf(
        partial(_lcs_length, wordings),
        pa.int64(),
        col("template_no"),
        F.col("span.word"),
    )
    # Materialize so Spark does not evaluate the alignment UDF twice, once for the filter and once for the score.
    scored_spans = cut_lineage(
        spans.filter("size(span) >= needed").withColumn("matched", lcs_length)
    )
    return LicenseScan(
        documents=matches.groupBy("doc_id").agg(
            F.max("n_words").cast("long").alias("n_words")
        ),
        spans=scored_spans.filter("matched >= needed").selectExpr(
            "doc_id",
            "template_no",
            "label",
            "bigint(array_min(span.position)) AS first_word",
            "bigint(array_max(span.position)) AS last_word",
            "matched / length AS score",
        ),
    )


def _build_match_thresholds(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    wordings: list[list[str]],
    config: LicenseMatchConfig,
) -> DataFrame:
    """Return each template's minimum matched word count (``needed``) and maximum diagonal gap (``shift``).

    The gap is capped so that back-to-back copies of a template are never merged.
    """
    rows = []
    for template_no, (template, length) in enumerate(
        zip(templates, map(len, wordings))
    ):
        min_words = (
            length
            if length < config.exact_below
            else math.ceil(round(config.min_score * length, 9))
        )
        max_shift = (
            0 if length < config.exact_below else min(config.max_shift, length // 2)
        )
        rows.append((template_no, template.label, length, min_words, max_shift))
    return create_local_df(
        spark, rows, "template_no int, label string, length int, needed int, shift int"
    )


def _ngram_hash(size: int) -> Column:
    return F.xxhash64(
        F.lit(size),
        *(F.get("words", col("position") + offset) for offset in range(size)),
    )


def _explode_positions(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "position", F.expr("explode(sequence(0, greatest(size(words) - 1, 0)))")
    )


def _find_ngram_matches(
    docs: DataFrame, wordings: list[list[str]], ngram_size: int
) -> DataFrame:
    """Return the document n-grams that match a template, plus position 0 of every document even if unmatched.

    A template shorter than ``ngram_size`` is indexed as a single n-gram of its own length.
    """
    template_rows = [
        (template_no, words, min(ngram_size, len(words)))
        for template_no, words in enumerate(wordings)
    ]
    sizes = sorted({size for *_, size in template_rows})
    templates = _explode_positions(
        create_local_df(
            docs.sparkSession,
            template_rows,
            "template_no int, words array<string>, k int",
        )
    )
    template_ngram_hash = F.coalesce(
        *(F.when(col("k") == size, _ngram_hash(size)) for size in sizes)
    )
    ngram_index = templates.filter("position + k <= size(words)").select(
        template_ngram_hash.alias("gram"),
        "template_no",
        "k",
        col("position").alias("template_position"),
    )
    if sum(map(len, wordings)) <= MAX_BROADCAST_NGRAMS:
        ngram_index = F.broadcast(ngram_index)
    doc_ngrams = _explode_positions(docs).withColumn(
        "gram", F.explode(F.array(*map(_ngram_hash, sizes)))
    )
    return (
        doc_ngrams.join(ngram_index, "gram", "left")
        .filter("template_no IS NOT NULL OR position = 0")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "template_no",
            "position",
            "position - template_position AS diagonal",
            "slice(words, position + 1, k) AS gram",
        )
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge each run of neighbouring diagonals into one row whose ``span`` lists the matched words in order."""

    def with_position(word: Column, offset: Column) -> Column:
        return F.struct(
            (col("position") + offset).alias("position"), word.alias("word")
        )

    group_cols = ["doc_id", "template_no", "label", "length", "needed", "shift"]
    matched_words = F.flatten(F.collect_set(F.transform("gram", with_position))).alias(
        "votes"
    )
    diagonals = (
        matches.repartition("doc_id", "template_no")
        .groupBy(*group_cols, "diagonal")
        .agg(matched_words)
    )
    window = Window.partitionBy("doc_id", "template_no").orderBy("diagonal")
    gaps = diagonals.withColumn(
        "is_apart", col("diagonal") - F.lag("diagonal").over(window) > col("shift")
    )
    runs = gaps.withColumn("run", F.count_if("is_apart").over(window))
    span = F.sort_array(F.array_distinct(F.flatten(F.collect_list("votes"))))
    return runs.groupBy(*group_cols, "run").agg(span.alias("span"))


def _lcs_length(wordings: list[list[str]], template_no: int, span: list[str]) -> int:
    """Return the longest common subsequence length of a span and its template (bit-parallel, one bit per template word)."""
    template = wordings[template_no]
    position_masks = {}
    for position, word in enumerate(template):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(template)) - 1
    for word in span:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(template) - unmatched.bit_count()
