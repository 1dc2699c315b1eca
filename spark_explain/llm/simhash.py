"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` have a segment that
differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard. An equi-join on these
signatures finds every such pair, and candidates are verified against the full Hamming distance.

Fingerprints are deduplicated before the join, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col
from spark_explain.llm.components import connected_components
from spark_explain.llm.ids import deduplicate_by_id, exclude_ids
from spark_explain.llm.texts import apply_arrow_udf, select_id_and_text, to_utf8_bytes
from spark_explain.plans.layout import cut_lineage

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 60_000


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a BIGINT: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a null, empty or blank text has fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        pa.int64(),
        to_utf8_bytes(text),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Texts without words share fingerprint 0 and are matched like any others. The result has one row per distinct id
    and fingerprint, and rows with a null id are dropped. Empty input returns no rows.
    """
    hashed = cut_lineage(
        select_id_and_text(docs, key, text).select(
            "doc_id", fingerprint("text", shingle_words).alias("node")
        )
    )
    nodes = cut_lineage(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(
        find_fingerprint_edges(nodes.select("node"), max_distance)
    )
    nodes = cut_lineage(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    # Materialize both sides of the join so Spark can split partitions skewed by a hot root or fingerprint.
    component_ids = cut_lineage(
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = hashed.distinct().join(nodes.join(component_ids, "root"), "node")
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, with its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept.
    """
    components = find_near_duplicates(docs, key, text, shingle_words, max_distance)
    duplicate_ids = (
        components.groupBy("doc_id")
        .agg(F.max("component_id").alias("kept_id"))
        .filter("kept_id < doc_id")
    )
    return deduplicate_by_id(
        exclude_ids(docs, key, duplicate_ids), key, lambda row: [row[text]]
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Find enough edges to connect every pair of fingerprints within Hamming distance ``max_distance``.

    Each edge is itself such a pair. ``fingerprints`` must be a materialized single column of distinct values.

    When more than ``max_bucket_size`` fingerprints share a segment, :func:`_find_hot_bucket_edges` connects them
    without pairwise comparison, and the result is still exact. The limit defaults to the number of signatures that
    function generates per fingerprint.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}.")
    fingerprints = fingerprints.toDF("fingerprint")
    segments = _segment_bit_ranges(max_distance // 2 + 1)
    hot_df = cut_lineage(
        _find_hot_bucket_fingerprints(
            fingerprints,
            segments,
            max_bucket_size or math.comb(FINGERPRINT_BITS, max_distance),
        )
    )
    if hot_df.count() == 0:
        return _find_verified_pairs(fingerprints, fingerprints, segments, max_distance)
    regular_df = fingerprints.join(hot_df, "fingerprint", "left_anti")
    return (
        _find_verified_pairs(regular_df, fingerprints, segments, max_distance)
        .union(_find_verified_pairs(hot_df, regular_df, segments, max_distance))
        .union(_find_hot_bucket_edges(hot_df, max_distance))
    )


def _segment_bit_ranges(n_segments: int) -> list[range]:
    return [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]


def _mask(bits: range) -> Column:
    return F.lit(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64).item()).cast(
        "long"
    )


def _find_hot_bucket_fingerprints(
    fingerprints: DataFrame, segments: list[range], max_bucket_size: int
) -> DataFrame:
    values = F.array(
        *(col("fingerprint").bitwiseAND(_mask(segment)) for segment in segments)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    hot_buckets = cut_lineage(
        bucketed.groupBy("segment", "value")
        .count()
        .filter(col("count") > max_bucket_size)
    )
    if hot_buckets.count() == 0:
        return fingerprints.limit(0)
    return (
        bucketed.join(hot_buckets, ["segment", "value"], "left_semi")
        .select("fingerprint")
        .distinct()
    )


def _build_wildcard_signatures(
    fingerprints: DataFrame, segments: list[range], hidden: int
) -> DataFrame:
    """Build each segment's single-wildcard signatures: the ``wildcard`` bit position and the other bits as ``rest``.

    Two segments that differ at the wildcard have a 0 and a 1 there, so each side of the join needs only the signatures
    whose masked bit equals its ``hidden`` value. Both sides also keep each segment's first signature, so that
    identical segments match exactly once.
    """
    masks = F.array(*(_mask(segment) for segment in segments for _ in segment))
    variants = fingerprints.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)))
    )
    is_segment_start = col("wildcard").isin([segment.start for segment in segments])
    signatures = variants.filter(
        is_segment_start | (F.bit_get("fingerprint", "wildcard") == hidden)
    )
    remaining_bits = F.expr("fingerprint & ~shiftleft(1L, wildcard)").bitwiseAND(
        masks[col("wildcard")]
    )
    return signatures.withColumn("rest", remaining_bits)


def _find_verified_pairs(
    left: DataFrame, right: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    left_sigs = _build_wildcard_signatures(left, segments, hidden=0)
    right_sigs = _build_wildcard_signatures(
        right, segments, hidden=1
    ).withColumnRenamed("fingerprint", "other")
    distance = F.expr("bit_count(fingerprint ^ other)")
    pairs = (
        left_sigs.hint("merge")
        .join(right_sigs, ["rest", "wildcard"])
        .filter(distance.between(1, max_distance))
    )
    return pairs.select("fingerprint", "other")


def _find_hot_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges using variants of the full fingerprint with ``max_distance`` wildcard bits.

    Fingerprints that share a variant are all within ``max_distance``, and there are at most ``2 ** max_distance`` of
    them. Each is connected only to the smallest, so the cost is linear regardless of bucket density.
    """
    variants = fingerprints.selectExpr("fingerprint", "0L AS wildcards", "-1 AS last")
    for n_remaining in reversed(range(max_distance)):
        variants = variants.withColumn(
            "bit",
            F.explode(
                F.sequence(col("last") + 1, F.lit(FINGERPRINT_BITS - 1 - n_remaining))
            ),
        )
        variants = variants.selectExpr(
            "fingerprint", "wildcards | shiftleft(1L, bit) AS wildcards", "bit AS last"
        )
    variant_window = Window.partitionBy("wildcards", F.expr("fingerprint | wildcards"))
    edges = variants.select(
        "fingerprint", F.min("fingerprint").over(variant_window).alias("other")
    )
    return edges.filter("fingerprint != other")
