"""Exact similarity search for passages that match given items, using only built-in Spark functions.

By the Cauchy-Schwarz inequality, a passage reaches cosine similarity ``t`` only if the shingles it shares with an item
account for ``t ** 2`` of the item's squared weight. A first scan sums that weight over document spans that are about
twice the item's length and overlap by half. For the few candidate spans that pass this filter, running sums then give
the cosine similarity at every word offset, so the cost of a match is roughly linear in its length.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.plans.layout import cut_lineage
from spark_explain.plans.lookup import lookup, table_bytes

# Prevents floating-point rounding from filtering out a passage that is exactly at the threshold.
THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9


def score_passages(
    docs: DataFrame,
    words: Column,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    shingles_per_pass: int,
) -> DataFrame:
    """Score each candidate passage whose cosine similarity to an item could reach ``threshold``.

    Returns ``doc_id``, ``item``, ``first_word``, ``n_words`` and ``similarity``.

    ``docs`` has ``doc_id`` and the columns that ``words`` references. ``items`` is a materialized table with one row
    per ``item``, whose ``wording`` is its words joined by spaces. An item with fewer than ``shingle_words`` words is a
    single shingle.
    """
    index = cut_lineage(
        _build_shingle_index(
            _with_words(items, shingle_words), shingle_words, threshold
        )
    )
    n_shingles, widths = index.agg(
        F.count("*"), F.sort_array(F.collect_set("width"))
    ).first()
    n_shards = max(1, math.ceil(n_shingles / shingles_per_pass))
    keys = [_shingle_hash(width) for width in widths or [shingle_words]]

    shingles = docs.select("doc_id", words.alias("words"))
    shingles = shingles.withColumn(
        "start", F.expr("explode(sequence(0, greatest(size(words) - 1, 0)))")
    )
    shingles = shingles.select(
        "doc_id",
        "start",
        (F.explode(F.array(*keys)) if keys[1:] else keys[0]).alias("key"),
    )
    shards = (
        index.filter(F.pmod("item", F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    candidates = reduce(
        DataFrame.unionByName,
        (cut_lineage(_find_candidate_spans(shingles, shard)) for shard in shards),
    )
    by_doc = cut_lineage(
        candidates.groupBy("doc_id").agg(
            F.expr("collect_list(struct(item, offset, reach)) AS places")
        )
    )

    matched_docs = lookup(docs, by_doc, ["doc_id"], table_bytes(candidates)).filter(
        "places IS NOT NULL"
    )
    spans = matched_docs.select("doc_id", "places", words.alias("words")).select(
        "doc_id", "words", F.inline("places")
    )
    spans = spans.selectExpr(
        "doc_id", "item", "offset", "slice(words, offset + 1, reach) AS stretch"
    )
    pairs = lookup(
        cut_lineage(spans.distinct()).repartition("doc_id", "item", "offset"),
        items,
        ["item"],
    )
    return _sliding_cosine_similarities(_with_words(pairs, shingle_words))


def _with_words(df: DataFrame, shingle_words: int) -> DataFrame:
    """Split each ``wording`` into ``words``, and add its shingle size (``width``) and shingle count (``span``)."""
    df = df.withColumn("words", F.split("wording", " "))
    df = df.withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
    return df.withColumn("span", F.expr("size(words) - width + 1"))


def _shingle_hash(width: int) -> Column:
    """Hash up to ``width`` words, beginning at ``start``."""
    return F.xxhash64(*(F.get("words", col("start") + i) for i in range(width)))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``start`` and its squared length as ``weight``."""
    df = df.withColumn("start", F.expr("explode(sequence(0, size(words) - width))"))
    df = df.withColumn(
        "shingle", F.expr("array_join(slice(words, start + 1, width), ' ')")
    )
    return df.withColumn("weight", F.expr("bigint(length(shingle)) * length(shingle)"))


def _build_shingle_index(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build an inverted index of item shingles by ``key``, each with its ``share`` of the weight a match requires.

    A phrase common to many items would join all of them to every document that contains it. To avoid this fan-out, an
    item's most frequent shingles, up to half of the required weight, are not indexed and are assumed to always match.
    """
    shingles = _with_shingles(items).groupBy(
        "item", "span", "width", _shingle_hash(shingle_words).alias("key")
    )
    shingles = cut_lineage(shingles.agg(F.expr("sum(weight) * count(*) AS weight")))
    item_counts = cut_lineage(
        shingles.groupBy("key").agg(F.count("*").alias("n_items"))
    )
    item_window = Window.partitionBy("item")
    weighted = lookup(shingles, item_counts, ["key"]).withColumns(
        {
            "needed": F.sum("weight").over(item_window)
            * (threshold**2 * THRESHOLD_TOLERANCE_FACTOR),
            "so_far": F.sum("weight").over(
                item_window.orderBy(F.desc("n_items"), "key")
            ),
        }
    )
    is_pruned = F.expr("so_far <= needed / 2")
    weighted = weighted.withColumn(
        "granted",
        F.sum(F.when(is_pruned, col("weight")).otherwise(0)).over(item_window),
    )
    share = F.expr("weight / greatest(needed - granted, 1) AS share")
    return weighted.filter(~is_pruned).select("key", "item", "span", "width", share)


def _find_candidate_spans(shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Find the document spans that share enough shingle weight with an item to be candidates.

    Each is ``reach`` words long, starts at ``offset`` and covers ``span`` passages.
    """
    hits = shingles.join(F.broadcast(index), "key")
    hits = hits.withColumn(
        "offset",
        F.expr("explode(array(start - start % span, start - start % span - span))"),
    )
    hits = hits.filter("offset >= 0").withColumn(
        "reach", F.expr("2 * span + width - 2")
    )
    spans = hits.groupBy("doc_id", "item", "offset", "reach").agg(
        F.sum("share").alias("share")
    )
    return spans.filter("share >= 1").drop("share")


def _sliding_cosine_similarities(pairs: DataFrame) -> DataFrame:
    """Compute an item's weighted cosine similarity to each of the first ``span`` passages in ``stretch``.

    A shingle enters the sliding window at the first passage that contains it and leaves after the last. Each event
    changes the dot product and the passage's squared norm by an integer, so the running sums are exact.
    """
    span_keys = ["doc_id", "item", "offset", "digest", "stretch_words", "item_words"]
    enriched = pairs.filter("size(stretch) >= width").withColumns(
        {
            "digest": F.xxhash64("stretch"),
            "stretch_words": F.size("stretch"),
            "item_words": F.size("words"),
        }
    )
    sides = enriched.select(
        *span_keys,
        "span",
        "width",
        F.expr("posexplode(array(stretch, words)) AS (in_item, words)"),
    )
    events = _with_shingles(sides).withColumn(
        "change", F.expr("explode(IF(in_item = 1, array(0), array(1, -1)))")
    )
    position = F.expr(
        "CASE change WHEN 1 THEN greatest(start - span + 1, 0) WHEN -1 THEN start + 1 ELSE 0 END"
    )
    events = events.withColumn("at", position).filter(
        "at < span AND at <= stretch_words - width"
    )

    by_shingle = Window.partitionBy(*span_keys, "shingle").orderBy(
        F.desc("in_item"), "at", "change"
    )
    by_shingle = by_shingle.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = events.withColumns(
        {
            "found": F.sum("change").over(by_shingle),
            "sought": F.sum("in_item").over(by_shingle),
        }
    )
    deltas = counts.groupBy(*span_keys, "at").agg(
        F.expr("sum(weight * change * sought) AS product"),
        F.expr("sum(weight * change * (2 * found - change)) AS found"),
        F.expr("sum(weight * in_item * (2 * sought - 1)) AS sought"),
    )
    running_window = Window.partitionBy(*span_keys).orderBy("at")
    sums = deltas.withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in ("product", "found", "sought")
        }
    )
    return sums.selectExpr(
        "doc_id",
        "item",
        "offset + at AS first_word",
        "least(item_words, stretch_words - at) AS n_words",
        "product / sqrt(double(found) * sought) AS similarity",
    )
