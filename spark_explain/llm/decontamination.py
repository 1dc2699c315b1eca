"""Detect benchmark contamination in documents by shingle similarity, using only built-in Spark functions.

Text is tokenised into lowercase runs of letters and digits, so matching ignores case, whitespace and punctuation. In
scripts written without spaces, each character is a word. A passage has as many words as the benchmark item, or fewer
at the end of a document. By default the search is exact: it is equivalent to comparing every passage with every item.
See :mod:`spark_explain.llm.passages`.

Setting a ``radius`` makes the search approximate: only passages whose SimHash is near the item's are compared.
Sliding windows are fingerprinted from their word bigrams. Document windows are aligned to a grid with a four-word
stride. Each item is indexed at all four offsets, with unaligned words trimmed from both ends, so a verbatim copy
always matches a window at distance 0. Short items use a one-word stride, and long items use several windows.
Multi-index hashing finds every window within the Hamming radius of an item window, and the passage at that position
is compared with the item.

Both modes shuffle passages by document, so verification of a very frequent item is distributed across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col
from spark_explain.llm.ids import exclude_ids
from spark_explain.llm.passages import score_passages
from spark_explain.llm.texts import text_or_empty, select_id_and_text
from spark_explain.llm.windows import (
    FINGERPRINT_BITS,
    window_fingerprints,
    with_block_keys,
)
from spark_explain.plans.layout import cut_lineage
from spark_explain.plans.lookup import lookup

UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
)
# Kana length and voicing marks belong to no specific Unicode script, so they are listed explicitly.
UNSPACED_CHARS = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS) + r"ーｰﾞﾟ"
# Listing ASCII first avoids a Unicode script lookup for most characters.
WORD_PATTERN = (
    rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_CHARS}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)
GRID_STEP = 4
# Minimum number of words needed to cover two full grid cells at any offset.
GRID_ITEM_WORDS = 3 * GRID_STEP
MAX_WINDOW_WORDS = 64


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    A match requires a similarity of at least ``min_similarity``. The measure is cosine similarity over shingles of
    ``shingle_words`` words, weighted by frequency times length to downweight runs of short common words. The index
    is broadcast in batches of about ``shingles_per_pass`` shingles. The corpus is scanned once per batch and once
    more to extract the passages.

    An item with fewer words than a shingle must match exactly. It is searched for only if its space-joined words
    have at least ``min_characters`` characters, since an answer such as "yes" would cause many false positives.

    Setting ``radius`` also requires a passage's fingerprint to be within that Hamming distance of the item's, which
    misses some edited copies. That index is broadcast in batches of about ``windows_per_pass`` windows (3 kB each).
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    windows_per_pass: int = 20_000
    shingles_per_pass: int = 1_000_000
    min_characters: int = 10

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or not 0 <= (self.radius or 0) < FINGERPRINT_BITS // 2
        ):
            raise ValueError(
                f"Shingles take at least two words, and the radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}."
            )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the best match for each benchmark item in each document, breaking ties by earliest position.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, ``first_word``
    (zero-based), ``n_words`` and ``similarity``. Texts without words and items too short for ``matching`` never
    match. Documents with a null id are skipped. Duplicate rows count once, and different items with identical words
    are each reported, even if their id is null.
    """
    items = benchmark.select("item_id", _words("text").alias("words"))
    meets_min_length = F.length(F.array_join("words", " ")) >= max(
        matching.min_characters, 1
    )
    items = items.filter((F.size("words") >= matching.shingle_words) | meets_min_length)
    items = cut_lineage(items.distinct().withColumn("item", F.xxhash64("words")))
    wordings = cut_lineage(
        items.select("item", F.array_join("words", " ").alias("wording")).distinct()
    )
    texts = select_id_and_text(docs, key, text)

    scored = (
        _score_passages_exact if matching.radius is None else _score_passages_approx
    )(texts, wordings, matching)
    sort_key = F.struct((-col("similarity")).alias("negated"), "first_word", "n_words")
    matches = scored.filter(col("similarity") >= matching.min_similarity)
    best_matches = matches.groupBy("doc_id", "item").agg(F.min(sort_key).alias("place"))
    with_item_ids = lookup(best_matches, items.select("item", "item_id"), ["item"])
    return with_item_ids.selectExpr(
        "doc_id",
        "item_id",
        "place.first_word",
        "place.n_words",
        "-place.negated AS similarity",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_items` finds a match, leaving other rows unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are dropped because they are not searched.
    """
    return exclude_ids(
        docs, key, find_benchmark_items(docs, benchmark, key, text, matching)
    )


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0)


def _score_passages_exact(
    texts: DataFrame, wordings: DataFrame, matching: MatchConfig
) -> DataFrame:
    return score_passages(
        texts,
        _words("text"),
        wordings,
        matching.shingle_words,
        matching.min_similarity,
        matching.shingles_per_pass,
    )


def _score_passages_approx(
    texts: DataFrame, wordings: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Score passages within the Hamming radius. Items shorter than a shingle fall back to exact search."""
    is_short = F.size(F.split("wording", " ")) < matching.shingle_words
    short_items = wordings.filter(is_short)
    wordings = wordings.filter(~is_short)
    corpus = texts.select("doc_id", _words("text").alias("words"))
    empty_df = corpus.selectExpr(
        "doc_id", "0L AS item", "0 AS first_word", "'' AS passage"
    ).limit(0)
    passages = reduce(
        DataFrame.unionByName,
        _find_candidate_passages(corpus, wordings, matching),
        empty_df,
    )
    scored = _compute_cosine_similarities(
        lookup(passages.repartition("doc_id", "item"), wordings, ["item"]),
        matching.shingle_words,
    )
    if short_items.isEmpty():
        return scored
    return scored.drop("digest").unionByName(
        _score_passages_exact(texts, short_items, matching)
    )


def _with_hashes(df: DataFrame) -> DataFrame:
    n_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    hashes = F.zip_with(
        F.slice("words", 1, n_bigrams),
        F.slice("words", 2, n_bigrams),
        lambda a, b: F.xxhash64(a, b),
    )
    return df.withColumn("hashes", hashes)


def _find_candidate_passages(
    corpus: DataFrame, wordings: DataFrame, matching: MatchConfig
) -> Iterator[DataFrame]:
    """Yield candidate passages, scanning the corpus once per grid stride and index batch.

    Each result is materialised before the next scan starts, so only one index batch is in use at a time.
    """
    item_windows = _build_item_windows(
        wordings.select("item", F.split("wording", " ").alias("words"))
    )
    grids = item_windows.groupBy("step").agg(
        F.sort_array(F.collect_set("item_size")), F.count("*")
    )
    for step, sizes, n_windows in grids.collect():
        item_fingerprints = window_fingerprints(
            item_windows.filter(col("step") == step), sizes, step
        ).filter("size = item_size")
        item_fingerprints = cut_lineage(
            item_fingerprints.selectExpr(
                "item", "item_words", "start AS item_start", "size", "fingerprint"
            )
        )
        starts = F.explode(F.sequence(F.lit(0), F.size("hashes"), F.lit(step)))
        doc_windows = window_fingerprints(
            _with_hashes(corpus).withColumn("start", starts), sizes, step
        )
        n_batches = math.ceil(n_windows / matching.windows_per_pass)
        for batch in range(n_batches):
            in_batch = (
                F.pmod(F.xxhash64("item", "item_start"), F.lit(n_batches)) == batch
            )
            yield cut_lineage(
                _match_within_radius(
                    doc_windows, item_fingerprints.filter(in_batch), matching.radius
                ).distinct()
            )


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Return one row per item window, with its ``start``, ``item_size`` and grid ``step``.

    The last window ends at the item's last full grid cell and may overlap the previous window.
    """
    df = _with_hashes(items).selectExpr(
        "item",
        "hashes",
        "size(words) AS item_words",
        f"IF(size(words) < {GRID_ITEM_WORDS}, 1, {GRID_STEP}) AS step",
    )
    df = df.withColumn("skipped", F.expr("explode(sequence(0, step - 1))"))
    df = df.withColumn(
        "item_size",
        F.expr(
            f"int(least({MAX_WINDOW_WORDS}, (size(hashes) - skipped) div step * step))"
        ),
    )
    last_start = "int(skipped + (size(hashes) - skipped) div step * step - item_size)"
    starts = F.expr(
        f"array_union(sequence(skipped, {last_start}, item_size), array({last_start}))"
    )
    return df.withColumn("start", F.explode(starts))


def _match_within_radius(
    doc_windows: DataFrame, item_fingerprints: DataFrame, radius: int
) -> DataFrame:
    index = with_block_keys(
        item_fingerprints, radius, neighbours=True
    ).withColumnRenamed("fingerprint", "item_fingerprint")
    candidates = with_block_keys(doc_windows, radius).join(
        F.broadcast(index.drop("size")), "key"
    )
    within_radius = candidates.filter(
        F.expr("bit_count(fingerprint ^ item_fingerprint)") <= radius
    )
    aligned = within_radius.withColumn(
        "first_word", F.expr("greatest(start - item_start, 0)")
    )
    passage = F.expr("array_join(slice(words, first_word + 1, item_words), ' ')")
    return aligned.select("doc_id", "item", "first_word", passage.alias("passage"))


def _compute_cosine_similarities(pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the weighted cosine similarity between each ``passage`` and its item's ``wording``.

    Both texts are exploded to one row per shingle. Passages shorter than a shingle are dropped. A duplicate passage
    scales both vectors equally, so it does not change the similarity.
    """
    group_cols = ["doc_id", "item", "first_word", "n_words", "digest"]
    keyed_pairs = pairs.withColumns(
        {"n_words": F.size(F.split("passage", " ")), "digest": F.xxhash64("passage")}
    )
    both_sides = F.posexplode(
        F.array(F.split("passage", " "), F.split("wording", " "))
    ).alias("side", "words")
    texts = keyed_pairs.filter(col("n_words") >= shingle_words).select(
        *group_cols, both_sides
    )
    starts = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - shingle_words))
    )
    shingle = F.concat_ws(
        " ", *(col("words")[col("start") + offset] for offset in range(shingle_words))
    )
    weights = (
        F.sum(F.when(col("side") == side, F.length("shingle")).otherwise(0.0))
        for side in (0, 1)
    )
    shingles = (
        starts.withColumn("shingle", shingle)
        .groupBy(*group_cols, "shingle")
        .agg(*weights)
    )
    cosine = F.expr(
        "sum(found * sought) / sqrt(sum(found * found) * sum(sought * sought))"
    )
    return (
        shingles.toDF(*group_cols, "shingle", "found", "sought")
        .groupBy(*group_cols)
        .agg(cosine.alias("similarity"))
    )
