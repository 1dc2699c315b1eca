"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

The mix is a sequence of blocks. Each block is assigned to the source with the highest quotient
``target / (2 * blocks + 1)``, and consecutive blocks form a shard. Every shard therefore has an integer quota per
source, and rounding errors do not accumulate across shards.

Each source's documents are concatenated in a seeded order and split into blocks, which its quotas consume
sequentially. This is seeded sampling without replacement: a document repeats only after all others have been used.
Only one row per source is collected to the driver, and no step loads an entire source into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.functions.keyed import hash64
from spark_explain.llm.ids import deduplicate_by_id, materialize_for_join
from spark_explain.llm.texts import text_or_empty
from spark_explain.plans.batches import Columns, NewRows, expand_batches
from spark_explain.plans.bounded import collect_bounded, create_local_df
from spark_explain.plans.layout import cut_lineage, spread
from spark_explain.plans.lookup import lookup
from spark_explain.plans.ordering import running_totals, slice_by_range

# Tokens are delimited by ASCII whitespace.
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
TOKEN_WITH_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# Bin size, in blocks, for the range join between documents and quotas. Binning limits the rows per join key.
STRETCH_BLOCKS = 256

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a function that takes the
    sorted sources (null last) and returns their weights. The token budget is ``total_share`` times the total token
    count. Each source is capped at ``max_epochs`` times its own token count, and any excess is redistributed by
    weight. Input with more than ``max_sources`` sources is rejected.
    """

    weights: Weights
    total_share: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 16
    shard_blocks: int = 65_536
    seed: int = 0
    max_sources: int = 200_000


@dataclass(frozen=True)
class MixPlan:
    """Shard quotas and the document token ranges assigned to them.

    ``documents`` contains each ``doc_id`` with its ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``quotas`` contains the number of ``blocks`` per ``shard`` and ``source``. ``pieces`` contains the token ranges
    that fill the quotas: ``doc_id``, ``shard``, ``epoch``, ``first_token`` and ``n_tokens``. Documents are split
    only at quota boundaries.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps`` to the other entries."""
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return targets


def allocate_sainte_lague(
    votes: np.ndarray, limits: np.ndarray, seats: int
) -> np.ndarray:
    """Allocate ``seats`` by highest quotient, subject to each party's limit. Ties go to the lowest index.

    The cutoff quotient is found by bisection, so the cost is independent of the number of seats.
    """

    def count_seats(quotient: float) -> np.ndarray:
        """Count each party's seats at or above ``quotient``. The last is checked by division so equal quotients tie."""
        lower_bound = np.floor(votes / (2 * quotient))
        return np.minimum(
            lower_bound + (votes / (2 * lower_bound + 1) >= quotient), limits
        ).astype(np.int64)

    if seats == 0:
        return np.zeros(len(votes), np.int64)
    low = np.min((votes / (2 * limits + 1))[votes > 0])
    high = 2 * votes.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (low, middle) if count_seats(middle).sum() < seats else (middle, high)
        )
    guaranteed = count_seats(high)
    tied = count_seats(low) - guaranteed
    return guaranteed + np.clip(
        seats - guaranteed.sum() - (tied.cumsum() - tied), 0, tied
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Assign document token ranges to shards. The plan is deterministic for a given seed, regardless of row order.

    Null is treated as a separate source. Null or empty texts have size 0 and no token ranges. Duplicate ids resolve
    to the row with the most tokens, and rows with a null id are dropped. Empty input produces an empty mix.
    """
    input_df = docs.select(
        col(key).alias("doc_id"),
        col(source).cast("string").alias("source"),
        col(text).alias("text"),
    )
    doc_sizes = spread(input_df.filter("doc_id IS NOT NULL"), "doc_id").withColumn(
        "size", _count_tokens(col("text"))
    )
    largest_per_id = doc_sizes.groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("row")
    )
    doc_sizes = cut_lineage(largest_per_id.select("doc_id", "row.*"))

    tokens_by_source = dict(
        collect_bounded(
            doc_sizes.groupBy("source").sum("size"), config.max_sources, "sources"
        )
    )
    source_names = sorted(tokens_by_source, key=lambda name: (name is None, name))
    token_counts = np.array([tokens_by_source[name] for name in source_names], np.int64)
    caps = config.max_epochs * token_counts
    targets = allocate_capped_targets(
        _weights(config.weights, source_names),
        caps,
        config.total_share * token_counts.sum(),
    )
    sources = create_local_df(
        docs.sparkSession,
        zip(range(len(source_names)), source_names, token_counts, targets),
        "source_no long, source string, source_size long, target double",
    )

    documents = lookup(doc_sizes, sources, ["source"])
    quotas = cut_lineage(
        _allocate_shard_quotas(
            docs.sparkSession, targets, caps // config.block_tokens, config
        )
    )
    return MixPlan(
        documents=documents.select("doc_id", "source", "size", "source_size", "target"),
        quotas=quotas.join(sources, "source_no").select("shard", "source", "blocks"),
        pieces=_assign_token_ranges(documents, quotas, config),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return one row of ``docs`` per token range from :func:`plan_mix`, with the text sliced to that range.

    Adds ``shard``, ``epoch``, ``first_token`` and ``n_tokens``, replacing any existing columns with those names.
    """
    plan = plan_mix(docs, config, key, text, source)
    token_ranges = materialize_for_join(
        plan.pieces.join(plan.documents.select("doc_id", "size"), "doc_id")
    )

    def order_by_size_desc(row: Column) -> list[Column]:
        return [
            _count_tokens(row[text]).desc(),
            row[source].cast("string").desc(),
            row[text].desc(),
        ]

    unique_docs = deduplicate_by_id(docs, key, order_by_size_desc).select(
        col(key).alias("doc_id"), F.struct("*").alias("row")
    )
    joined_df = unique_docs.join(token_ranges, "doc_id")

    full_text = col("row")[text]
    tokens = F.regexp_extract_all(full_text, F.lit(TOKEN_WITH_SPACE_PATTERN), 0)
    sliced_text = F.array_join(
        F.slice(
            tokens, (col("first_token") + 1).cast("int"), col("n_tokens").cast("int")
        ),
        "",
    )
    output_text = F.when(col("n_tokens") == col("size"), full_text).otherwise(
        sliced_text
    )
    added_cols = ["shard", "epoch", "first_token", "n_tokens"]
    retained_cols = [name for name in docs.columns if name.lower() not in added_cols]
    return joined_df.select(
        *(
            (output_text if name == text else col("row")[name]).alias(name)
            for name in retained_cols
        ),
        *added_cols,
    )


def _count_tokens(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(TOKEN_PATTERN)).cast("long")


def _weights(weights: Weights, sources: list[Source]) -> np.ndarray:
    weight_array = np.array(
        (
            weights(sources)
            if callable(weights)
            else [weights.get(name, 0) for name in sources]
        ),
        float,
    )
    if (
        len(weight_array) != len(sources)
        or not (np.isfinite(weight_array) & (weight_array >= 0)).all()
    ):
        raise ValueError("Every source needs a finite weight of at least 0.")
    return weight_array


def _allocate_shard_quotas(
    spark: SparkSession, targets: np.ndarray, limits: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the number of ``blocks`` per shard and source, and their offset within the source (``first_block``)."""
    n_blocks = int(
        min(round(targets.sum() / config.block_tokens), limits[targets > 0].sum())
    )
    shard_blocks = config.shard_blocks

    def allocate_quotas(columns: Columns) -> Iterator[NewRows]:
        for row_idx, shard in enumerate(columns[0]):
            offsets = allocate_sainte_lague(targets, limits, shard * shard_blocks)
            blocks = (
                allocate_sainte_lague(
                    targets, limits, min((shard + 1) * shard_blocks, n_blocks)
                )
                - offsets
            )
            source_idx = np.flatnonzero(blocks)
            yield np.full(len(source_idx), row_idx), (
                source_idx,
                offsets[source_idx],
                blocks[source_idx],
            )

    shards = spark.range(math.ceil(n_blocks / shard_blocks)).toDF("shard")
    return expand_batches(
        shards,
        ["shard"],
        ["shard"],
        allocate_quotas,
        "source_no long, first_block long, blocks long",
    )


def _assign_token_ranges(
    documents: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect each source's document token ranges, repeated per epoch, with its quotas using a binned range join."""
    sort_cols = ["draw", "doc_id"]
    hashed_docs = documents.filter("size > 0").select(
        "source_no",
        "doc_id",
        "size",
        hash64("doc_id", f"mix/{config.seed}").alias("draw"),
    )
    doc_offsets = running_totals(
        slice_by_range(hashed_docs, ["source_no", *sort_cols]),
        ["source_no"],
        sort_cols,
        ["size"],
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.lit(max(math.ceil(config.max_epochs) - 1, 0)))
    )
    doc_ranges = doc_offsets.withColumn("epoch", epochs).selectExpr(
        "source_no",
        "doc_id",
        "epoch",
        "epoch * size_total + size_before AS doc_start",
        "doc_start + size AS doc_end",
    )
    quota_ranges = quotas.selectExpr(
        "source_no",
        "shard",
        f"first_block * {config.block_tokens} AS quota_start",
        f"(first_block + blocks) * {config.block_tokens} AS quota_end",
    )
    bin_size = STRETCH_BLOCKS * config.block_tokens

    def explode_bins(ranges: DataFrame, start: str, end: str) -> DataFrame:
        bins = F.expr(f"sequence({start} div {bin_size}, ({end} - 1) div {bin_size})")
        return ranges.withColumn("stretch", F.explode(bins))

    joined_df = explode_bins(doc_ranges, "doc_start", "doc_end").join(
        explode_bins(quota_ranges, "quota_start", "quota_end").hint("merge"),
        ["source_no", "stretch"],
    )
    overlaps = joined_df.selectExpr(
        "*",
        "greatest(doc_start, quota_start) AS start",
        "least(doc_end, quota_end) AS end",
    )
    return overlaps.filter(
        f"start < end AND start div {bin_size} = stretch"
    ).selectExpr(
        "doc_id",
        "shard",
        "epoch",
        "start - doc_start AS first_token",
        "end - start AS n_tokens",
    )
