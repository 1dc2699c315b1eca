"""Format chosen and rejected conversations as preference examples, using only built-in Spark functions.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form a
completion, with a character-level loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col
from spark_explain.llm.texts import text_or_empty
from spark_explain.plans.layout import cut_lineage
from spark_explain.plans.lookup import lookup, table_bytes
from spark_explain.plans.ordering import row_numbers

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn is rendered as ``start``, its role, ``after_role``, its text, ``end`` and ``separator``. The loss mask covers
    the text and ``end`` marker of each ``trained_role`` turn.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.start), self._defused(turn["role"]), F.lit(self.after_role)
        )

    def body(self, turn: Column) -> Column:
        """Render a turn's text followed by the end marker."""
        return F.concat(self._defused(turn["text"]), F.lit(self.end))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(
                self.header(turn), self.body(turn), F.lit(self.separator)
            ),
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for :meth:`render` as zero-based ``[start, end)`` character spans."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + turn["header"]
            span = F.struct(start.alias("start"), (start + turn["body"]).alias("end"))
            spans = F.when(
                turn["is_trained"], F.concat(acc["spans"], F.array(span))
            ).otherwise(acc["spans"])
            return F.struct(
                (span["end"] + len(self.separator)).alias("at"), spans.alias("spans")
            )

        def measure_turn(turn: Column) -> Column:
            lengths = F.length(self.header(turn)).alias("header"), F.length(
                self.body(turn)
            ).alias("body")
            return F.struct(
                *lengths, (turn["role"] == self.trained_role).alias("is_trained")
            )

        initial = F.expr(
            "named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
        )
        return F.aggregate(
            F.transform(turns, measure_turn),
            initial,
            accumulate_spans,
            lambda acc: acc["spans"],
        )

    def _defused(self, text: Column) -> Column:
        """Escape start and end markers by inserting a space, so that the text cannot inject a fake turn."""
        for marker in (self.start, self.end):
            if len(marker.strip()) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_preferences(
    turns: DataFrame,
    key: str = "conv_id",
    side: str = "side",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Build preference pairs from rows of ``key``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and
    ``rejected_mask``. A pair is normally one row, with ``part`` 0. A pair with more than ``max_turns`` turns on either
    side is split into consecutive parts, so row and task sizes do not grow with conversation length.

    Turns are ordered by number (nulls last), then by role and text, and are compared on role and text. A null role
    becomes ``unknown`` and a null text becomes empty. Rows are deduplicated, and those with a null key or an invalid
    side are dropped. Identical conversations produce two empty completions, and a pair with a missing side has an
    empty prompt. Empty input returns no rows.
    """
    turns = _select_valid_turns(turns, key, side)
    counts = turns.groupBy("pair_id", "side").count()
    long_pairs = cut_lineage(
        counts.filter(col("count") > max_turns)
        .selectExpr("pair_id", "true AS is_long")
        .distinct()
    )
    if size_bytes := table_bytes(long_pairs):
        flagged = lookup(turns, long_pairs, ["pair_id"], size_bytes)
        short, long = (
            flagged.filter(condition).drop("is_long")
            for condition in ("is_long IS NULL", "is_long")
        )
        parts = _pair_turns(short.withColumn("part", F.lit(0))).unionByName(
            _pair_turns_in_parts(long, max_turns)
        )
    else:
        parts = _pair_turns(turns.withColumn("part", F.lit(0)))

    completions = []
    for name in SIDES:
        suffix = F.slice(name, col("n_shared") + 1, F.size(name))
        completions += [
            template.render(suffix).alias(name),
            template.mask(suffix).alias(f"{name}_mask"),
        ]
    prompt = template.render(F.slice("chosen", 1, col("n_shared"))).alias("prompt")
    return parts.select(
        "pair_id", "part", col("n_shared").alias("n_prompt_turns"), prompt, *completions
    )


def _select_valid_turns(conversations: DataFrame, key: str, side: str) -> DataFrame:
    return conversations.filter(col(key).isNotNull() & col(side).isin(*SIDES)).select(
        col(key).alias("pair_id"),
        col(side).alias("side"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty("text").alias("text"),
    )


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' turns for each part, and add ``n_shared``, the length of their longest common prefix.

    Each side collects only turn hashes, so a turn that appears on both sides within a task is shuffled once.
    """

    def select_side_turns(side: str) -> Column:
        side_turns = F.filter(
            "turns", lambda turn: F.array_contains(side, F.xxhash64(turn))
        )
        return F.transform(
            side_turns, lambda turn: turn.dropFields("is_unnumbered", "turn")
        ).alias(side)

    record = F.struct(*_TURN_ORDER)
    hashes = (
        F.collect_set(F.when(col("side") == side, F.xxhash64(record))).alias(side)
        for side in SIDES
    )
    grouped = turns.groupBy("pair_id", "part").agg(
        F.sort_array(F.collect_set(record)).alias("turns"), *hashes
    )
    parts = grouped.select("pair_id", "part", *map(select_side_turns, SIDES))
    matches = F.array_append(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    return parts.withColumn(
        "n_shared", (F.array_position(matches, False) - 1).cast("int")
    )


def _pair_turns_in_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Apply :func:`_pair_turns` in parts of ``max_turns`` turns. ``n_shared`` is 0 after the first differing part."""
    numbered = row_numbers(
        turns.distinct(), ["pair_id", "side"], _TURN_ORDER, "position"
    )
    parts = cut_lineage(
        _pair_turns(
            numbered.withColumn("part", F.expr(f"int(position div {max_turns})"))
        )
    )
    differing = parts.filter("n_shared < greatest(size(chosen), size(rejected))")
    first_differing = cut_lineage(
        differing.groupBy("pair_id").agg(F.min("part").alias("fork"))
    )
    n_shared = F.when(col("part") > col("fork"), 0).otherwise(col("n_shared"))
    return (
        parts.join(first_differing, "pair_id", "left")
        .withColumn("n_shared", n_shared)
        .drop("fork")
    )
