"""Sliding-window SimHash fingerprints and multi-index hashing, using only Spark built-in functions.

A window's 64 vote counts are stored as bit planes: plane ``i`` is a BIGINT holding bit ``i`` of every count. Adding a
hash to all 64 counts then takes a few bitwise operations, which Spark compiles into one loop, and windows of
different sizes with the same start position share their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# The JVM only JIT-compiles short methods, and Spark codegen starts a new method at every generator.
STEPS_PER_METHOD = 4


def window_fingerprints(df: DataFrame, sizes: Sequence[int], step: int) -> DataFrame:
    """Add ``size`` and ``fingerprint``, with one row per size. ``sizes`` must be ascending multiples of ``step``.

    A window covers ``size`` elements of the ``hashes`` array from index ``start``, zero-padded past the array's end.
    A fingerprint bit is set if it is set in more than half of those elements.
    """
    input_cols, planes, window_cols = df.columns, [], []
    votes = [f"vote_{i}" for i in range(step)]
    for size in range(step, sizes[-1] + 1, step):
        if size % (STEPS_PER_METHOD * step) == 0:
            df = df.withColumn("start", F.explode(F.array("start")))
        vote_exprs = (
            f"coalesce(get(hashes, start + {size - step + i}), 0L) AS {vote}"
            for i, vote in enumerate(votes)
        )
        df = df.selectExpr(*input_cols, *window_cols, *planes, *vote_exprs)
        counts = _add(planes, votes, size.bit_length())
        planes = [f"plane_{i}" for i in range(len(counts))]
        df = df.selectExpr(
            *input_cols,
            *window_cols,
            *(f"{count} AS {plane}" for count, plane in zip(counts, planes)),
        )
        if size in sizes:
            window_cols.append(f"window_{size}")
            df = df.selectExpr(
                "*", f"{_bits_above_threshold(planes, size // 2)} AS {window_cols[-1]}"
            )
    windows = df.select(
        *input_cols, F.posexplode(F.array(*window_cols)).alias("size_no", "fingerprint")
    )
    return windows.select(
        *input_cols, F.get(F.lit(list(sizes)), "size_no").alias("size"), "fingerprint"
    )


def _add(planes: Sequence[str], bits: Sequence[str], n_planes: int) -> list[str]:
    """Build SQL for the planes after adding ``bits``. Each full adder consumes two inputs and emits one carry."""
    sums = []
    for plane in [*planes, *["0L"] * (n_planes - len(planes))]:
        carries = []
        for first, second in zip_longest(bits[::2], bits[1::2]):
            pair_xor = f"({first} ^ {second})" if second else first
            carries.append(
                f"({plane} & {pair_xor} | {first} & {second})"
                if second
                else f"({plane} & {first})"
            )
            plane = f"({plane} ^ {pair_xor})"
        sums.append(plane)
        bits = carries
    return sums


def _bits_above_threshold(planes: Sequence[str], threshold: int) -> str:
    """Build SQL for a mask of the bits whose count exceeds ``threshold``, comparing from the lowest plane up."""
    mask = "0L"
    for i, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> i & 1 else '|'} {mask})"
    return mask


def with_block_keys(
    windows: DataFrame, radius: int, neighbours: bool = False
) -> DataFrame:
    """Add a multi-index ``key`` derived from ``size`` and ``fingerprint``, with one row per block of bits.

    There are more than ``radius / 2`` blocks, so two fingerprints within Hamming distance ``radius`` differ by at most
    one bit in some block. They are guaranteed to share a key if one side also emits each block's ``neighbours``, the
    values one bit flip away. See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
    """
    n_blocks = max(2, radius // 2 + 1)
    max_block_bits = math.ceil(FINGERPRINT_BITS / n_blocks)
    keys = (
        f"shiftleft(size * {n_blocks}L + {block}, {max_block_bits}) | fingerprint >>> {low} & {(1 << high - low) - 1}L"
        for block, (low, high) in enumerate(
            pairwise(FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
        )
    )
    keyed = windows.withColumn("key", F.explode(F.array(*map(F.expr, keys))))
    if not neighbours:
        return keyed
    flip_masks = [0, *(1 << bit for bit in range(max_block_bits))]
    return keyed.withColumn(
        "key", F.explode(F.array(*(F.expr(f"key ^ {mask}L") for mask in flip_masks)))
    )
