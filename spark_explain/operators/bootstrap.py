"""Poisson bootstrap: resample a table of unknown size by giving each row an independent Poisson(1) weight."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from spark_explain.plans.batches import gather

TABLE_BITS = 16
MAX_TABLE_MEAN = 32
CHUNK_POINTS = 128


def poisson_table(mean: int = 1) -> np.ndarray:
    """Build a lookup table that maps 16 uniform random bits to a Poisson sample with a small ``mean``.

    A lookup is much cheaper than sampling each value directly.
    """
    outcomes = np.arange(12 + 3 * mean, dtype=np.uint8)
    pmf = np.append(math.exp(-mean), mean / outcomes[1:]).cumprod()
    end_offsets = np.rint(pmf.cumsum() * (1 << TABLE_BITS)).astype(int)
    return outcomes.repeat(np.diff(end_offsets, prepend=0))


def draw_poisson_weights(
    counts: np.ndarray, n_resamples: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of point indices with their bootstrap weights, indexed by (point, resample).

    A point representing ``c`` duplicate rows gets a single Poisson(c) weight, equivalent to the sum of their weights.
    """
    table_means = np.where(counts <= MAX_TABLE_MEAN, counts, 0)
    for mean in np.unique(table_means).tolist():
        indices = np.flatnonzero(table_means == mean)
        table = poisson_table(mean).astype(float)
        for chunk in np.array_split(indices, math.ceil(len(indices) / CHUNK_POINTS)):
            shape = (len(chunk), n_resamples)
            if mean:
                yield chunk, table.take(
                    rng.integers(1 << TABLE_BITS, size=shape, dtype=np.uint16)
                )
            else:
                yield chunk, rng.poisson(counts[chunk, None], shape)


def weights_from_hashes(
    table: np.ndarray, hashes: np.ndarray, multiplier: np.uint64
) -> np.ndarray:
    """Map row hashes to the weights of one resample. Each odd ``multiplier`` gives a different resample."""
    return gather(
        table, ((hashes * multiplier) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
    )
