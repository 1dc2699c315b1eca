"""A precomputed lookup table of a large forest's decisions, for jobs that need around a hundred predictions per row.

Tree predictions depend only on the bins between split thresholds, so the decision is a function on a grid. The grid
is partitioned into slices (slabs), each of which spans the features with the most bins and fixes the others. Spark
counts the rows per slab and precomputes the most frequently accessed slabs, using one bit per cell. Rows in other
slabs fall back to tree traversal, so every decision matches the forest's exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spark_explain.models.base import Input, Model, reduce_broadcastable
from spark_explain.models.trees import PackedTrees, TreeEnsemble, FlattenedTrees
from spark_explain.plans.batches import Columns, NewRows, expand_batches, sum_batches

MAX_SLAB_FEATURES, MAX_SLAB_CELLS = 3, 1 << 16
MAX_SLABS, MAX_TABLE_BYTES = 1 << 20, 1 << 26
# Precomputing this many cells costs about as much as traversing all trees for one row.
CELLS_PER_TRAVERSAL = 32
# Cells this close to 0.5 are rescored by traversal, as rounding could flip them. Relative to the maximum possible score.
TIE_MARGIN = 1e-8


class GridSlices:
    """A partitioning of the bin grid into slabs, each spanning the ``inner`` features and fixing the ``outer`` ones."""

    def __init__(self, sizes: Sequence[int]):
        inner_features = []
        for feature_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            if (
                len(inner_features) < MAX_SLAB_FEATURES
                and math.prod(sizes[i] for i in [*inner_features, feature_idx])
                <= MAX_SLAB_CELLS
            ):
                inner_features.append(feature_idx)
        self.inner = {i: size for i, size in enumerate(sizes) if i in inner_features}
        self.outer = {
            i: size for i, size in enumerate(sizes) if i not in inner_features
        }
        self.n_cells, self.n_slabs = math.prod(self.inner.values()), math.prod(
            self.outer.values()
        )

    def decisions(self, trees: FlattenedTrees, slab_id: int) -> np.ndarray:
        """Return whether the score exceeds 0.5 for each cell of a slab."""
        outer_bins = _bins(slab_id, self.outer)
        scores = trees.grid(outer_bins).ravel()
        max_abs_score = len(trees.roots) * max(trees.values.max(), -trees.values.min())
        near_ties = np.flatnonzero(np.abs(scores - 0.5) <= TIE_MARGIN * max_abs_score)
        bins = outer_bins | _bins(near_ties, self.inner)
        scores[near_ties] = trees.scores([bins[i] for i in range(len(bins))])
        return scores > 0.5


@dataclass(frozen=True, eq=False)
class DecisionTable(Model):
    """A lookup table of whether ``trees`` predict their second class.

    ``places`` maps each slab to its row in ``bits``, or to -1 if the slab was not precomputed.
    """

    inputs: tuple[Input, ...]
    classes: tuple[str, ...]
    trees: PackedTrees
    slabs: GridSlices
    places: np.ndarray
    bits: np.ndarray

    def predict(self, columns: Columns) -> np.ndarray:
        bins = self.trees.bins(columns)
        table_row = self.places.take(_number(bins, self.slabs.outer))
        cell = _number(bins, self.slabs.inner)
        decisions = (
            self.bits.take(table_row * self.bits.shape[1] + (cell >> 3)) >> (cell & 7)
            & 1
        ).astype(bool)
        misses = np.unravel_index(
            np.flatnonzero(np.broadcast_to(table_row < 0, decisions.shape)),
            decisions.shape,
        )
        decisions[misses] = (
            self.trees.walk.scores(
                [feature_bins[misses] for feature_bins in np.broadcast_arrays(*bins)]
            )
            > 0.5
        )
        return decisions[None]


def optimize_for_permutations(
    model: Model, df: DataFrame, inputs: Sequence[str], repeats: int
) -> Model:
    """Return a model with the same decisions, optimized for scoring ``df`` with each input permuted ``repeats`` times.

    The result is a :class:`DecisionTable` for large binary tree ensembles when rows are concentrated in some slabs.
    """
    if not (
        isinstance(model, TreeEnsemble) and model.is_walked and len(model.classes) == 2
    ):
        return model.for_tasks()
    trees = model.packed()
    slabs = GridSlices(model.walk.sizes)
    if not slabs.inner or slabs.n_slabs > MAX_SLABS:
        return model.for_tasks()
    lookups = _expected_lookups(trees.edges, slabs, df, inputs, repeats)
    slab_bytes = math.ceil(slabs.n_cells / 8)
    top_slabs = np.argsort(-lookups, kind="stable")[: MAX_TABLE_BYTES // slab_bytes]
    selected_slabs = top_slabs[
        lookups[top_slabs] * CELLS_PER_TRAVERSAL >= slabs.n_cells
    ]
    if not selected_slabs.size:
        return model.for_tasks()

    spark = df.sparkSession
    n_tasks = min(len(selected_slabs), spark.sparkContext.defaultParallelism)

    def precompute_slabs(columns: Columns) -> Iterator[NewRows]:
        # Frequently accessed slabs have the most leaves, so assign them round-robin to balance the tasks.
        for task_id in columns[0]:
            slab_ids = selected_slabs[task_id::n_tasks]
            bitmaps = [
                np.packbits(
                    slabs.decisions(trees.walk, slab_id), bitorder="little"
                ).tobytes()
                for slab_id in slab_ids
            ]
            yield None, [slab_ids, bitmaps]

    tasks_df = spark.range(n_tasks, numPartitions=n_tasks)
    table = expand_batches(
        tasks_df, [], ["id"], precompute_slabs, "slab long, bits binary"
    ).toArrow()
    slab_to_row = np.full(slabs.n_slabs, -1)
    slab_to_row[table["slab"].to_numpy()] = np.arange(table.num_rows)
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        -1, slab_bytes
    )
    return DecisionTable(model.inputs, model.classes, trees, slabs, slab_to_row, bits)


def _expected_lookups(
    edges: Sequence[np.ndarray],
    slabs: GridSlices,
    df: DataFrame,
    inputs: Sequence[str],
    repeats: int,
) -> np.ndarray:
    """Estimate the number of lookups per slab.

    Permuting an inner feature keeps a row in its slab; permuting an outer one moves it along that feature's axis.
    """

    def count_rows_by_slab(columns: Columns) -> np.ndarray:
        slab_ids = _number(
            {i: np.searchsorted(edges[i], columns[i]) for i in slabs.outer}, slabs.outer
        )
        return np.bincount(
            np.broadcast_to(slab_ids, columns[0].shape), minlength=slabs.n_slabs
        )

    row_counts = sum_batches(df, inputs, count_rows_by_slab, [slabs.n_slabs]).reshape(
        list(slabs.outer.values())
    )
    lookups = row_counts * (1 + repeats * len(slabs.inner))
    axes = set(range(row_counts.ndim))
    for axis in axes:
        marginal_probs = row_counts.sum(axis=tuple(axes - {axis}), keepdims=True) / max(
            row_counts.sum(), 1
        )
        lookups += repeats * marginal_probs * row_counts.sum(axis=axis, keepdims=True)
    return np.ravel(lookups)


def _number(
    bins: Columns | Mapping[int, np.ndarray], sizes: Mapping[int, int]
) -> np.ndarray:
    """Convert the bins of the features in ``sizes`` to flat row-major indices (the last feature varies fastest)."""
    terms, stride = [np.zeros((), np.intp)], 1
    for feature_idx, size in reversed(sizes.items()):
        terms.append(bins[feature_idx] * stride)
        stride *= size
    return reduce_broadcastable(np.add, terms)


def _bins(numbers: np.ndarray | int, sizes: Mapping[int, int]) -> dict[int, np.ndarray]:
    """Convert flat indices back to per-feature bins. This is the inverse of :func:`_number`."""
    return dict(zip(sizes, np.unravel_index(numbers, tuple(sizes.values()))))
