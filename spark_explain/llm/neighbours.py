"""Approximate maximum inner product search using random rotation and one-bit quantization.

Follows Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is centred, randomly rotated and reduced to its sign bits.
Combined with a scale factor, the bits give an unbiased estimate of any inner product, and a second scalar bounds
the error. A vector is reranked exactly only if its upper bound reaches the current k-th best score, so there is no
candidate count to tune.

Each task searches one index shard for one query block, both of bounded size, and only its top k results per query
are shuffled. Shards are replicated once per block and blocks once per shard, so both are as large as task memory
allows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spark_explain.functions.columns import col, explode_range
from spark_explain.functions.keyed import uniform_int
from spark_explain.plans.batches import Batches
from spark_explain.plans.bounded import collect_bounded
from spark_explain.plans.layout import cut_lineage, shuffle_partitions

MIN_BITS = 256
# Capped because the rotation is a dense matrix that is serialized with the tasks.
MAX_DIMENSIONS = 8192
# Maximum vector components a task holds per shard and per query block: 64 MB each in double precision.
MAX_TASK_COMPONENTS = 1 << 23
# Minimum task count for all but tiny indexes. It is fixed so that results do not depend on cluster size.
MIN_SHARDS = 8
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 2048, 256
RERANK_BATCH_COMPONENTS = 1 << 16

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer with a centroid (``centre``) and a ``rotation`` with orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def draw(cls, centroid: np.ndarray, n_bits: int, seed: int) -> Quantizer:
        """Create a quantizer with a uniformly random rotation."""
        basis, upper_triangular = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        return cls(centroid, (basis * np.sign(np.diag(upper_triangular))).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale factor and standard error for a unit-norm query."""
        n_bits = self.rotation.shape[1]
        rotated = (vectors - self.centre) @ self.rotation
        l2_norms = np.linalg.norm(rotated, axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        cosines = np.divide(
            l1_norms,
            l2_norms * math.sqrt(n_bits),
            out=np.ones(len(vectors)),
            where=l2_norms > 0,
        )
        errors = (
            l2_norms / cosines * np.sqrt(np.maximum(1 - cosines**2, 0) / (n_bits - 1))
        )
        return (
            np.packbits(rotated > 0, axis=1),
            l2_norms / cosines / math.sqrt(n_bits),
            errors,
        )

    def estimator(self, codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Return a matrix, one column per code, for estimating a query's inner products with the centred vectors.

        Applying the inverse rotation to the signs, instead of rotating the queries, makes the cost of an estimate
        independent of the number of bits.
        """
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        return self.rotation.astype(np.float32) @ signs.T * scales

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner products between queries (rows) and encoded vectors (columns)."""
        return (
            queries @ self.estimator(codes, scales) + (queries @ self.centre)[:, None]
        )


@dataclass(frozen=True)
class SearchConfig:
    """Nearest-neighbour search settings.

    Upper bounds are ``confidence`` standard errors above the estimates. Each task processes up to about
    ``shard_rows`` vectors and ``block_queries`` queries, or fewer for high-dimensional vectors. ``exclude_own``
    excludes self-matches, where a vector has the same id as the query.
    """

    k: int = 20
    confidence: float = 2.5
    exclude_own: bool = True
    shard_rows: int = 131_072
    block_queries: int = 65_536


@dataclass(frozen=True)
class BitIndex:
    """Index of one-bit quantized vectors.

    ``rows`` contains each ``vec_id`` with its ``code``, ``scale`` and ``error``, plus its ``vector`` for reranking.
    """

    quantizer: Quantizer
    rows: DataFrame
    n_rows: int

    def nearest(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        search: SearchConfig = SearchConfig(),
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``score`` is the exact inner product in double precision, and ties go to the smaller ``vec_id``. Queries are
        filtered and deduplicated like the indexed vectors. A query returns fewer than ``k`` rows only if there are
        fewer than ``k`` candidates. The result is empty if there are no queries or no candidates.
        """
        queries = cut_lineage(
            _deduplicate_vectors(_filter_valid_vectors(queries, key, vector))
        )
        quantizer = self.quantizer
        max_task_rows = MAX_TASK_COMPONENTS // max(len(quantizer.centre), search.k)
        shard_rows = min(
            search.shard_rows,
            max_task_rows,
            max(self.n_rows / MIN_SHARDS, VECTORS_AT_ONCE),
        )
        n_shards = max(math.ceil(self.n_rows / shard_rows), 1)
        n_blocks = max(
            math.ceil(queries.count() / min(search.block_queries, max_task_rows)), 1
        )
        shards = self.rows.withColumn("shard", uniform_int("vec_id", "shard", n_shards))
        blocks = queries.withColumn("block", uniform_int("vec_id", "block", n_blocks))

        def group_by_task(df: DataFrame) -> GroupedData:
            tasks = df.withColumn(
                "task", F.expr(f"int(shard * {n_blocks} + block)")
            ).drop("shard", "block")
            # Task cost is shard size times block size, so Spark must not coalesce partitions based on their size.
            return tasks.repartitionById(
                min(n_shards * n_blocks, shuffle_partitions(tasks)), "task"
            ).groupBy("task")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(quantizer, shard, block, search)

        shard_results = (
            group_by_task(shards.withColumn("block", explode_range(n_blocks)))
            .cogroup(group_by_task(blocks.withColumn("shard", explode_range(n_shards))))
            .applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= search.k)

    def recall(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        search: SearchConfig = SearchConfig(),
    ) -> float | None:
        """Return the fraction of true neighbours found by :meth:`nearest`, or None if there are no true neighbours.

        The estimation error never exceeds ``sqrt(n_bits)`` standard errors, so a search with that confidence gives
        the exact ground truth. It reranks nearly every vector, so pass a sample of the queries.
        """
        exact_search = replace(
            search, confidence=math.sqrt(self.quantizer.rotation.shape[1])
        )
        exact_df, approx_df = (
            self.nearest(queries, key, vector, config)
            for config in (exact_search, search)
        )
        joined_df = exact_df.join(
            approx_df.selectExpr("query_id", "vec_id", "1 AS is_found"),
            ["query_id", "vec_id"],
            "left",
        )
        return joined_df.agg(F.avg(F.zeroifnull("is_found"))).first()[0]


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = MIN_BITS,
    seed: int = 0,
) -> BitIndex:
    """Index every valid vector, without sampling, using one bit per dimension and at least ``min_bits`` bits.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Duplicate ids resolve to the lexicographically greatest vector. Shorter vectors are zero-padded.
    Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    centroid = _compute_centroid(valid_df)
    n_dims = len(centroid)
    quantizer = Quantizer.draw(
        centroid, 64 * math.ceil(max(n_dims, min_bits) / 64), seed
    )

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes, scales, errors = quantizer.encode(
                _to_matrix(batch["vector"], n_dims)
            )
            columns = [
                *batch.columns,
                pa.array(map(bytes, codes), pa.binary()),
                scales,
                errors,
            ]
            yield pa.record_batch(
                columns, names=["vec_id", "vector", "code", "scale", "error"]
            )

    schema = f"{valid_df.schema.toDDL()}, code binary, scale double, error double"
    encoded_df = cut_lineage(_deduplicate_vectors(valid_df).mapInArrow(encode, schema))
    return BitIndex(quantizer, encoded_df, encoded_df.count())


def _compute_centroid(df: DataFrame) -> np.ndarray:
    """Compute the mean of each dimension, rounded to single precision so that row order does not affect the result."""
    means_df = (
        df.select(F.posexplode("vector").alias("at", "value"))
        .groupBy("at")
        .avg("value")
    )
    means = np.array(
        [
            mean
            for _, mean in sorted(
                collect_bounded(means_df, MAX_DIMENSIONS, "dimensions")
            )
        ]
        or [0.0]
    )
    mantissas, exponents = np.frexp(means)
    return np.ldexp(mantissas.astype(np.float32).astype(float), exponents)


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    df = vectors.select(
        col(key).cast("long").alias("vec_id"), col(vector).alias("vector")
    )
    is_valid = (
        col("vec_id").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda value: value != 0)
    )
    return df.where(is_valid)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``n_dims`` columns.

    Truncation is safe because extra components would only be multiplied by zeros in the index.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]


def _search_shard(
    quantizer: Quantizer, shard: pa.Table, block: pa.Table, search: SearchConfig
) -> pa.Table:
    """Search a shard in id order, so that tie-breaking and missed neighbours do not depend on input row order."""
    n_dims = len(quantizer.centre)
    shard = shard.sort_by("vec_id").combine_chunks()
    shard = shard.filter(
        _count_prior_duplicates(_to_matrix(shard["vector"], n_dims)) <= search.k
    )
    query_batches = block.combine_chunks().to_batches(QUERIES_AT_ONCE)
    top_k_results = [
        _TopKResults(batch, quantizer.centre, search) for batch in query_batches
    ]
    for batch in shard.to_batches(VECTORS_AT_ONCE):
        candidates = _Candidates(batch, quantizer, search.confidence)
        for top_k in top_k_results:
            top_k.meet(candidates)
    return pa.Table.from_batches(
        [top_k.found() for top_k in top_k_results], _RESULT_SCHEMA
    )


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the earlier duplicates of each vector.

    Ties go to earlier rows, so only the first k + 1 copies (allowing for a self-match) can reach the top k.
    """
    counters: defaultdict[bytes, Iterator[int]] = defaultdict(count)
    return np.array([next(counters[vector.tobytes()]) for vector in vectors], int)


class _Candidates:
    """A batch of index rows with a ``bounds`` matrix for pruning.

    For a unit-norm query with a 1 appended, ``query @ bounds * unit`` gives an upper bound on its inner product
    with each centred vector.
    """

    def __init__(self, batch: pa.RecordBatch, quantizer: Quantizer, confidence: float):
        n_dims, n_bits = quantizer.rotation.shape
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["vector"], n_dims)
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(
            -1, n_bits // 8
        )
        # Allow for floating-point rounding so that vectors with zero estimation error are still reranked on a tie.
        tolerance = 1e-5 * (
            np.linalg.norm(self.vectors, axis=1) + np.linalg.norm(quantizer.centre)
        )
        margins = confidence * batch["error"].to_numpy() + tolerance
        bounds = np.vstack(
            [quantizer.estimator(codes, batch["scale"].to_numpy()), margins]
        )
        self.unit = np.abs(bounds).max(initial=_TINY)
        self.bounds = (bounds / self.unit).astype(np.float32)


class _TopKResults:
    """Running top ``k`` results for a batch of queries, sorted by descending score."""

    def __init__(
        self, queries: pa.RecordBatch, centroid: np.ndarray, search: SearchConfig
    ):
        self._search = search
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries["vector"], len(centroid))
        self._lengths, self._offsets = (
            np.maximum(np.linalg.norm(self._queries, axis=1), _TINY),
            self._queries @ centroid,
        )
        directions = self._queries / self._lengths[:, None]
        self._directions = np.column_stack(
            [directions, np.ones(len(directions))]
        ).astype(np.float32)
        self._scores = np.full((len(directions), search.k), -np.inf)
        self._ids = np.zeros(self._scores.shape, np.int64)

    def meet(self, candidates: _Candidates) -> None:
        """Update the top k by reranking candidates whose upper bound exceeds a query's k-th best score."""
        upper_bounds = self._directions @ candidates.bounds
        if np.isneginf(self._scores[:, -1]).any():
            # Until every query has k results, rerank the highest upper bounds first to set the pruning thresholds.
            n_initial = min(2 * self._search.k, upper_bounds.shape[1])
            columns = np.argpartition(upper_bounds, -n_initial)[:, -n_initial:].ravel()
            rows = np.arange(len(upper_bounds)).repeat(n_initial)
            self._rerank(candidates, rows, columns)
            upper_bounds[rows, columns] = -np.inf
        thresholds = (
            (self._scores[:, -1] - self._offsets) / self._lengths / candidates.unit
        )
        rerank_idx = np.flatnonzero(upper_bounds > thresholds[:, None])
        self._rerank(candidates, *np.divmod(rerank_idx, upper_bounds.shape[1]))

    def found(self) -> pa.RecordBatch:
        """Return the current top k results, with one row per query and neighbour."""
        rows, ranks = np.nonzero(self._scores > -np.inf)
        return pa.record_batch(
            [self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]],
            _RESULT_SCHEMA,
        )

    def _rerank(
        self, candidates: _Candidates, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        """Compute exact scores for query-candidate pairs and merge them into the top k.

        ``rows`` indexes the queries and must be sorted in ascending order. ``columns`` indexes the candidates.
        """
        scores, chunk_size = np.empty(len(rows)), max(
            RERANK_BATCH_COMPONENTS // self._queries.shape[1], 1
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            # Unlike a matrix product, this sums every row in the same order, so equal vectors get equal scores.
            scores[chunk] = (
                self._queries[rows[chunk]] * candidates.vectors[columns[chunk]]
            ).sum(axis=1)
        ids, is_eligible = candidates.ids[columns], scores >= self._scores[rows, -1]
        if self._search.exclude_own:
            is_eligible &= ids != self._query_ids[rows]
        updated_rows, counts = np.unique(rows[is_eligible], return_counts=True)
        is_new = np.arange(counts.max(initial=0)) < counts[:, None]
        new_scores = np.full(is_new.shape, -np.inf)
        new_ids = np.zeros(is_new.shape, np.int64)
        new_scores[is_new], new_ids[is_new] = scores[is_eligible], ids[is_eligible]
        scores, ids = np.hstack([self._scores[updated_rows], new_scores]), np.hstack(
            [self._ids[updated_rows], new_ids]
        )
        top_k_idx = np.lexsort((ids, -scores))[:, : self._search.k]
        self._scores[updated_rows], self._ids[updated_rows] = (
            np.take_along_axis(values, top_k_idx, axis=1) for values in (scores, ids)
        )
