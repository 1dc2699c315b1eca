import math

import numpy as np
import pandas as pd
import pytest

from llm.helpers import get_executed_plan
from spark_explain.llm import neighbours
from spark_explain.llm.neighbours import Quantizer, SearchConfig, build_index
from spark_explain.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, ids, vectors, query_ids, k):
    """Validate the result's ranks and scores, and return recall@k against a brute-force search."""
    hits = 0
    index_by_id = {key: i for i, key in enumerate(ids)}
    assert set(result.query_id) == set(query_ids)
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        scores = pd.Series(vectors @ vectors[index_by_id[query_id]], ids).drop(query_id)
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            scores[rows.vec_id].tolist(), rel=1e-12
        )
        hits += len(set(rows.vec_id) & set(scores.nlargest(k).index))
    return hits / k / len(query_ids)


def test_query_recall(spark, corpus_dir):
    rows = pd.read_parquet(f"{corpus_dir}/embeddings.parquet")
    result = nearest_embeddings(spark, corpus_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
    vectors = np.stack(rows.embedding).astype(float)
    query_ids = rows.vec_id[rows.vec_id % 20 == 0]
    assert recall(result.toPandas(), rows.vec_id, vectors, query_ids, 20) >= 0.98


def test_recall_across_shards_with_clusters_and_varying_norms(table):
    rng = np.random.default_rng(0)
    vectors = (
        2
        + rng.normal(size=(9, 70))[rng.integers(9, size=4000)]
        + rng.normal(size=(4000, 70))
    )
    vectors *= rng.uniform(0.8, 1.2, (4000, 1))
    df = table(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = build_index(df).nearest(
        df.where("vec_id < 60"),
        search=SearchConfig(k=10, shard_rows=900, block_queries=25),
    )
    assert get_executed_plan(result).count("Exchange") == 3
    assert recall(result.toPandas(), range(4000), vectors, range(60), 10) >= 0.98


@pytest.mark.parametrize("size", [1e-30, 1.0, 1e60])
def test_wide_error_bounds_give_exact_neighbours_in_multi_batch_shard(
    table, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "MIN_SHARDS", 1)
    rng = np.random.default_rng(3)
    vectors = size * rng.normal(size=(2 * neighbours.VECTORS_AT_ONCE + 900, 8))
    vectors[::3] = 2 * vectors[0]
    vectors = np.vstack(
        [vectors, size * rng.normal(size=(neighbours.VECTORS_AT_ONCE, 8))]
    )
    df = table(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    n_queries = neighbours.QUERIES_AT_ONCE + 9
    result = build_index(df).nearest(
        df.where(f"vec_id < {n_queries}"), search=SearchConfig(k=5, confidence=16)
    )
    expected = []
    for query_id in range(n_queries):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        expected += ranked_ids[ranked_ids != query_id][:5].tolist()
    assert [
        row.vec_id for row in result.orderBy("query_id", "rank").collect()
    ] == expected


def test_results_are_independent_of_partitioning_and_query_block_size(table):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(2000, 64)).tolist()))
    results = []
    for vectors, block_queries in (table(rows, VECTOR_SCHEMA), 100), (
        table(rows[::-1], VECTOR_SCHEMA).repartition(7),
        9,
    ):
        low_recall_config = SearchConfig(
            k=3, confidence=0.0, block_queries=block_queries
        )
        result = build_index(vectors, min_bits=64).nearest(
            vectors.where("vec_id < 60"), search=low_recall_config
        )
        results.append(sorted(result.collect()))
    assert results[0] == results[1]


def test_reported_recall_matches_recall_against_brute_force(table):
    vectors = np.random.default_rng(2).normal(size=(1500, 64))
    df = table(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    low_recall_config = SearchConfig(k=10, confidence=0.0)
    index = build_index(df, min_bits=64)
    queries = df.where("vec_id < 30")
    expected = recall(
        index.nearest(queries, search=low_recall_config).toPandas(),
        range(1500),
        vectors,
        range(30),
        10,
    )
    assert (
        index.recall(queries, search=low_recall_config) == pytest.approx(expected)
        and expected < 0.9
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.exponential(size=(2000, 48))
    queries = rng.normal(size=(50, 48))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    quantizer = Quantizer.draw(vectors.mean(axis=0), 256, seed=0)
    codes, scales, errors = quantizer.encode(vectors)
    z_scores = (
        quantizer.estimate(queries, codes, scales) - queries @ vectors.T
    ) / errors
    assert codes.shape == (2000, 32)
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.9 < z_scores.std() < 1.05
        and (z_scores < -2.5).mean() < 0.01
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *enumerate(invalid),
        (None, [9.0, 9.0]),
        (7, [-1.0]),
        (7, [-1.0]),
        (8, [0.1, 3.0]),
        (8, [0.0, 9.0]),
    ]
    rows += [(key, [0.1, 0.7]) for key in range(10, 400)]
    vectors = table(
        [(*row, "x", 0) for row in rows], f"{VECTOR_SCHEMA}, vector string, score int"
    )
    index = build_index(vectors)
    result = index.nearest(
        vectors.where("vec_id <= 10"), search=SearchConfig(k=3, shard_rows=150)
    ).orderBy("query_id", "rank")
    assert [(row.query_id, row.vec_id) for row in result.collect()] == [
        *[(7, key) for key in (8, 10, 11)],
        *[(8, key) for key in (10, 11, 12)],
        *[(10, key) for key in (8, 11, 12)],
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(table, n_rows):
    vectors = table([(key, [1.0, 2.0]) for key in range(n_rows)], VECTOR_SCHEMA)
    result = build_index(vectors).nearest(
        vectors, search=SearchConfig(shard_rows=1, block_queries=1)
    )
    assert result.count() == n_rows * (n_rows - 1)
