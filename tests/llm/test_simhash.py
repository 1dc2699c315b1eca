import random
import re
from itertools import combinations

import pandas as pd
import pytest
import xxhash

from llm.helpers import generate_words, generate_text
from spark_explain.llm.components import connected_components
from spark_explain.llm.queries import simhash_components
from spark_explain.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return {
        doc_id: (fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    }


def test_query_matches_brute_force(spark, corpus_dir):
    texts = pd.read_parquet(f"{corpus_dir}/documents.parquet").set_index("doc_id").text
    expected = {
        doc_id: (f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in expected_groups(texts).items()
    }
    rows = simhash_components(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == expected


def test_near_duplicates_with_edge_case_texts_and_incremental_edits(table):
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \t\n",
                "One",
                "one",
                "É é x",
                "a\x1fb  c",
                "a b c d",
                generate_text(70_000, 0),
            ]
        )
    )
    words = generate_words(1500, 1)
    for step in range(40):
        words[step * 30] = "edited"
        texts[100 - step] = " ".join(words)
    rows = [
        (doc_id, text, "clash", 7)
        for doc_id, text in [*texts.items(), (3, "One"), (None, "no id")]
    ]
    actual = find_near_duplicates(
        table(rows, "doc_id long, text string, fingerprint string, node int")
    ).collect()
    assert len(actual) == len(texts)
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == expected_groups(texts)
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def make_clustered_fingerprints(seed):
    rng, fingerprints = random.Random(seed), set()
    for size in (300, 40, 5, 5, 5):
        centre, variable_bits = rng.getrandbits(64), [
            0,
            31,
            32,
            63,
            *rng.sample(range(64), 12),
        ]
        for _ in range(size):
            fingerprints.add(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6))}
                )
            )
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 5])
def test_fingerprint_edges_match_pairs_within_hamming_distance(table, max_distance):
    fingerprints = make_clustered_fingerprints(max_distance)
    edges = find_fingerprint_edges(
        table([(value,) for value in fingerprints], "value long"), max_distance
    ).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
    assert set(map(frozenset, edges)) == expected


@pytest.mark.parametrize("crowd", [1, 4])
def test_oversized_buckets_preserve_connected_components(table, crowd):
    fingerprints = make_clustered_fingerprints(crowd)
    edges = find_fingerprint_edges(
        table([(value,) for value in fingerprints], "value long"), 2, crowd
    ).collect()
    expected = [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2]
    assert all(distance(*pair) <= 2 for pair in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(900, leaf) for leaf in range(200, 500)]
        + [(-5, -5), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(edges, "a long, b long")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_component(table):
    rows = [(doc_id, "a third of all rows", "x") for doc_id in range(10, 400)]
    rows += [
        (5, None, "y"),
        (6, "", "z"),
        (7, "twice", None),
        (7, "twice", None),
        (None, "no id", "w"),
    ]
    docs_df = table(rows, "id long, body string, row string")
    deduped_df = drop_near_duplicates(docs_df, "id", "body")
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, deduped_df.collect())) == [
        (5, None, "y"),
        (7, "twice", None),
        (10, "a third of all rows", "x"),
    ]


def test_empty_table(table):
    assert find_near_duplicates(table([])).collect() == []
