from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from llm.helpers import generate_text
from spark_explain.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_sources,
    plan_mix,
    allocate_sainte_lague,
)
from spark_explain.llm.queries import source_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(
    {"hot": 1, "rare": 3, None: 2},
    total_share=1.2,
    max_epochs=2,
    block_tokens=8,
    shard_blocks=50,
)


def reference_apportionment(weights, limits, n_blocks):
    allocated = [0] * len(weights)
    for _ in range(n_blocks):
        eligible = [
            i for i in range(len(weights)) if allocated[i] < limits[i] and weights[i]
        ]
        allocated[
            max(
                eligible,
                key=lambda i: (Fraction(weights[i]) / (2 * allocated[i] + 1), -i),
            )
        ] += 1
    return allocated


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 20)), min_size=1, max_size=6),
    st.integers(0, 60),
)
def test_sainte_lague_allocation_matches_reference(sources, n_blocks):
    weights, limits = map(list, zip(*sources))
    n_blocks = min(n_blocks, sum(limit for weight, limit in sources if weight))
    assert allocate_sainte_lague(
        np.array(weights, float), np.array(limits), n_blocks
    ).tolist() == reference_apportionment(weights, limits, n_blocks)


def test_redistributes_excess_until_targets_are_within_caps():
    weights = np.array([3.0, 1, 2, 0])
    assert allocate_capped_targets(
        weights, np.array([10.0, 500, 50, 9]), 120
    ).tolist() == [10, 60, 50, 0]
    assert allocate_capped_targets(weights, np.array([1.0, 0, 3, 9]), 120).tolist() == [
        1,
        0,
        3,
        0,
    ]


def test_query_meets_per_source_token_targets(spark, corpus_dir):
    docs = (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    rows = source_mix(spark, corpus_dir).toPandas().set_index("doc_id").sort_index()
    assert rows["size"].tolist() == docs.text.str.count(r"[^\x20\x09-\x0D]+").tolist()
    assert rows.taken.between(0, 2 * rows["size"]).all()
    sources = rows.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    weights = np.resize([3, 1, 2], len(sources))
    scale = (sources.target / weights).max()
    assert sources.target.tolist() == pytest.approx(
        np.minimum(scale * weights, 2 * sources["size"]).tolist()
    )
    assert ((sources.taken - sources.target).abs() <= 32).all()


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 5 + ["rare", None, "unlisted"]
    regular_rows = [
        (key, generate_text(key % 37, key), sources[key % 8]) for key in range(240)
    ]
    edge_cases = [
        (300, None, "hot"),
        (301, " \n", "blank"),
        (302, generate_text(6000, 0), "hot"),
        (None, "no id", "hot"),
    ]
    return [*regular_rows, *edge_cases, regular_rows[5], (13, "shorter copy", "hot")]


def test_shards_meet_quotas_without_repeating_tokens_within_an_epoch(
    table, rows, many_slices
):
    mix = plan_mix(table(rows, DOCUMENT_SCHEMA), RECIPE)
    docs = {row.doc_id: row for row in mix.documents.collect()}
    assert len(docs) == mix.documents.count() == 243
    assert (docs[300].size, docs[13].size, docs[13].source, docs[7].target) == (
        0,
        13,
        "rare",
        0,
    )

    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas.collect()}
    sample_docs = [docs[0], docs[5], docs[6]]
    weights = [doc.target for doc in sample_docs]
    limits = [2 * doc.source_size // 8 for doc in sample_docs]
    for last_shard in (0, 1, 7):
        cumulative_blocks = [
            sum(quotas.get((shard, doc.source), 0) for shard in range(last_shard + 1))
            for doc in sample_docs
        ]
        assert cumulative_blocks == reference_apportionment(
            weights, limits, 50 * (last_shard + 1)
        )

    allocated_tokens = Counter()
    token_counts = Counter()
    for piece in mix.pieces.collect():
        allocated_tokens[piece.shard, docs[piece.doc_id].source] += piece.n_tokens
        token_counts.update(
            (piece.doc_id, piece.epoch, piece.first_token + i)
            for i in range(piece.n_tokens)
        )
    assert allocated_tokens == {
        shard_source: 8 * blocks for shard_source, blocks in quotas.items()
    }
    assert set(token_counts.values()) == {1}
    assert all(
        epoch < 2 and pos < docs[key].size and (key, 0, pos) in token_counts
        for key, epoch, pos in token_counts
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(table, rows):
    def collect_pieces(docs, config):
        return sorted(plan_mix(docs, config).pieces.collect())

    baseline = collect_pieces(table(rows, DOCUMENT_SCHEMA), RECIPE)
    assert baseline == collect_pieces(
        table(rows[::-1], DOCUMENT_SCHEMA).repartition(7), RECIPE
    )
    assert baseline != collect_pieces(
        table(rows, DOCUMENT_SCHEMA), replace(RECIPE, seed=1)
    )


def test_mixed_rows_match_planned_token_ranges(table, rows):
    docs = table(
        [(*row, "clash", 1) for row in rows],
        f"{DOCUMENT_SCHEMA}, Shard string, size int",
    )
    mixed = mix_sources(docs, RECIPE)
    assert mixed.columns == [
        "doc_id",
        "text",
        "source",
        "size",
        "shard",
        "epoch",
        "first_token",
        "n_tokens",
    ]
    texts = {key: text for key, text, _ in rows[:-1]}
    mixed_rows = mixed.collect()
    assert sorted((row.doc_id, *row[-4:]) for row in mixed_rows) == sorted(
        plan_mix(docs, RECIPE).pieces.collect()
    )
    for row in mixed_rows:
        assert (
            row.text.split()
            == texts[row.doc_id].split()[
                row.first_token : row.first_token + row.n_tokens
            ]
        )


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_tokens(table, docs):
    assert mix_sources(table(docs, DOCUMENT_SCHEMA), RECIPE).collect() == []
