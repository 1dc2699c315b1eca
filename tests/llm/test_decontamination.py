import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from llm.helpers import generate_words, get_executed_plan, generate_text, runs_python
from spark_explain.llm.decontamination import (
    MAX_WINDOW_WORDS,
    MatchConfig,
    decontaminate,
    find_benchmark_items,
)
from spark_explain.llm.queries import benchmark_contamination
from spark_explain.llm.windows import window_fingerprints, with_block_keys
from spark_explain.plans.layout import cut_lineage

ITEM_SCHEMA = "item_id long, text string"


def cosine_similarity(first, second):
    a, b = (
        Counter(" ".join(words[i : i + 5]) for i in range(len(words) - 4))
        for words in (first, second)
    )

    def weighted_dot(left, right):
        return sum(
            len(shingle) ** 2 * count * right[shingle]
            for shingle, count in left.items()
        )

    return weighted_dot(a, b) / math.sqrt(weighted_dot(a, a) * weighted_dot(b, b))


@pytest.mark.parametrize("sizes, step", [([1, 2, 7, 10], 1), ([8, 20, 64], 4)])
def test_window_fingerprints_match_reference_simhash(table, sizes, step):
    rng = random.Random(step)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(80)]
    df = table(
        [(hashes, start) for start in (0, 3, 75)], "hashes array<long>, start int"
    )
    rows = window_fingerprints(df, sizes, step).collect()
    assert len(rows) == 3 * len(sizes)
    for row in rows:
        window = hashes[row.start : row.start + row.size]
        expected = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > row.size
        )
        assert row.fingerprint % 2**64 == expected


def test_codegen_for_largest_windows_stays_below_jit_limit(spark):
    df = spark.range(9).select(
        F.sequence("id", F.lit(99)).alias("hashes"),
        F.col("id").cast("int").alias("start"),
    )
    windows = with_block_keys(
        window_fingerprints(df, range(8, MAX_WINDOW_WORDS + 1, 4), 4), 9
    )
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(
        windows._jdf.queryExecution().executedPlan()
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("radius", [0, 3, 8, 9])
def test_fingerprints_within_hamming_radius_share_a_block_key(table, radius):
    rng = random.Random(radius)
    schema = "pair int, size int, fingerprint long"
    values = [rng.getrandbits(64) for _ in range(1500)]
    flipped = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in values
    ]
    left, right = (
        table([(i, 8, value - 2**63) for i, value in enumerate(side)], schema)
        for side in (values, flipped)
    )
    joined = with_block_keys(left, radius).join(
        with_block_keys(right, radius, neighbours=True), ["pair", "key"]
    )
    assert joined.select("pair").distinct().count() == len(values)


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames passed to cut_lineage, since their plans do not appear in the result's plan."""
    captured_dfs = []

    def capture_and_cut_lineage(df):
        captured_dfs.append(df)
        return cut_lineage(df)

    monkeypatch.setattr(
        "spark_explain.llm.decontamination.cut_lineage", capture_and_cut_lineage
    )
    return captured_dfs


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(shingles_per_pass=150), MatchConfig(radius=9, windows_per_pass=30)],
)
def test_finds_verbatim_copies_of_any_length_at_any_offset(table, stored, matching):
    items = {
        length: generate_text(length, length)
        for length in (5, 6, 11, 12, 13, 14, 15, 37, 68, 69, 300)
    }
    docs, expected = [], set()
    for length, item in items.items():
        for offset in range(6):
            reformatted = item.upper().replace(" ", ",\n ")
            docs.append(
                (
                    len(docs),
                    f"{generate_text(offset, 'before')} {reformatted} {generate_text(offset % 3, 'after')}",
                )
            )
            expected.add((docs[-1][0], length, offset, length, 1.0))
    matches = find_benchmark_items(
        table(docs), table(list(items.items()), ITEM_SCHEMA), matching=matching
    )
    assert not any(map(runs_python, [*stored, matches]))
    assert sorted(map(tuple, matches.collect())) == sorted(expected)


def test_edited_copies_are_verified_by_weighted_cosine(table):
    items = [generate_words(60, item_id) for item_id in range(40)]
    passages = [[*item[:30], "swapped", *item[31:]] for item in items]
    # Swapping adjacent 10-word blocks preserves most bigrams, and thus the fingerprint, but breaks the shingles.
    passages += [
        [word for i in (10, 0, 30, 20, 50, 40) for word in item[i : i + 10]]
        for item in items
    ]
    docs = [
        (i, " ".join([generate_text(i, "lead"), *passage, generate_text(9, "end")]))
        for i, passage in enumerate(passages)
    ]
    benchmark = table(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEM_SCHEMA
    )
    matches = find_benchmark_items(table(docs), benchmark).collect()
    assert len(matches) >= 38
    for row in matches:
        assert row.doc_id == row.item_id and row.n_words == 60 and row.similarity > 0.85
        matched_words = docs[row.doc_id][1].split()[
            row.first_word : row.first_word + row.n_words
        ]
        assert row.similarity == pytest.approx(
            cosine_similarity(matched_words, items[row.item_id])
        )


def test_finds_all_copies_meeting_similarity_threshold(table):
    # Synthetic edited copies. Every fifth item is repetitive, and every third starts with a shared prefix.
    rng = random.Random(0)
    items = []
    docs = []
    expected = {}
    for item_id in range(400):
        item = generate_words(rng.randint(25, 60), item_id)
        item = item if item_id % 5 else (item[:9] * 7)[: len(item)]
        item = item if item_id % 3 else [*generate_words(12, "opening"), *item[12:]]
        edited = list(item)
        edit_pos = rng.randrange(len(item))
        edited[edit_pos : edit_pos + rng.randint(0, 3)] = generate_words(
            rng.randint(0, 3), f"edit {item_id}"
        )
        prefix, suffix = (
            generate_words(rng.choice([0, 3, 41, 70]), f"{side} {item_id}")
            for side in ("lead", "end")
        )
        words = [
            *prefix,
            *(edited if item_id % 7 else item[: len(item) * 85 // 100]),
            *suffix,
        ]
        scores = [
            cosine_similarity(words[start : start + len(item)], item)
            for start in range(len(words) - 4)
        ]
        if max(scores) >= 0.8:
            best_start = scores.index(max(scores))
            expected[item_id, item_id] = (
                best_start,
                min(len(item), len(words) - best_start),
                max(scores),
            )
        items.append((item_id, " ".join(item)))
        docs.append((item_id, " ".join(words)))
    assert sum(
        similarity < 0.9 for _, _, similarity in expected.values()
    ) > 150 and len(expected) < len(docs)
    matches = {
        row[:2]: row[2:]
        for row in find_benchmark_items(
            table(docs), table(items, ITEM_SCHEMA)
        ).collect()
    }
    assert len(matches) == len(expected)
    assert matches == {pair: pytest.approx(match) for pair, match in expected.items()}


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=9)])
def test_finds_long_item_with_missing_prefix(table, matching):
    # Synthetic copies, each missing the first 15% of its benchmark item.
    items = {length: generate_words(length, length) for length in range(100, 129)}
    docs = {
        key: [*generate_words(key, "lead"), *item[key * 15 // 100 :]]
        for key, item in items.items()
    }
    assert all(
        cosine_similarity(docs[key][-key:], item) >= 0.8 for key, item in items.items()
    )
    doc_rows, item_rows = (
        [(key, " ".join(words)) for key, words in side.items()]
        for side in (docs, items)
    )
    matches = find_benchmark_items(
        table(doc_rows), table(item_rows, ITEM_SCHEMA), matching=matching
    ).collect()
    assert len(matches) == len(items)
    assert {row[:2] for row in matches} == {(key, key) for key in items}


def test_very_long_item_is_verified_over_its_full_length(table):
    item = generate_words(12_000, "item")
    edited = [*item[:11_000], *generate_words(1000, "ending")]
    docs = table([(1, " ".join(["before", *edited])), (2, " ".join(item[:6000]))])
    (match,) = find_benchmark_items(
        docs, table([(7, " ".join(item))], ITEM_SCHEMA)
    ).collect()
    assert match == (1, 7, 1, 12_000, pytest.approx(cosine_similarity(edited, item)))


def test_hot_key_is_salted_when_benchmark_is_too_large_to_broadcast(table, monkeypatch):
    monkeypatch.setattr("spark_explain.plans.lookup.MAX_BROADCAST_BYTES", 0)
    hot = generate_text(20, "hot")
    rare = generate_text(20, "rare")
    docs = table(
        [
            (key, f"{generate_text(key, key)} {hot if key else rare}")
            for key in range(40)
        ]
    )
    matches = find_benchmark_items(
        docs, table([(1, hot), (2, hot), (3, rare)], ITEM_SCHEMA)
    )
    assert "_salt" in get_executed_plan(matches)
    expected = [
        (key, item, key, 20, 1.0)
        for key in range(40)
        for item in ((1, 2) if key else (3,))
    ]
    assert sorted(map(tuple, matches.collect())) == expected


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=9)])
def test_finds_short_items_and_items_without_whitespace(table, matching):
    # Synthetic questions and documents.
    cases = [
        ("Floccinaucinihilipilification", "FLOCCINAUCINIHILIPILIFICATION!", 0, 1),
        ("Who founded Zorbia?", "Quiz: who founded zorbia, and when?", 1, 3),
        ("Name Zorbia's capital", "First, name Zorbia's capital", 1, 4),
        ("哪一条河最长，为什么？", "老师问哪一条河最长为什么呢", 3, 9),
        ("コーヒーはどこですか", "Q1コーヒーはどこですかと聞いた", 1, 10),
        ("แมวกินปลา", "เขาแมวกินปลามาก", 3, 8),
    ]
    docs = table(
        [
            *((key, case[1]) for key, case in enumerate(cases)),
            (9, "Who founded new Zorbia? Name Zorbia's"),
        ]
    )
    benchmark = table([(key, case[0]) for key, case in enumerate(cases)], ITEM_SCHEMA)
    matches = find_benchmark_items(docs, benchmark, matching=matching).collect()
    assert sorted(map(tuple, matches)) == [
        (key, key, *case[2:], 1.0) for key, case in enumerate(cases)
    ]


def test_handles_edge_case_rows(table):
    item = generate_text(30, "item")
    benchmark = table(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
        ITEM_SCHEMA,
    )
    texts = [
        None,
        "",
        "too short",
        item[: len(item) // 2],
        f"{generate_text(60_000, 'long')} {item}",
        f"{item} {item}",
    ]
    rows = [
        (key, text, 0, "x")
        for key, text in [*enumerate(texts), (5, texts[5]), (1, ""), (None, item)]
    ]
    docs = table(rows, "doc_id long, text string, item_id int, words string")
    matches = (
        find_benchmark_items(docs, benchmark)
        .select("doc_id", "item_id", "first_word")
        .collect()
    )
    assert Counter(map(tuple, matches)) == Counter(
        [(4, 1, 60_000), (4, None, 60_000), (5, 1, 0), (5, None, 0)]
    )
    decontaminated = decontaminate(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in decontaminated.collect()) == [0, 1, 1, 2, 3]


def test_empty_tables(table):
    assert (
        find_benchmark_items(
            table([]), table([(1, generate_text(13, 0))], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            table([(1, generate_text(20, 0))]), table([], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, corpus_dir):
    def normalize(texts):
        return [
            " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]) for text in texts
        ]

    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    items = normalize(pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text)
    expected = {
        key: sum(item in text for item in items)
        for key, text in zip(docs.doc_id, normalize(docs.text))
    }
    rows = benchmark_contamination(spark, corpus_dir).collect()
    assert any(expected.values()) and len(rows) == len(docs)
    assert {row.doc_id: row.n_items for row in rows} == expected
    assert all(
        row.contaminated == (row.item_id is not None) == (row.n_items > 0)
        for row in rows
    )
