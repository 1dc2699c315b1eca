import re

import pandas as pd
import pytest

from llm.helpers import generate_text
from spark_explain.llm.license_templates import NOTICES, LicenseTemplate
from spark_explain.llm.licenses import scan_licenses
from spark_explain.llm.queries import license_labels

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_base_columns(text):
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def check_query(spark, data_dir):
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .dropna(subset="doc_id")
        .set_index("doc_id")
        .text
    )
    rows = license_labels(spark, data_dir).collect()
    assert len(rows) == texts.index.nunique()
    assert {row.doc_id: row[1:6] for row in rows} == {
        key: compute_expected_base_columns(text) for key, text in texts.items()
    }
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    return {row.doc_id: row.labels for row in rows}


def test_query_matches_brute_force(spark, corpus_dir):
    labels = set(check_query(spark, corpus_dir).values())
    assert labels == {"", "mit", "apache", "gpl", "cc-by-nc", "all-rights-reserved"}


def test_query_handles_edge_case_rows(spark, table, tmp_path):
    texts = [
        None,
        "",
        "?!",
        "MIT_LICENSE mit license mit\nlicense",
        "émit license, mit licenses, general public",
        "GNU Lesser General Public License or Apache-License",
        f"{generate_text(50_000, 0)} mit license",
        "mit",
    ]
    rows = [
        (key, text, "x", 1)
        for key, text in [*enumerate(texts), (3, texts[3]), (None, "mit license")]
    ]
    table(rows, "doc_id long, text string, words string, position int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert check_query(spark, str(tmp_path))[5] == "apache,gpl,lgpl"


def test_edited_notices_are_merged_across_diagonals_and_verified(table):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = tokenize(notice.text)
    length = len(words)
    texts = {
        0: ["lead", *words],
        1: [*words[:20], "two", "more", *words[20:40], *words[43:]],
        2: words + words,
        3: words[: length // 2],
        4: [
            word
            for i in range(0, length, 8)
            for word in words[i + 4 : i + 8] + words[i : i + 4]
        ],
        5: [*words[:35], generate_text(40, 0), *words[35:]],
    }
    spans = scan_licenses(
        table([(key, " ".join(text)) for key, text in texts.items()]),
        templates=[notice],
    ).spans
    assert sorted(
        map(tuple, spans.select("doc_id", "first_word", "last_word", "score").collect())
    ) == [
        (0, 1, length, 1.0),
        (1, 0, length - 2, (length - 3) / length),
        (2, 0, length - 1, 1.0),
        (2, length, 2 * length - 1, 1.0),
    ]


def test_every_notice_is_recognised(table):
    spans = scan_licenses(
        table([(i, notice.text) for i, notice in enumerate(NOTICES)])
    ).spans.collect()
    assert {(row.doc_id, row.label) for row in spans} == {
        (i, notice.label) for i, notice in enumerate(NOTICES)
    }


def test_empty_table_and_empty_template(table):
    scan = scan_licenses(table([]))
    assert scan.documents.collect() == scan.spans.collect() == []
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(table([]), templates=[LicenseTemplate("none", "...")])
