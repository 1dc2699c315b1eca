import gzip
import hashlib
import re

import pandas as pd
import pytest

from llm.helpers import generate_text
from spark_explain.llm import warc_records
from spark_explain.llm.queries import warc_round_trip
from spark_explain.llm.warc import WarcWriteConfig, coalesce_ranges, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic data, including a payload that mimics a record boundary and a URL that attempts header injection.
HTML = {
    0: None,
    1: "",
    **dict.fromkeys([2, 3], "x" * 999),
    **dict.fromkeys([4, 5, 6], "é" * 500),
    7: "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    8: generate_text(300_000, 0),
    **dict.fromkeys(range(10, 200), generate_text(400, 1)),
}
URLS = {
    0: None,
    1: "http://example.org/a b\r\nWARC-Type: revisit",
    2: "http://example.org/é",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "with space"


@pytest.fixture(scope="module")
def archive(table, folder):
    rows = [
        (page_id, URLS.get(page_id, f"http://example.org/{page_id}"), html)
        for page_id, html in HTML.items()
    ]
    rows += [rows[4], rows[6], (None, "http://example.org/", "no id")]
    pages_df = table(
        [(*row, "x", 1) for row in rows], f"{PAGE_SCHEMA}, digest string, refers_to int"
    )
    return write_warc(
        pages_df, str(folder), writing=WarcWriteConfig(archive_bytes=20_000)
    )


def test_round_trip_preserves_pages(archive):
    rows = archive.pages(archive.index()).collect()
    assert sorted((row.page_id, row.payload) for row in rows) == [
        (page_id, (HTML[page_id] or "").encode()) for page_id in HTML
    ]
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == {4: 6, 5: 6, **dict.fromkeys(range(10, 199), 199)}
    urls = {row.page_id: row.url for row in rows}
    assert [urls[0], urls[1], urls[2]] == [
        "urn:page:0",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        URLS[2],
    ]


def test_index_points_to_valid_contiguous_records(archive, folder):
    index = archive.index().toPandas().sort_values("offset")
    assert index.archive.nunique() > 2
    record_ids, references = set(), set()
    for filename, entries in index.groupby("archive"):
        data = (folder / filename).read_bytes()
        assert b"WARC-Type: warcinfo" in gzip.decompress(data[: entries.offset.min()])
        assert (entries.offset + entries.length).tolist() == [
            *entries.offset[1:],
            len(data),
        ]
        for entry in entries.itertuples():
            header, block = gzip.decompress(
                data[entry.offset : entry.offset + entry.length]
            ).split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert (
                len(block) == int(fields["Content-Length"]) + 4
                and fields["WARC-Target-URI"] == entry.url
            )
            assert (
                entry.payload_digest
                == hashlib.sha1((HTML[entry.page_id] or "").encode()).hexdigest()
            )
            record_ids.add(fields["WARC-Record-ID"])
            references.add(fields.get("WARC-Refers-To"))
    assert len(record_ids) == len(HTML) and len(references & record_ids) == 2


def test_read_deduplicates_selection_and_ignores_orphan_files(archive, folder):
    (folder / "pages-of-a-lost-task.warc.gz").write_bytes(b"half a file")
    selected_df = archive.index().where("page_id IN (4, 7, 150)")
    assert sorted(
        row.page_id
        for row in archive.read(selected_df.union(selected_df), max_read=500).collect()
    ) == [4, 7, 150]
    assert {
        row.page_id: row.payload.decode()
        for row in archive.pages(selected_df).collect()
    } == {page_id: HTML[page_id] for page_id in (4, 7, 150)}


def test_coalesce_ranges_merges_nearby_ranges():
    ranges = [(0, 10), (0, 10), (10, 10), (25, 10), (41, 5), (46, 200), (246, 1)]
    reads = list(coalesce_ranges(ranges, max_gap=5, max_read=100))
    assert reads == [[(0, 10), (10, 10), (25, 10)], [(41, 5)], [(46, 200)], [(246, 1)]]


def test_decode_raises_on_digest_mismatch():
    record = warc_records.Record(
        1, "urn:page:1", "response", None, "00" * 20, b"payload"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_records.decode(
            warc_records.encode(record, None, "2024-01-01T00:00:00Z", 1)
        )


def test_empty_table(table, tmp_path):
    archive = write_warc(table([], PAGE_SCHEMA), str(tmp_path))
    assert archive.pages(archive.index()).collect() == []


def test_query_returns_metadata_for_every_page(spark, corpus_dir):
    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet")
    response_ids = pages.groupby("html").page_id.transform("max")
    expected = []
    for page_id, payload, response_id in zip(
        pages.page_id, pages.html.str.encode("utf-8"), response_ids
    ):
        type_and_ref = (
            ("revisit", response_id)
            if len(payload) >= 1000 and page_id != response_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(
        row[:5] for row in warc_round_trip(spark, corpus_dir).collect()
    ) == sorted(expected)
