"""Indexed WARC archives: filter records in the index, then read only their byte ranges.

Tasks write ``.warc.gz`` files and a Parquet index with each record's archive, offset, length, URL and digest.
Every task attempt uses unique file names, and readers rely on the index that Spark commits, so orphaned files from a
lost executor are never read. The folder must be accessible to both Spark and PyArrow on every executor.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spark_explain.functions.columns import col
from spark_explain.llm import warc_records
from spark_explain.llm.ids import deduplicate_by_id, materialize_for_join
from spark_explain.llm.texts import to_utf8_bytes
from spark_explain.llm.warc_records import RESPONSE, REVISIT, Record
from spark_explain.plans.batches import Batches
from spark_explain.plans.layout import cut_lineage, shuffle_partitions

INDEX_BATCH_ROWS = 4096

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

ByteRange = tuple[int, int]


@dataclass(frozen=True)
class WarcWriteConfig:
    """Write options. Files roll over at ``archive_bytes``. Records are timestamped with ``date`` (default: now)."""

    min_revisit_bytes: int = 1000
    archive_bytes: int = 1 << 30
    compression_level: int = 3
    date: datetime | None = None


@dataclass(frozen=True)
class WarcArchive:
    """Reader for the WARC files and index stored in ``folder``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Load the index: one row per record with its metadata, ``archive``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_ENTRY_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self, entries: DataFrame, max_gap: int = 64 << 10, max_read: int = 4 << 20
    ) -> DataFrame:
        """Read the distinct records referenced by the index ``entries``, verifying lengths and digests.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``, which is
        null for revisits. Sorted ranges up to ``max_gap`` apart are fetched in one read of up to ``max_read`` bytes.
        Archives are partitioned into stripes of that size, so large files are read in parallel.
        """
        uri = _resolve_arrow_uri(self.spark, self.folder)

        def read_partition(batches: Batches) -> Batches:
            filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
            for archive, rows in groupby(_rows(batches), itemgetter(0)):
                with filesystem.open_input_file(f"{root}/{archive}") as file:
                    for ranges in coalesce_ranges(
                        (row[1:] for row in rows), max_gap, max_read
                    ):
                        start = ranges[0][0]
                        data = memoryview(file.read_at(sum(ranges[-1]) - start, start))
                        members = (
                            data[offset - start : offset - start + length]
                            for offset, length in ranges
                        )
                        yield _to_record_batch(
                            list(map(warc_records.decode, members)), _RECORD_SCHEMA
                        )

        locations = entries.select("archive", "offset", "length").dropna()
        # Set the partition count explicitly: entries are far smaller than their records, so Spark would coalesce them.
        striped = locations.repartition(
            shuffle_partitions(locations), "archive", F.expr(f"offset div {max_read}")
        )
        return striped.sortWithinPartitions("archive", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, entries: DataFrame) -> DataFrame:
        """Like :meth:`read`, but resolve revisit payloads, reading each original response once for all its revisits."""
        entries = cut_lineage(entries.select(*_INDEX_ENTRY_SCHEMA.names))
        revisits = entries.where(col("record_type") == REVISIT)
        original_ids = revisits.select(col("refers_to").alias("page_id")).distinct()
        originals = self.read(self.index().join(original_ids, "page_id", "left_semi"))
        payloads = originals.select(
            col("page_id").alias("refers_to"), "payload_digest", "payload"
        )
        resolved = (
            self.read(revisits)
            .drop("payload")
            .join(payloads.hint("merge"), ["refers_to", "payload_digest"])
        )
        return self.read(entries.where(col("record_type") == RESPONSE)).unionByName(
            resolved
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    writing: WarcWriteConfig = WarcWriteConfig(),
) -> WarcArchive:
    """Write one record per page to ``folder``, which must not already contain an index.

    Identical payloads of at least ``min_revisit_bytes`` are stored once, under the largest id; the other pages become
    revisits. A null ``html`` becomes an empty payload, and a null URL becomes ``urn:page:<id>``. Rows are deduplicated
    by id, keeping the greatest digest and URL, and null ids are dropped. Empty input produces an empty index.
    """
    df = pages.select(
        col(key).cast("long").alias("page_id"),
        col(url).alias("url"),
        to_utf8_bytes(html).alias("payload"),
    )
    df = df.withColumn("digest", F.sha1("payload"))
    df = deduplicate_by_id(
        df, "page_id", lambda row: [row["digest"].desc(), row["url"].desc()]
    )
    revisits = materialize_for_join(_find_revisits(df, writing.min_revisit_bytes))
    records = df.join(revisits, "page_id", "left").selectExpr(
        "page_id",
        "url",
        "refers_to",
        "original_url",
        "digest",
        "IF(refers_to IS NULL, payload, NULL) AS payload",
    )
    uri = _resolve_arrow_uri(pages.sparkSession, folder)
    date = (
        (writing.date or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        entries = _write_archives(_rows(batches), uri, date, writing)
        while entry_batch := list(islice(entries, INDEX_BATCH_ROWS)):
            yield _to_record_batch(entry_batch, _INDEX_ENTRY_SCHEMA)

    records.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return WarcArchive(pages.sparkSession, folder)


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Deduplicate sorted ``(offset, length)`` ranges and group them into reads."""
    group: list[ByteRange] = []
    for (offset, length), _ in groupby(ranges):
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their originals. Both join sides are materialised so Spark can split skewed digests."""
    metadata = df.select("page_id", "url", "digest", F.length("payload").alias("size"))
    pages = cut_lineage(metadata.where(col("size") >= min_bytes))
    original = F.max(
        F.struct(col("page_id").alias("refers_to"), col("url").alias("original_url"))
    ).alias("last")
    duplicate_groups = (
        pages.groupBy("digest", "size")
        .agg(original, F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    responses = cut_lineage(duplicate_groups.select("digest", "size", "last.*"))
    revisits = pages.join(responses, ["digest", "size"]).where("page_id != refers_to")
    return revisits.select("page_id", "refers_to", "original_url")


def _write_archives(
    rows: Iterator[tuple], uri: str, date: str, writing: WarcWriteConfig
) -> Iterator[tuple]:
    """Write one task's records and yield their index entries."""
    for first_row in rows:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(warc_records.encode_warcinfo(file_name, date))
            for page_id, url, refers_to, original_url, digest, payload in chain(
                [first_row], rows
            ):
                record_type = RESPONSE if refers_to is None else REVISIT
                record = Record(
                    page_id,
                    warc_records.target_uri(page_id, url),
                    record_type,
                    refers_to,
                    digest,
                    payload,
                )
                length = archive.write(
                    warc_records.encode(
                        record, original_url, date, writing.compression_level
                    )
                )
                yield *record[:-1], file_name, offset, length
                offset += length
                if offset >= writing.archive_bytes:
                    break


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Qualify ``folder`` using Spark's Hadoop config, so a path without a scheme is not assumed executor-local."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub(r"^s3a:", "s3:", qualified.toUri().toASCIIString())


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(cell.as_py() for cell in row)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, dtype) for column, dtype in zip(zip(*rows), schema.types)],
        schema=schema,
    )
