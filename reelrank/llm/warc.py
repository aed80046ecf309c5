"""Write web pages as WARC archives, and read archives back with recovery from corruption.

Reads and writes use Spark's built-in file sources, so they work on any storage the session can access, and output
from a task on a lost executor is never committed. Only archives too large for memory are streamed through PyArrow.
"""

from __future__ import annotations

import hashlib
import logging
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.grouping import with_group_aggregates
from reelrank.llm.warc_records import (
    GZIP_WINDOW,
    CorruptRange,
    RecordLimits,
    Record,
    Source,
    make_bytes_source,
    record_bytes,
    recover_records,
)
from reelrank.runtime import materialize
from reelrank.sources import files

T = TypeVar("T")

_ENTRIES_SCHEMA = """
    archive string, offset long, length long, damage string, record_type string, record_id string, url string,
    page_id string, refers_to string, payload_bytes long, payload_digest string, payload binary
"""
_BATCH_BYTES = 2**22
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**26,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. A null ``html`` is an empty payload, a null ``url`` is
    written as ``about:blank``, and a page with a null id is always a response. Duplicate rows produce duplicate
    records, and empty input produces none. Archives roll over once they reach ``archive_bytes``; with ``compress``,
    each record is its own gzip member. Pages are never split across records. Other columns are ignored, so their
    names cannot conflict.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_record(record: bytes) -> bytes:
        return zlib.compress(record, wbits=GZIP_WINDOW) if compress else record

    # Each archive is one row of Spark's text sink, which appends a separator to every row. Use the archive's own
    # last byte as the separator: the end of a blank line, or of the size field of a final, empty gzip member.
    trailer = encode_record(b"")
    separator = trailer[-1:] or b"\n"

    def build_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            encode_record(_build_page_record(page, date))
            for batch in batches
            for page in batch.to_pylist()
        )
        for members in _batch_by_size(archive_bytes, entries, len):
            content = b"".join(
                [
                    encode_record(_build_warcinfo_record(members[0], date)),
                    *members,
                    trailer,
                ]
            )
            yield pa.record_batch({"content": [content.removesuffix(separator)]})

    contents = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        build_archives, "content binary"
    )
    writer = contents.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=separator.decode())

    spark = pages.sparkSession
    extension = ".warc.gz" if compress else ".warc"
    for name in files.list_child_names(spark, output_dir):
        if name.endswith(".txt"):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{extension}",
            )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its digest and, for revisits, the ``original`` page.

    Duplicates are detected using only the digests. Payloads are shuffled by page if at all, never by content alone.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8(
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    )
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    eligible_pages = hashed_pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    first_page = F.min(F.struct("page_id", "url"))
    with_originals = with_group_aggregates(
        materialize(eligible_pages.drop("payload")),
        "digest",
        "page_id",
        original=first_page,
    )
    revisits = (
        with_originals.where(F.col("page_id") > F.col("original.page_id"))
        .drop("url")
        .distinct()
    )
    return hashed_pages.join(materialize(revisits), ["page_id", "digest"], "left")


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts)).urn}>"


def _build_warcinfo_record(first_entry: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(hashlib.sha256(first_entry).hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return record_bytes(
        fields, b"software: reelrank\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return record_bytes(fields, header if original else header + payload)


def _batch_by_size(
    target_size: int, items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group ``items`` into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _make_stream_source(uri: str) -> Source:
    def read_chunks(offset: int) -> Iterator[bytes]:
        filesystem, path = FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
        with filesystem.open_input_file(path) as stream:
            stream.seek(offset)
            yield from iter(lambda: stream.read(4 * _BATCH_BYTES), b"")

    return read_chunks


def scan_archives(
    spark: SparkSession,
    input_dir: str,
    payloads: bool = True,
    whole_file_bytes: int = 2**27,
    limits: RecordLimits = RecordLimits(),
) -> DataFrame:
    """Return one row per valid record or corrupt range in the ``*.warc`` and ``*.warc.gz`` files under ``input_dir``.

    Every row has ``archive``, ``offset`` and ``length``; ``damage`` names the corruption and is null for valid records.
    A revisit has an empty ``payload``, but the size and digest of the original. Missing fields are null. A task reads
    one archive at a time: in full up to ``whole_file_bytes``, and streamed in chunks above that, with the same result.
    """
    schema = StructType.fromDDL(_ENTRIES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {
                "archive": uri,
                **(
                    vars(entry)
                    if isinstance(entry, CorruptRange)
                    else _record_to_row(entry, payloads)
                ),
            }
            for batch in batches
            for uri, content in zip(batch["file_path"].to_pylist(), batch["content"])
            for entry in recover_records(
                (
                    make_bytes_source(content.as_py())
                    if content.is_valid
                    else _make_stream_source(uri)
                ),
                limits,
            )
        )
        for row_batch in _batch_by_size(_BATCH_BYTES, rows, _row_bytes):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = reader.load(input_dir)
    is_small = F.col("length") <= whole_file_bytes
    small_files = archives.where(is_small).select("_metadata.file_path", "content")
    large_files = archives.where(~is_small).select("_metadata.file_path")
    entries = small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse_archives, schema
    )
    entries = entries.withColumns(
        {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    )
    return entries if payloads else entries.drop("payload")


def _row_bytes(row: dict) -> int:
    """Estimate a row's size in memory. Its ``length`` is unsuitable, since it may span a whole archive."""
    return 1000 + sum(
        len(row.get(name) or "") for name in ("payload", "url", "record_id")
    )


def _record_to_row(record: Record, include_payload: bool) -> dict:
    fields = record.fields
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(record.http_header)
        digest = re.fullmatch(
            r"sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
        )
        size = length_match and int(length_match[1])
        digest = digest and digest[1]
    else:
        size = len(record.payload)
        digest = hashlib.sha256(record.payload).hexdigest()
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("warc-page-id"),
        "refers_to": fields.get("warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": record.payload if include_payload else None,
    }


def read_archives(
    spark: SparkSession,
    input_dir: str,
    quarantine_dir: str,
    payloads: bool = True,
    limits: RecordLimits = RecordLimits(),
) -> DataFrame:
    """Return valid records from ``scan_archives``, appending corrupt ranges to a Parquet log in ``quarantine_dir``."""
    entries = materialize(scan_archives(spark, input_dir, payloads, limits=limits))
    corrupt_ranges = entries.where(F.col("damage").isNotNull()).select(
        "archive", "offset", "length", "damage"
    )
    corrupt_ranges.write.mode("append").parquet(quarantine_dir)
    n_ranges, n_bytes = corrupt_ranges.agg(F.count("*"), F.sum("length")).first()
    if n_ranges:
        logging.getLogger(__name__).warning(
            "%d gaps of %d bytes are listed in %s.", n_ranges, n_bytes, quarantine_dir
        )
    return entries.where(F.col("damage").isNull()).drop("damage")
