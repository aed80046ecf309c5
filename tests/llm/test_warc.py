"""These tests use synthetic pages and intentionally corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import warc
from reelrank.llm.tables import SCHEMAS
from reelrank.llm.warc_records import (
    CorruptRange,
    RecordLimits,
    Record,
    make_bytes_source,
    record_bytes,
    recover_records,
)
from reelrank.runtime import create_literal_df
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_rows_equal


def record(number: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return record_bytes(fields, prose(number, 30).encode() if block is None else block)


def pages(spark, rows):
    return with_conflicting_columns(create_literal_df(spark, rows, SCHEMAS["pages"]))


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compress):
    duplicate_html = "é" * 50
    nested_record = record(1).decode()
    rows = [
        (7, "http://a/\r\nWARC-Type: x", duplicate_html),
        (3, None, duplicate_html),
        (9, "", duplicate_html),
        (9, "", duplicate_html),
    ]
    rows += [
        (None, "u", duplicate_html),
        (10, "u", "x" * 99),
        (11, "u", "x" * 99),
        (12, "u", nested_record),
    ]
    rows += [
        (20 + number, "http://é/ x", text)
        for number, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)])
    ]
    warc.write_archives(
        pages(spark, rows), str(tmp_path / "a"), archive_bytes=1000, compress=compress
    )

    records_df = warc.read_archives(
        spark, str(tmp_path / "a"), str(tmp_path / "gaps")
    ).where("record_type != 'warcinfo'")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", 3, b"") if page_id in (7, 9) else ("response", None, payload)
        )
        expected.append((page_id, len(payload), sha256(payload), *stored_fields))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(records_df.select(*columns), expected)
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()
    contents = [
        path.read_bytes()
        for path in (tmp_path / "a").glob(
            "part-*.warc.gz" if compress else "part-*.warc"
        )
    ]
    assert len(contents) > 1
    for content in map(gzip.decompress if compress else bytes, contents):
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        ) and content.endswith(b"\r\n\r\n")


def test_recovers_records_after_corruption_and_logs_corrupt_ranges(
    spark, tmp_path, caplog
):
    members = [gzip.compress(record(number)) for number in range(4)]
    corrupt_member = members[1][:-6] + bytes([members[1][-6] ^ 1]) + members[1][-5:]
    corrupt_record = record(5).replace(b".\r\n\r\n", b"!\r\n\r\n")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        members[0] + corrupt_member + members[2] + members[3][:40]
    )
    (tmp_path / "in/b.warc").write_bytes(
        b"junk" + record(4) + corrupt_record + record(6)
    )
    (tmp_path / "in/empty.warc").touch()

    records_df = warc.read_archives(spark, str(tmp_path / "in"), str(tmp_path / "gaps"))
    assert_rows_equal(
        records_df.select("record_id"),
        [(f"<urn:test:{number}>",) for number in (0, 2, 4, 6)],
    )
    expected_ranges = [
        (len(members[0]), len(corrupt_member), "corrupt gzip member"),
        (sum(map(len, members[:3])), 40, "truncated gzip member"),
        (0, 4, "no version line"),
        (4 + len(record(4)), len(corrupt_record), "wrong block digest"),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gaps")).drop("archive"), expected_ranges
    )
    assert "4 gaps" in caplog.text
    assert_rows_equal(
        *(
            warc.scan_archives(spark, str(tmp_path / "in"), whole_file_bytes=size)
            for size in (0, 2**20)
        )
    )


def test_records_and_corrupt_ranges_can_span_multiple_chunks():
    long_record = record(1, prose(1, 5000).encode())
    for junk_length in range(2000, 2100):
        parts = [long_record, b"?" * junk_length, record(2), gzip.compress(long_record)]
        data = b"".join(parts)
        results = recover_records(
            make_bytes_source(data, 100), RecordLimits(header_bytes=300)
        )
        assert [item.length for item in results] == list(map(len, parts))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.booleans(), st.integers(0, 2500), st.integers(0, 700), st.binary(max_size=20))
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    compress, start, length, inserted
):
    entries = [
        gzip.compress(record(number), mtime=0) if compress else record(number)
        for number in range(8)
    ]
    archive = b"".join(entries)
    offsets = [0, *itertools.accumulate(map(len, entries))]
    corrupted = archive[:start] + inserted + archive[start + length :]
    results = list(recover_records(make_bytes_source(corrupted)))
    assert (
        list(
            recover_records(
                make_bytes_source(corrupted, 7), RecordLimits(header_bytes=600)
            )
        )
        == results
    )

    assert [item.offset for item in results] + [len(corrupted)] == [
        0,
        *(item.offset + item.length for item in results),
    ]
    payloads = {item.payload for item in results if isinstance(item, Record)}
    intact_indices = [
        n for n in range(8) if offsets[n + 1] <= start or offsets[n] >= start + length
    ]
    assert (
        {prose(n, 30).encode() for n in intact_indices}
        <= payloads
        <= {prose(n, 30).encode() for n in range(8)}
    )


def test_gzip_member_can_exceed_record_size_limit():
    data = gzip.compress(b"".join(map(record, range(1000))))
    results = list(
        recover_records(
            make_bytes_source(data, 100),
            RecordLimits(record_bytes=2000, header_bytes=600),
        )
    )
    assert [item.payload for item in results] == [
        prose(number, 30).encode() for number in range(1000)
    ]
    assert {(item.offset, item.length) for item in results} == {(0, len(data))}


def test_skips_only_invalid_records_within_gzip_member():
    # The corruption is intentional.
    parts = [
        record(0),
        record(1, b"sound").replace(b"sound", b"wrong"),
        record(2),
        record(3, b"x" * 3000),
        record(4),
    ]
    results = list(
        recover_records(
            make_bytes_source(gzip.compress(b"".join(parts))),
            RecordLimits(record_bytes=2000),
        )
    )
    assert [item.payload for item in results[::2]] == [
        prose(number, 30).encode() for number in (0, 2, 4)
    ]
    assert [item.damage for item in results[1::2]] == [
        "wrong block digest",
        "oversized record",
    ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("n_following", [0, 300])
def test_truncated_gzip_member_preserves_earlier_records_and_later_members(
    level, n_following
):
    # The truncation is intentional.
    data = gzip.compress(
        b"".join(map(record, range(200))) + record(-1, prose(1, 9000).encode()), level
    )[:-3000]
    data += b"".join(
        gzip.compress(record(200 + number), mtime=0) for number in range(n_following)
    )
    results = list(
        recover_records(make_bytes_source(data, 100), RecordLimits(header_bytes=600))
    )
    assert results == list(recover_records(make_bytes_source(data))) and isinstance(
        results.pop(200), CorruptRange
    )
    assert [item.payload for item in results] == [
        prose(number, 30).encode() for number in range(200 + n_following)
    ]


def test_recovers_only_digest_verified_records_from_corrupt_gzip_member():
    # The corruption is intentional.
    record_without_digest = record(1, b"sound").replace(
        b"WARC-Block-Digest", b"Comment"
    )
    data = gzip.compress(record(0) + record_without_digest + record(2), 0).replace(
        b"sound", b"wrong"
    )
    assert [type(item) for item in recover_records(make_bytes_source(data))] == [
        Record,
        CorruptRange,
        Record,
        CorruptRange,
    ]


def test_record_over_header_field_limit_is_rejected_unless_limit_is_raised():
    data = record(1).replace(
        b"WARC-Type", b"Note: x\r\n" * 1500 + b"WARC-Type"
    ) + record(2)
    assert [type(item) for item in recover_records(make_bytes_source(data))] == [
        CorruptRange,
        Record,
    ]
    assert [
        type(item)
        for item in recover_records(
            make_bytes_source(data), RecordLimits(header_fields=2000)
        )
    ] == [Record, Record]


def test_invalid_content_length_does_not_drop_later_records():
    for length in (b"999999999999", b"-5", str(3 + len(record(2))).encode()):
        corrupt_record = record(1, b"abc").replace(
            b"Content-Length: 3", b"Content-Length: " + length
        )
        assert [
            type(item)
            for item in recover_records(
                make_bytes_source(corrupt_record + record(2) + record(3))
            )
        ] == [CorruptRange, Record, Record]


def test_reads_legacy_archives_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    legacy_record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Date: x\r\n y\r\nContent-Length: 4\r\n"
    legacy_record += b"WARC-Payload-Digest: sha1:" + digest + b"\r\n\r\nbody\r\n\r\n"
    assert [
        item.payload
        for item in recover_records(make_bytes_source(gzip.compress(legacy_record * 2)))
    ] == [b"body"] * 2
    assert [
        item.damage
        for item in recover_records(
            make_bytes_source(legacy_record.replace(b"body", b"bode"))
        )
    ] == ["wrong payload digest"]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "a"))
    assert (
        warc.read_archives(spark, str(tmp_path / "a"), str(tmp_path / "gaps")).collect()
        == []
    )
