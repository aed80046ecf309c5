"""Serialize WARC 1.1 records and recover the valid records from a possibly corrupt archive."""

from __future__ import annotations

import base64
import copy
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, islice

GZIP_WINDOW = 31  # tells zlib to use the gzip container

# Opens an archive at a byte offset and returns the remaining bytes in chunks.
Source = Callable[[int], Iterable[bytes]]

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ENTRY_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_NO_VERSION_LINE = "no version line"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DECOMPRESS_CHUNK_BYTES = 2**14
# Decompressing the last record of a truncated member may consume a few bytes of the next member.
_OVERRUN = 16


class _CorruptRecordError(Exception):
    """A record failed validation; the message identifies the failed check."""


class _TruncatedRecordError(_CorruptRecordError):
    """An entry extends past the end of the buffered data."""


@dataclass(frozen=True)
class RecordLimits:
    """Per-record memory limits. A record that exceeds them is reported as a corrupt range; raise them to read it.

    Without limits, one corrupt length field could make a task load the entire remainder of an archive.
    """

    record_bytes: int = 2**30
    header_bytes: int = 2**22
    header_fields: int = 1000

    @cached_property
    def header(self) -> re.Pattern[bytes]:
        """Pattern for optionally folded header fields up to a blank line. Fails fast on the first invalid line."""
        return re.compile(
            rb"((?:[\w.-]++:[^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+\r\n){1,%d}+)\r\n"
            % self.header_fields
        )


@dataclass(frozen=True)
class Record:
    """A validated record. In a compressed archive, its byte range is that of its gzip member."""

    offset: int
    length: int
    fields: Mapping[str, str]  # keyed by lowercase field name
    http_header: bytes
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range in which no valid record starts, with its first validation error.

    A corrupt range among the records of a gzip member has the same offset and length as those records.
    """

    offset: int
    length: int
    damage: str


def record_bytes(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize ``block`` as a WARC record with its length, its digest and all ``fields`` that are not None."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def make_bytes_source(archive: bytes, chunk_bytes: int = 2**24) -> Source:
    return lambda offset: (
        archive[start : start + chunk_bytes]
        for start in range(offset, len(archive), chunk_bytes)
    )


def recover_records(
    source: Source, limits: RecordLimits = RecordLimits()
) -> Iterator[Record | CorruptRange]:
    """Yield all valid records of a plain or compressed archive, and corrupt ranges covering the remaining bytes.

    After a validation error, scanning resumes at the next gzip member or version line. It never skips ahead by the
    declared length of a corrupt record, which could drop valid ones. A member's decompressed bytes are scanned the
    same way, so members can be of any size. Only the chunks of the current record are held in memory.
    """
    return _entries(_BufferedStream(source, limits), is_inflated=False)


class _BufferedStream:
    """A sliding buffer over a chunked byte source."""

    def __init__(self, source: Source, limits: RecordLimits, offset: int = 0) -> None:
        self.source, self.limits = source, limits
        self.data = b""
        self.position = 0
        self._passed = offset
        self._chunks = iter(source(offset))

    @property
    def offset(self) -> int:
        return self._passed + self.position

    def fill(self, wanted: int) -> int:
        """Buffer at least ``wanted`` unread bytes, or up to EOF, and return the number available."""
        size = len(self.data) - self.position
        if size < wanted and self._chunks:
            parts = [self.data[self.position :]] if size else []
            while size < wanted + self.limits.header_bytes and self._chunks:
                if (chunk := next(self._chunks, None)) is None:
                    self._chunks = None
                else:
                    parts.append(chunk)
                    size += len(chunk)
            self.data, self._passed, self.position = b"".join(parts), self.offset, 0
        return size

    def take(self, max_bytes: int) -> bytes:
        size = min(self.fill(max_bytes), max_bytes)
        self.position += size
        return self.data[self.position - size : self.position]

    def go_back(self, offset: int) -> None:
        """Seek back to ``offset``, reopening the source only if that offset is no longer buffered."""
        if offset < self._passed:
            self.data, self._passed, self._chunks = (
                b"",
                offset,
                iter(self.source(offset)),
            )
        self.position = offset - self._passed

    def reread(self, start: int, stop: int) -> Iterator[bytes]:
        """Reread a consumed byte range in chunks sized for decompression."""
        reader = copy.copy(self)
        reader.go_back(start)
        return (
            reader.take(min(_DECOMPRESS_CHUNK_BYTES, stop - offset))
            for offset in range(start, stop, _DECOMPRESS_CHUNK_BYTES)
        )


class _GzipMember:
    """A gzip member, read from a stream until it ends or a ``failure`` occurs.

    Its length and checksum are only known at that point, so a large member is read and decompressed a second time.
    """

    def __init__(self, stream: _BufferedStream) -> None:
        self.offset = stream.offset
        self.failure = None
        self._end = None
        self._stream = stream
        self._parts = []
        self._size = 0
        self._readable = 0
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        self._is_corrupt = False
        while not decompressor.eof and not self.failure:
            chunk = stream.take(_DECOMPRESS_CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                self.failure = "corrupt gzip member"
                self._is_corrupt = True
            else:
                self.failure = None if chunk else "truncated gzip member"
                self._size, self._readable = self._size + len(
                    decompressed
                ), self._readable + len(chunk)
                if self._size <= stream.limits.header_bytes:
                    self._parts.append(decompressed)
        stream.position -= len(decompressor.unused_data)
        self._stop = stream.offset
        self.length = (
            self._salvageable_length() if self.failure else self._stop - self.offset
        )

    def _compressed(self) -> Iterator[bytes]:
        return self._stream.reread(self.offset, self._stop)

    def _inflated(self) -> Iterator[bytes]:
        decompressor, self._size = zlib.decompressobj(GZIP_WINDOW), 0
        for index, chunk in enumerate(self._compressed()):
            # zlib returns no partial output for a chunk that fails, so feed that chunk byte by byte.
            size = len(chunk) if index * _DECOMPRESS_CHUNK_BYTES < self._readable else 1
            for start in range(0, len(chunk), size):
                try:
                    decompressed = decompressor.decompress(chunk[start : start + size])
                except zlib.error:
                    return
                self._size += len(decompressed)
                yield decompressed

    def entries(self) -> Iterator[Record | CorruptRange]:
        """Yield entries with offsets into the decompressed data. Records in a corrupt member need a verified digest."""
        limits = self._stream.limits
        chunks = (
            self._parts
            if not self.failure and self._size <= limits.header_bytes
            else self._inflated()
        )
        for entry in _entries(
            _BufferedStream(lambda _: chunks, limits), is_inflated=True
        ):
            if entry.offset == self._end:
                return
            is_unverified = (
                self._is_corrupt
                and isinstance(entry, Record)
                and not _has_supported_digest(entry.fields)
            )
            yield (
                CorruptRange(entry.offset, entry.length, self.failure)
                if is_unverified
                else entry
            )

    def _salvageable_length(self) -> int:
        """Estimate the compressed length through the last valid record. A single-record member is unrecoverable."""
        start, end, has_corrupt_records = 0, 0, False
        for entry in self.entries():
            if isinstance(entry, Record):
                start = entry.offset
                end = entry.offset + entry.length
            else:
                has_corrupt_records |= entry.damage != _NO_VERSION_LINE
        if not end or not (start or has_corrupt_records):
            return 0
        self._end = end  # later bytes belong to the corrupt range after the member
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        chunks = self._compressed()
        remaining = end - len(_HEADER_TERMINATOR)
        length = 0
        while remaining:
            chunk = next(chunks)
            remaining -= len(decompressor.decompress(chunk, remaining))
            length += len(chunk) - len(decompressor.unconsumed_tail)
        return max(length - _OVERRUN, 1)


def _entries(
    stream: _BufferedStream, is_inflated: bool
) -> Iterator[Record | CorruptRange]:
    corrupt_start = 0
    first_error = None
    wanted = stream.limits.header_bytes
    while size := stream.fill(wanted):
        start = stream.offset
        at_eof = size < wanted
        wanted = stream.limits.header_bytes
        if not is_inflated and stream.data.startswith(_GZIP_MAGIC, stream.position):
            entries = _read_member_entries(stream)
        else:
            entries = _read_plain_entry(stream)
        try:
            for entry in entries:
                if first_error is not None:
                    yield CorruptRange(
                        corrupt_start, start - corrupt_start, first_error
                    )
                    first_error = None
                yield entry
        except _CorruptRecordError as error:
            if isinstance(error, _TruncatedRecordError) and not at_eof:
                wanted = 2 * size
                continue
            if first_error is None:
                corrupt_start, first_error = stream.offset, str(error)
            # An entry's start marker may span a chunk boundary.
            overlap = 0 if stream.fill(wanted) < wanted else len("WARC/1.1\r\n")
            next_match = (_VERSION_LINE if is_inflated else _ENTRY_START).search(
                stream.data, stream.position + 1
            )
            stream.position = (
                next_match.start() if next_match else len(stream.data) - overlap
            )
    if first_error is not None:
        yield CorruptRange(corrupt_start, stream.offset - corrupt_start, first_error)


def _read_plain_entry(stream: _BufferedStream) -> Iterator[Record]:
    start = stream.offset
    record, stream.position = _parse_record(stream.data, stream.position, stream.limits)
    yield Record(start, stream.offset - start, *record)


def _read_member_entries(stream: _BufferedStream) -> Iterator[Record | CorruptRange]:
    """Yield the entries of the next gzip member. On failure, rewind the stream to the first unrecovered byte."""
    member = _GzipMember(stream)
    entries = member.entries() if member.length else iter(())
    head, length, failure = list(islice(entries, 2)), member.length, member.failure
    if len(head) == 1 and isinstance(head[0], CorruptRange):
        length, failure = 0, head[0].damage
    else:
        yield from (
            replace(entry, offset=member.offset, length=length)
            for entry in chain(head, entries)
        )
    if failure:
        stream.go_back(member.offset + length)
        raise _CorruptRecordError(failure)


def _parse_record(data: bytes, start: int, limits: RecordLimits) -> tuple[tuple, int]:
    """Parse the uncompressed record at ``start`` and return ``((fields, http_header, payload), end_offset)``."""
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _CorruptRecordError(_NO_VERSION_LINE)
    header = limits.header.match(data, version.end(), start + limits.header_bytes)
    if not header:
        raise _CorruptRecordError("malformed header")
    fields = _parse_header_fields(header[1])

    block_end = header.end() + int(fields["content-length"])
    if block_end - start > limits.record_bytes:
        raise _CorruptRecordError("oversized record")
    if block_end + len(_HEADER_TERMINATOR) > len(data):
        raise _TruncatedRecordError("truncated record")
    if not data.startswith(_HEADER_TERMINATOR, block_end):
        raise _CorruptRecordError("block does not end at its declared length")
    block = data[header.end() : block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
    )
    if not _matches_digest(payload, _get_payload_digest(fields)):
        raise _CorruptRecordError("wrong payload digest")
    return (fields, http_header, payload), block_end + len(_HEADER_TERMINATOR)


def _get_payload_digest(fields: Mapping[str, str]) -> str:
    """Return the payload digest of an untruncated response with no block digest, otherwise an empty string."""
    needs_payload_check = fields["warc-type"] == "response" and not fields.keys() & {
        "warc-block-digest",
        "warc-truncated",
    }
    return fields.get("warc-payload-digest", "") if needs_payload_check else ""


def _has_supported_digest(fields: Mapping[str, str]) -> bool:
    return (
        fields.get("warc-block-digest", _get_payload_digest(fields))
        .lower()
        .partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    names, values = zip(*(line.split(":", 1) for line in unfolded.split("\r\n")[:-1]))
    names = [name.lower() for name in names]
    # Required fields can be duplicated when a truncated header runs into the next record.
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("required field missing or repeated")
    fields = {name: value.strip() for name, value in zip(names, values)}
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed length")
    return fields


def _matches_digest(content: bytes, expected_digest: str) -> bool:
    """Check ``content`` against a hex or Base32 digest. A missing digest or unsupported algorithm passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
