"""Encode WARC 1.1 records and parse them from possibly corrupt byte streams."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_MEMBER_START = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_ANY_START = re.compile(re.escape(_MEMBER_START) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*([^\r\n]*)", re.ASCII)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 16 << 20
_MAX_RECORD_BYTES = 1 << 30
_MAX_GAP_BYTES = 16 << 20
_LONGEST_START = len(b"WARC/0.18\r\n")
_INFLATE_STEP = 1 << 14

BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation error at its start.

    For a gap inside a valid gzip member, `skipped` is decompressed, and `offset` and `length` refer to the member.
    """

    offset: int
    length: int
    problem: str
    skipped: bytes


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


class _TruncatedRecordError(_CorruptRecordError):
    """Raised when the input ends mid-record. Parsing may succeed once more bytes are available."""


class _Buffer:
    """A sliding read buffer. `content` holds the archive's bytes from offset `origin` up to `end`."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self.content = b""
        self.origin = 0
        self.end = 0

    def advance(self, origin: int) -> bool:
        """Discard bytes before `origin` and read at least as many as remain, if available. Return False at EOF."""
        new_chunks, end = [], self.end
        for chunk in self._chunks:
            new_chunks.append(chunk)
            end += len(chunk)
            if end - self.end > self.end - origin:
                break
        if end == self.end:
            return False
        self.content, self.origin, self.end = (
            b"".join([self.content[origin - self.origin :], *new_chunks]),
            origin,
            end,
        )
        return True

    def gap(self, start: int, end: int, problem: str) -> Gap:
        return Gap(
            start,
            end - start,
            problem,
            self.content[start - self.origin : end - self.origin],
        )

    def next_start(self, position: int) -> int:
        """Return the next candidate record offset after `position`, allowing for a marker split across chunks."""
        match = _ANY_START.search(self.content, position - self.origin + 1)
        return (
            self.origin + match.start()
            if match
            else max(position + 1, self.end - _LONGEST_START)
        )


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(label: str) -> bytes | None:
    """Decode a hex or Base32 digest field. Return None if it is neither."""
    value = label.partition(":")[2].rstrip("=")
    try:
        if (
            len(value) in (40, 64, 128)
            or label.lower().startswith("md5:")
            and len(value) == 32
        ):
            return bytes.fromhex(value)
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except ValueError:
        return None


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(content: bytes, level: int = 1) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return compressor.compress(content) + compressor.flush()


def recover_records(
    chunks: Iterable[bytes], compressed: bool = True
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, in order. Together they cover every byte.

    After a validation error, reading resumes at the next gzip member or version line that passes validation. Chunk
    boundaries can fall anywhere, and only the chunks around the current record are buffered. To bound memory use,
    long gaps are split into 16 MB parts.
    """
    buffer, consumed, position, problem = _Buffer(chunks), 0, 0, None
    while position < buffer.end or buffer.advance(consumed):
        content = buffer.content
        start = position - buffer.origin
        try:
            is_gzip = compressed and content.startswith(_MEMBER_START, start)
            entries, length = (
                _read_gzip_member(content, start)
                if is_gzip
                else _read_uncompressed_record(content, start)
            )
        except _CorruptRecordError as error:
            if isinstance(error, _TruncatedRecordError) and buffer.advance(consumed):
                continue
            problem, position = problem or str(error), buffer.next_start(position)
            while position - consumed > _MAX_GAP_BYTES:
                yield buffer.gap(consumed, consumed + _MAX_GAP_BYTES, problem)
                consumed += _MAX_GAP_BYTES
            continue
        if problem:
            yield buffer.gap(consumed, position, problem)
        yield from (entry._replace(offset=position, length=length) for entry in entries)
        consumed = position = position + length
        problem = None
    if problem:
        yield buffer.gap(consumed, position, problem)


def _read_gzip_member(content: bytes, start: int) -> tuple[Iterable[Record | Gap], int]:
    decompressor = zlib.decompressobj(_GZIP)
    decompressed = bytearray()
    end = start
    while not decompressor.eof:
        chunk = content[end : end + _INFLATE_STEP]
        if not chunk:
            raise _TruncatedRecordError("truncated gzip member")
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(decompressed) > _MAX_RECORD_BYTES:
            raise _CorruptRecordError("gzip member too large for a row")
        end += len(chunk)
    return (
        recover_records([decompressed], compressed=False),
        end - len(decompressor.unused_data) - start,
    )


def _make_record_error(problem: str, is_truncated: bool) -> _CorruptRecordError:
    return (
        _TruncatedRecordError(problem) if is_truncated else _CorruptRecordError(problem)
    )


def _read_uncompressed_record(
    content: bytes, start: int
) -> tuple[Iterable[Record], int]:
    version = _VERSION_LINE.match(content, start)
    if not version:
        raise _make_record_error(
            "no version line", len(content) < start + _LONGEST_START
        )
    header_end = content.find(
        BLANK_LINE, version.end(), version.end() + _MAX_HEADER_BYTES
    )
    if header_end < 0:
        raise _make_record_error(
            "unterminated header", len(content) < version.end() + _MAX_HEADER_BYTES
        )
    fields = _parse_fields(content[version.end() : header_end])
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not content.startswith(BLANK_LINE, block_end):
        raise _make_record_error(
            "wrong content length", len(content) < block_end + len(BLANK_LINE)
        )
    block = content[block_start:block_end]
    end = block_end + len(BLANK_LINE)
    digest_field = fields.get("warc-block-digest", "")
    algorithm = digest_field.partition(":")[0].lower()
    if algorithm in _ALGORITHMS and hashlib.new(
        algorithm, block
    ).digest() != parse_digest(digest_field):
        raise _CorruptRecordError("wrong block digest")
    return [Record(start, end - start, fields, block)], end - start


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        match = _FIELD.fullmatch(line)
        if not match:
            raise _CorruptRecordError("malformed header field")
        name = match[1].lower()
        # A truncated header runs into the next record's header, which shows up as duplicate fields.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("repeated header field")
        fields[name] = match[2].rstrip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing header field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    if int(fields["content-length"]) > _MAX_RECORD_BYTES:
        raise _CorruptRecordError("record too large for a row")
    return fields
