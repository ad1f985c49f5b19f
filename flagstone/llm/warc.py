"""Write web pages to WARC archives with revisit records, and recover records from possibly corrupt archives."""

from __future__ import annotations

import hashlib
import logging
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, sha1

from flagstone.llm.byte_streams import map_files
from flagstone.llm.frames import (
    ddl_to_arrow_schema,
    prepare_lookup_table,
    compute_salted_totals,
)
from flagstone.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    parse_digest,
    format_digest,
    encode_record,
    gzip_member,
    recover_records,
)
from flagstone.session import run_concurrently
from flagstone.sources import storage
from flagstone.sources.tables import conform_to_schema, write_table

T = TypeVar("T")

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
GAP_RECORD_TYPE = "gap"

_SCAN_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, page_id bigint, url string, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, problem string"
)
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 1 << 20
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})", re.IGNORECASE
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    file_megabytes: int = 64,
    date: datetime | None = None,
) -> None:
    """Write one record per page to `.warc.gz` files of about `file_megabytes`, with one gzip member per record.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the largest `page_id` gets a response record and the others get revisit records that refer to it.
    All other pages get response records. Spark's writer commits the files, so task retries leave no duplicates.
    Existing content of `output_dir` is moved to a sibling `_replaced` directory.

    Rows that tie for the largest id all get the same response record, and null ids sort lowest. Whitespace and
    non-ASCII characters in a `url` are percent-encoded; a null or empty URL reads back as null. Other columns are
    ignored, and empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip_member(_encode_page_record(page, warc_date))
            for batch in batches
            for page in batch.to_pylist()
        )
        for member_batch in _batch_by_size(members, len):
            # The text writer appends a NUL separator to each row, which restores the trailing zero byte stripped here.
            # Gzip members under 16 MB end in a zero byte; after a larger one, append an empty member to supply it.
            content = b"".join(
                member_batch
                if member_batch[-1].endswith(b"\0")
                else [*member_batch, gzip_member(b"")]
            )
            yield pa.record_batch({"value": [content[:-1]]})

    encoded = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        encode_partition, "value binary"
    )
    with storage.replacing(spark, output_dir) as target:
        writer = encoded.select(col("value").cast("string")).write.option(
            "maxRecordsPerFile", file_megabytes
        )
        writer.text(target, compression="none", lineSep="\0")
        parts = [
            f"{target}/{name[:-4]}"
            for name in storage.list_dir(spark, target)
            if name.endswith(".txt")
        ]
        run_concurrently(
            spark,
            {
                part: partial(storage.move, spark, f"{part}.txt", f"{part}.warc.gz")
                for part in parts
            },
        )


def scan_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a directory, returning one row per valid record and one per gap.

    Each record's gzip checksum, version line, header, length and block digest are validated. On failure, reading
    resumes at the next gzip member or version line that passes validation. The skipped byte range is logged and
    returned as the `payload` of a row with `record_type` "gap" and the validation error in `problem`.

    A revisit record has no `payload`, but has the original's size and hex digest, and its page id in `refers_to`.
    Page ids are null in archives written by other tools. Files are streamed, so they can be any size, but a single
    record or gzip member over 1 GB is reported as a gap.
    """
    schema = ddl_to_arrow_schema(_SCAN_SCHEMA)

    def parse(path: str, chunks: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_size(
            _scan_file(path, chunks),
            lambda row: max(row["length"], len(row["payload"] or b"")),
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    plain, compressed = (
        map_files(spark, input_dir, extension, _SCAN_SCHEMA, parse)
        for extension in (".warc", ".warc.gz")
    )
    return plain.union(compressed)


def recover_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Store `scan_archives` in one pass, with the gaps apart under `quarantined=true`; return records and gaps."""
    scanned = scan_archives(spark, input_dir).withColumn(
        "quarantined", col("problem").isNotNull()
    )
    stored = write_table(scanned, output_dir, ["quarantined"])
    gaps = stored.filter("quarantined").select(
        "file", "offset", "length", "problem", "payload"
    )
    return stored.filter("not quarantined").drop("quarantined", "problem"), gaps


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each page's payload and digest and, for duplicate payloads, the id of the page with the response record."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = conform_to_schema(pages, PAGE_COLUMNS, "the pages").select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    meets_min_size = length("payload") >= min_bytes
    aggregates = F.max("page_id").alias("original"), count_if(meets_min_size).alias(
        "copies"
    )
    salted, digest_totals = compute_salted_totals(
        hashed_pages, "digest", "page_id", *aggregates
    )
    revisit_targets = prepare_lookup_table(
        digest_totals.filter("copies > 1").drop("copies")
    )
    return salted.join(revisit_targets, ["digest", "salt"], "left").drop("salt")


def _encode_page_record(page: Mapping, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return "<{}>".format(
            uuid.uuid5(
                uuid.NAMESPACE_URL, f"{warc_date}/{page_id}/{page['digest']}"
            ).urn
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["digest"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    if page["original"] in (None, page["page_id"]):
        return encode_record(fields, http_headers + BLANK_LINE + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(page["original"]),
        "Refers-To-Page-ID": page["original"],
    }
    return encode_record(fields | revisit_fields, http_headers + BLANK_LINE)


def _scan_file(path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    for entry in recover_records(chunks):
        location = {"file": path, "offset": entry.offset, "length": entry.length}
        if isinstance(entry, Gap):
            logging.getLogger(__name__).warning(
                "%s: quarantined from byte %d, %d bytes: %s", path, *entry[:3]
            )
            yield {
                **location,
                "record_type": GAP_RECORD_TYPE,
                "payload": entry.skipped,
                "problem": entry.problem,
            }
        else:
            yield location | _record_to_row(entry)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = record.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        payload = None
        size = match and int(match[1])
        digest = parse_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest.hex() if digest else None,
        "payload": payload,
    }


def _parse_page_id(value: str) -> int | None:
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into batches of about 1 MB."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
