"""WARC archives round-trip exactly, and corruption loses only the affected records. All corruption is synthetic."""

import gzip
import hashlib
import os
import random
from itertools import chain, islice, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagstone.llm import frames, warc_records
from flagstone.llm.warc import recover_archives, scan_archives, write_archives
from flagstone.llm.warc_records import (
    Gap,
    Record,
    encode_record,
    gzip_member,
    recover_records,
)
from flagstone.session import setting
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, assert_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {"WARC-Type": "resource", "WARC-Date": "2025-03-03T00:00:00Z"}
BLOCKS = [generate_text(index, 30).encode() for index in range(5)]
RECORDS = [
    encode_record({**WARC_HEADERS, "WARC-Record-ID": f"<urn:n:{n}>"}, block)
    for n, block in enumerate(BLOCKS)
]


def split_into_chunks(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def get_record_blocks(entries) -> list[bytes]:
    return [entry.block for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_round_trip_stores_large_duplicate_payloads_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    large = "é" * 500
    small = "x" * 999
    nested = RECORDS[0].decode()
    pages = [
        (1, large),
        (9, large),
        (9, large),
        (-4, large),
        (None, large),
        (2, small),
        (3, small),
        (5, nested),
    ]
    pages += [
        *enumerate(EDGE_CASE_TEXTS, start=20),
        (40, generate_text("long", 400_000)),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, "http://a.example/", html) for page_id, html in pages], PAGES_SCHEMA
    )
    write_archives(
        pages_df.selectExpr("*", "1 as digest", "2 as payload"),
        f"{tmp_path}/out",
        file_megabytes=1,
    )

    def expected_row(page_id, html):
        payload = plain.utf8(html)
        is_revisit = html == large and page_id != 9
        type_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(
        scan_archives(spark, f"{tmp_path}/out").select(*columns),
        [expected_row(*page) for page in pages],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Payload-Digest") == len(pages)


def test_unsafe_urls_are_escaped_and_large_records_round_trip(spark, tmp_path):
    pages = [
        (1, None, "a"),
        (2, "http://é.example/a b\r\nContent-Length: 0", "b"),
        (3, "", "c" * (17 << 20)),
    ]
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), f"{tmp_path}/out"
    )
    expected = [
        (1, None, 1),
        (2, "http://%C3%A9.example/a%20b%0D%0AContent-Length:%200", 1),
        (3, None, 17 << 20),
    ]
    assert_rows(
        scan_archives(spark, f"{tmp_path}/out").select(
            "page_id", "url", "payload_bytes"
        ),
        expected,
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/out")
    assert [
        df.count()
        for df in recover_archives(spark, f"{tmp_path}/out", f"{tmp_path}/read")
    ] == [0, 0]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=12),
)
def test_recovery_keeps_intact_records_and_covers_every_byte(
    compressed, corrupt_index, fraction, num_deleted, noise
):
    stored = [gzip_member(record) if compressed else record for record in RECORDS]
    offset = int(fraction * len(stored[corrupt_index]))
    stored[corrupt_index] = (
        stored[corrupt_index][:offset]
        + noise
        + stored[corrupt_index][offset + num_deleted :]
    )
    entries = list(recover_records([b"".join(stored)]))
    assert entries == list(
        recover_records(split_into_chunks(b"".join(stored), 1 + num_deleted % 50))
    )
    assert get_record_blocks(entries) in (
        BLOCKS,
        BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :],
    )
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [
        *(entry.offset for entry in entries),
        sum(map(len, stored)),
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise WARC/1.1\r\n \x1f\x8b\x08 noise", "no version line"),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"),
            "wrong content length",
        ),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 99999999"),
            "record too large for a row",
        ),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1][::-1]), "wrong block digest"),
        (RECORDS[1].replace(b"WARC-Date", b"Other"), "missing header field"),
        (RECORDS[1].replace(b"WARC-Date:", b"WARC Date"), "malformed header field"),
        (gzip_member(RECORDS[1])[:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(b"no record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, problem):
    first, gap, last = recover_records([RECORDS[0] + damaged + gzip_member(RECORDS[2])])
    skipped_bytes = b"no record" if damaged == gzip_member(b"no record") else damaged
    assert gap == Gap(len(RECORDS[0]), len(damaged), problem, skipped_bytes)
    assert get_record_blocks([first, last]) == [BLOCKS[0], BLOCKS[2]]


def test_unbounded_valid_and_corrupt_streams_are_read_lazily(monkeypatch):
    monkeypatch.setattr(warc_records, "_MAX_GAP_BYTES", 100)
    assert (
        get_record_blocks(islice(recover_records(repeat(gzip_member(RECORDS[0]))), 50))
        == [BLOCKS[0]] * 50
    )
    _, *gaps = islice(recover_records(chain([RECORDS[0]], repeat(bytes(7)))), 4)
    assert gaps == [
        Gap(len(RECORDS[0]) + start, 100, "no version line", bytes(100))
        for start in (0, 100, 200)
    ]


def test_files_larger_than_a_split_or_a_batch_are_read_byte_for_byte(spark, tmp_path):
    randbytes = random.Random(0).randbytes
    records = [
        encode_record(
            {**WARC_HEADERS, "WARC-Record-ID": "<urn:n:0>"},
            randbytes(3_000) + b"\r\n\n",
        )
        for _ in range(30)
    ]
    gzipped = b"".join(map(gzip_member, records))
    files = {
        "a.warc": b"".join(records),
        "b.warc.gz": gzipped,
        "c.warc.gz": gzipped[:50_000] + b"\n\n",
        "d.warc": b"\n",
    }
    for name, content in {**files, "empty.warc.gz": b"", "other.gz": gzipped}.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "marked.warc.gz").write_bytes(b"\xef\xbb\xbf" + gzipped)
    recovered = {
        name: recover_records([content])
        for name, content in {**files, "marked.warc.gz": gzipped}.items()
    }
    expected = [
        (name, entry.offset, entry.length, entry[-1])
        for name, entries in recovered.items()
        for entry in entries
    ]
    for split_bytes in ("4096", "1g"):
        with (
            setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
            setting(spark, "spark.sql.files.minPartitionNum", "1"),
            setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
        ):
            scanned_df = scan_archives(spark, str(tmp_path))
            assert_rows(
                scanned_df.selectExpr(
                    "substring_index(file, '/', -1)", "offset", "length", "payload"
                ),
                expected,
            )


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"junk" + RECORDS[0])
    (tmp_path / "in/whole.warc.gz").write_bytes(
        gzip.compress(RECORDS[1] + RECORDS[2]) + gzip_member(RECORDS[3])[:30]
    )
    records_df, gaps_df = recover_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(records_df.select("payload"), [(block,) for block in BLOCKS[:3]])
    expected = [
        ("no version line", b"junk"),
        ("truncated gzip member", gzip_member(RECORDS[3])[:30]),
    ]
    assert_rows(gaps_df.select("problem", "payload"), expected)
    assert "quarantined=true" in os.listdir(tmp_path / "out")
