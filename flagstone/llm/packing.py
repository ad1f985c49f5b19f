"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    repeat,
    sort_array,
    struct,
    unhex,
)

from flagstone.llm.blocks import estimate_corpus_bytes
from flagstone.llm.frames import ddl_to_arrow_schema, documents, split_batches
from flagstone.llm.texts import TextBuffer
from flagstone.llm.tokens import BatchTokenizer
from flagstone.sources.storage import read_bytes

_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "padding bigint"
)
_ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 2 << 20
_MAX_OPEN_TOKENS = 1 << 24
_NO_WINDOW = 1 << 30


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2_048,
    eos_id: int = 1,
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `ids` as
    little-endian 32-bit integers, its `sequence_id` and `offset` in that sequence, and the sequence's `padding`
    (zero if its length is a power of two, otherwise up to `capacity`). `tokenizer_path` points to a `tokenizers`
    file, which only needs to be readable through the Spark session.

    Documents are hash-partitioned into about `lane_bytes` of text each, and every partition is streamed through a
    `BinPacker` in id order. The result is deterministic, with at most one padded sequence per partition.

    Null or empty text produces only the EOS token. Every row is packed, including those with null or duplicate
    ids. Other columns are dropped, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    docs = documents(docs)
    schema = ddl_to_arrow_schema(_PIECES)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tuple(BatchTokenizer.from_json(read_bytes(spark, tokenizer_path).decode()))
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(*tokenizer_broadcast.value)
        packer = BinPacker(capacity)
        sequence_ids = count(TaskContext.get().partitionId() << 32)

        def to_record_batch(windows: list[list[Piece]]) -> pa.RecordBatch:
            rows = [
                row
                for window in windows
                for row in _window_to_rows(window, next(sequence_ids), capacity)
            ]
            return pa.record_batch(
                [[row[i] for row in rows] for i in range(len(schema))], schema
            )

        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids, offsets = tokenizer.encode(TextBuffer.of(batch["text"]))
            full_windows = []
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                full_windows += packer.add(
                    Piece(
                        doc_id,
                        0,
                        ids[start:end].astype("<u4").tobytes() + eos_bytes,
                        end - start + 1,
                    )
                )
            yield to_record_batch(full_windows)
        yield to_record_batch(list(packer.finish()))

    n_partitions = max(1, math.ceil(estimate_corpus_bytes(docs) / lane_bytes))
    partitioned = docs.repartition(
        n_partitions, "doc_id", octet_length("text")
    ).sortWithinPartitions("doc_id", "text")
    return partitioned.mapInArrow(pack_partition, _PIECES)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its padded `ids`, plus piece `offsets` and `doc_ids` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    padding = unhex(
        repeat(
            lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), col("padding").cast("int")
        )
    )
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)),
        padding,
    )
    layout_cols = col("pieces.offset").alias("offsets"), col("pieces.doc_id").alias(
        "doc_ids"
    )
    return (
        pieces.groupBy("sequence_id", "padding")
        .agg(sorted_pieces)
        .select("sequence_id", ids.alias("ids"), *layout_cols)
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> Piece:
        return self._replace(
            start=self.start + offset,
            ids=self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES],
        )


class BinPacker:
    """Online sum-of-squares bin packing (Csirik et al., 2006), where each bin is a context window.

    `levels[n]` is the number of open windows holding n tokens. Each piece goes to the fill level, or new window,
    that minimizes the sum of squared counts, with ties going to the fullest. This keeps gaps of every size
    available, so most windows are filled exactly without splitting documents that fit in one window.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open_tokens = 0
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.array([0] + [_NO_WINDOW] * capacity, np.int32)
        self._reaching = np.array([1] * capacity + [0], np.int32)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it only if it exceeds the capacity, and yield any windows that become full."""
        for offset in range(0, document.length, self.capacity):
            piece = document.part(offset, self.capacity)
            max_level = self.capacity - piece.length
            level = max_level - int(
                (self._leaving[: max_level + 1] + self._reaching[piece.length :])[
                    ::-1
                ].argmin()
            )
            window = self._take(level) if level else []
            window.append(piece)
            if level == max_level:
                yield window
            else:
                self._put(level + piece.length, window)
        if self._open_tokens > _MAX_OPEN_TOKENS:
            yield from self._top_up()

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open windows. Only the last one may be partially filled."""
        yield from self._top_up()
        yield from self._take_all()

    def _top_up(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows from the emptiest, splitting pieces to fit, until at most one remains open."""
        windows = deque(self._take_all())
        while windows:
            window = windows.pop()
            remaining = self.capacity - sum(piece.length for piece in window)
            while remaining and windows:
                piece = windows[0].pop()
                window.append(piece.part(0, remaining))
                if piece.length > remaining:
                    windows[0].append(piece.part(remaining, piece.length))
                elif not windows[0]:
                    windows.popleft()
                remaining -= window[-1].length
            if remaining:
                self._put(self.capacity - remaining, window)
            else:
                yield window

    def _take_all(self) -> list[list[Piece]]:
        return [
            self._take(level)
            for level in np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        ]

    def _take(self, level: int) -> list[Piece]:
        self._count(level, -1)
        return self._windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self._count(level, 1)
        self._windows[level].append(window)

    def _count(self, level: int, delta: int) -> None:
        n_windows = self.levels[level] = int(self.levels[level]) + delta
        self._leaving[level], self._reaching[level] = (
            1 - 2 * n_windows if n_windows else _NO_WINDOW
        ), 2 * n_windows + 1
        self._open_tokens += delta * level


def _window_to_rows(
    window: list[Piece], sequence_id: int, capacity: int
) -> Iterator[tuple]:
    size = sum(piece.length for piece in window)
    offset = 0
    padding = 0 if size.bit_count() == 1 else capacity - size
    for piece in window:
        yield piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence_id, offset, padding
        offset += piece.length
