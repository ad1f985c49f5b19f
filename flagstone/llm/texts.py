"""Utilities for storing a batch of texts in one byte buffer and representing words as spans of that buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flagstone.llm.arrays import lengths_to_offsets, find_segment_indices, hash_spans

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TextBuffer:
    """UTF-8 texts concatenated into a contiguous buffer and delimited by `offsets`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        array = column.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBuffer(self.raw.lower(), self.offsets)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        raw = self.raw
        slices = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        return TextBuffer(b"".join(slices), lengths_to_offsets(ends - starts))

    def matches(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return count_per_segment(self.matches(class_table), self.offsets)

    def words(self, class_table: bytes = NON_WHITESPACE) -> WordSpans:
        """Split each text into words, defined as maximal runs of bytes that match a `byte_class` table."""
        is_word_byte = self.matches(class_table)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. `offsets` gives the range of word indices for each text."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends - self.starts)

    def to_arrow(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([self.starts[selection], self.ends[selection]]).ravel(),
            ]
        )
        gaps_and_words = TextBuffer(self.texts.raw, boundaries).to_arrow()
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of `mask`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Group sorted, disjoint spans by text.

    Returns a `SPANS_TYPE` list per text, relative to the start of that text, and the total span length per text.
    """
    text_starts = offsets[find_segment_indices(offsets, starts)]
    span_offsets = np.searchsorted(starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return make_list_array(span_offsets, spans), np.diff(
        lengths_to_offsets(ends - starts)[span_offsets]
    )
