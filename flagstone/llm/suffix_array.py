"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from flagstone.llm.arrays import (
    spans_to_mask,
    sliding_uint64,
    lengths_to_offsets,
    find_runs,
    window_start_mask,
)
from flagstone.llm.frames import Columns
from flagstone.llm.repeats import (
    MAX_ANCHOR_CANDIDATES,
    RepeatIndex,
    Symbols,
    remove_duplicate_spans,
)
from flagstone.llm.texts import SPANS_TYPE, TextBuffer, spans_by_text

_Q = 8
_SUFFIXES_PER_WAVE = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_capacity: int = 16_384,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every span of at least `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `removed` (maximal byte spans, end-exclusive) and `kept_bytes`, which is binary
    because a span boundary may split a multi-byte character. Matches are computed on the original input and never
    cross document boundaries.

    Candidate suffixes are partitioned by q-gram (see `repeats`), and any q-gram with more than `bucket_capacity`
    occurrences is split further. `bucket_capacity` and `block_bytes` bound task memory and do not affect the result.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Nothing is removed from
    null, empty or short texts. Other columns pass through unless their names collide with the output columns.
    Empty input produces empty output.
    """
    num_candidates = min(MAX_ANCHOR_CANDIDATES, (3 * min_bytes) // 5 + 1)
    gram_size = min_bytes - num_candidates + 1
    index = _SuffixArrayIndex(
        min_bytes,
        gram_size,
        num_candidates,
        (gram_size,),
        bucket_capacity,
        groups_per_shard=16,
    )
    added_schema = (
        f"n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept_bytes binary"
    )
    return remove_duplicate_spans(docs, index, added_schema, block_bytes)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of `data`, sorted on at least the first `depth` bytes (Schürmann and Stoye, 2007).

    Suffixes are initially bucketed by their first q bytes, and each stores a pointer to its bucket. A bucket whose
    suffixes share an n-byte prefix is sorted by the pointers of the suffixes n bytes later. Buckets are processed
    in batches and their pointers are updated immediately, so later batches sort on refined pointers and resolve
    longer prefixes in a single step.
    """
    size = len(data)
    qgrams = sliding_uint64(data, ">")[:size].astype(np.uint64)
    suffix_array = np.argsort(qgrams)
    bucket_starts, bucket_sizes = find_runs(qgrams[suffix_array])
    pointers = np.zeros(size + 1, np.int64)
    prefix_lengths = np.full(size + 1, _Q)
    pointers[suffix_array] = np.repeat(bucket_starts + 1, bucket_sizes)
    unsorted = np.flatnonzero(np.repeat(bucket_sizes > 1, bucket_sizes))

    def refine_buckets(positions: np.ndarray) -> np.ndarray:
        suffixes = suffix_array[positions]
        shifted_suffixes = np.minimum(suffixes + prefix_lengths[suffixes], size)
        sort_keys = pointers[suffixes] << 32 | pointers[shifted_suffixes]
        order = np.argsort(sort_keys)
        suffixes, new_lengths = (
            suffixes[order],
            np.minimum(
                prefix_lengths[suffixes] + prefix_lengths[shifted_suffixes], depth
            )[order],
        )
        bucket_starts, bucket_sizes = find_runs(sort_keys[order])
        suffix_array[positions], prefix_lengths[suffixes], pointers[suffixes] = (
            suffixes,
            new_lengths,
            np.repeat(positions[bucket_starts] + 1, bucket_sizes),
        )
        return positions[
            np.repeat(bucket_sizes > 1, bucket_sizes) & (new_lengths < depth)
        ]

    while len(unsorted):
        batch_starts = np.unique(
            pointers[suffix_array[unsorted[::_SUFFIXES_PER_WAVE]]] - 1
        )
        batches = np.split(unsorted, np.searchsorted(unsorted, batch_starts[1:]))
        unsorted = np.concatenate([refine_buckets(positions) for positions in batches])
    return suffix_array


class _SuffixArrayIndex(RepeatIndex):
    def read(self, texts: TextBuffer) -> Symbols:
        return Symbols(texts, texts.data, texts.offsets)

    def first_documents(
        self, excerpts: TextBuffer, docs: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        is_window_start = window_start_mask(excerpts.offsets, self.window)
        suffixes = build_suffix_array(excerpts.data, self.window)
        suffixes = suffixes[is_window_start[suffixes]]
        run_starts, run_lengths = find_runs(
            sliding_window_view(excerpts.data, self.window)[suffixes].view(
                f"S{self.window}"
            )[:, 0]
        )
        min_doc_ids = np.repeat(docs, np.diff(excerpts.offsets))
        min_doc_ids[suffixes] = np.repeat(
            np.minimum.reduceat(min_doc_ids[suffixes], run_starts), run_lengths
        )
        return min_doc_ids[is_window_start]

    def describe(
        self, symbols: Symbols, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        removed_spans, n_removed = spans_by_text(starts, ends, symbols.offsets)
        n_bytes = np.diff(symbols.offsets)
        remaining_bytes = symbols.values[
            ~spans_to_mask(starts, ends, len(symbols.values))
        ]
        deduped_texts = TextBuffer(
            remaining_bytes.tobytes(), lengths_to_offsets(n_bytes - n_removed)
        )
        return {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": removed_spans,
            "kept_bytes": deduped_texts.to_arrow(),
        }
