"""Shared pipeline that co-locates candidate duplicate windows for the two span deduplication operators.

Shuffling every suffix would move many times the size of the corpus. Instead:

1. Winnowing assigns each window an anchor that depends only on its content. The prefixes of the suffixes at the
   anchors are counted across all documents. A window whose anchor occurs only once cannot be a duplicate.
2. Remaining adjacent windows with the same anchor are merged into one excerpt, which is partitioned by the
   shortest prefix whose group fits in memory. If even the longest prefix is too frequent, each window is
   partitioned individually by a hash of its full content. In both cases, identical windows end up in the same
   group. Each block deduplicates its excerpts before the shuffle.
3. Within each group, the operator's index finds the smallest id of a document containing each window.

No step introduces false negatives.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from flagstone.llm.arrays import (
    AnchorRuns,
    find,
    min_by_group,
    merge_spans,
    lengths_to_offsets,
    find_segment_indices,
    expand_spans,
    hash_spans,
    winnow,
)
from flagstone.llm.blocks import (
    DocumentBlocks,
    group_entries_by_key,
    entries,
    repeat_per_entry,
)
from flagstone.llm.frames import Columns, doc_ids
from flagstone.llm.texts import TextBuffer

# Duplicate flags for an excerpt are stored in a 32-bit mask, one bit per window.
MAX_ANCHOR_CANDIDATES = 31

_INT64_MAX = np.iinfo(np.int64).max
_COUNTS_SCHEMA = "shard bigint, prefixes array<int>, counts array<int>"
_EXCERPTS_SCHEMA = (
    "shard bigint, tickets array<int>, docs array<bigint>, groups array<tinyint>, leads array<tinyint>, "
    "windows array<tinyint>, sizes array<int>, content binary"
)


@dataclass(frozen=True)
class Symbols:
    """Texts encoded as integer sequences. If the byte offsets `starts` and `ends` are unset, each symbol is one byte."""

    texts: TextBuffer
    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def excerpts(self, start_indices: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        if self.starts is None:
            return self.texts.excerpts(start_indices, start_indices + lengths)
        return self.texts.excerpts(
            self.starts[start_indices], self.ends[start_indices + lengths - 1]
        )


@dataclass(frozen=True)
class RepeatIndex(ABC):
    """Base class defining an operator's tokenization, per-group index and output columns.

    Each window of `window` symbols selects its anchor from its first `choices` n-grams of length `gram`. Prefixes
    are counted at each of `prefix_lengths`, and any prefix with more than `capacity` anchors is split further. A
    shard receives about as many excerpts as a block emits and indexes them in `groups_per_shard` batches.
    """

    window: int
    gram: int
    choices: int
    prefix_lengths: tuple[int, ...]
    capacity: int
    groups_per_shard: int

    @abstractmethod
    def read(self, texts: TextBuffer) -> Symbols:
        """Split texts into symbols."""

    @abstractmethod
    def first_documents(
        self, excerpts: TextBuffer, docs: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """For each window of each excerpt, return the smallest id in `docs` whose excerpt contains it.

        `leads` is the number of symbols before the anchor in each excerpt.
        """

    @abstractmethod
    def describe(
        self, symbols: Symbols, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        """Build the output columns for the texts with the given symbol spans removed."""


def remove_duplicate_spans(
    docs: DataFrame, index: RepeatIndex, added_schema: str, block_bytes: int | None
) -> DataFrame:
    """Remove windows that also occur in a document with a smaller id, adding the index's output columns."""
    if index.window < 1:
        raise ValueError("A repeat must be at least 1 long")
    blocks = DocumentBlocks(docs, added_schema, block_bytes)
    num_shards = blocks.count
    block_counts_df = blocks.ask(
        _COUNTS_SCHEMA,
        lambda rows: _AnchoredBlock(rows, index, num_shards).prefix_counts(),
    )
    global_counts_df = block_counts_df.groupBy("shard").applyInArrow(
        _count_repeated_prefixes, f"block bigint, {_COUNTS_SCHEMA}"
    )
    excerpts_df = blocks.ask(
        _EXCERPTS_SCHEMA,
        lambda rows, counts: _AnchoredBlock(rows, index, num_shards).excerpts(counts),
        global_counts_df,
    )
    duplicates_df = excerpts_df.groupBy("shard").applyInArrow(
        lambda shard_table: _search_shard(shard_table, index),
        "block bigint, tickets array<int>, repeated array<int>",
    )
    responses_df = global_counts_df.unionByName(duplicates_df, allowMissingColumns=True)
    return blocks.finish(
        lambda rows, responses: _AnchoredBlock(rows, index, num_shards).result(
            responses
        ),
        responses_df,
    )


def _count_repeated_prefixes(asked: pa.Table) -> pa.Table:
    """For each block, return the corpus-wide counts of its prefixes that occur more than once."""
    prefixes = entries(asked, "prefixes")
    _, prefix_ids = np.unique(prefixes, return_inverse=True)
    global_counts = (
        np.bincount(prefix_ids, entries(asked, "counts"))
        .clip(max=np.iinfo(np.int32).max)
        .astype(np.int32)[prefix_ids]
    )
    block_ids = repeat_per_entry(asked, "block", "prefixes")
    is_repeated = global_counts > 1
    columns = group_entries_by_key(
        "block",
        block_ids[is_repeated],
        prefixes=prefixes[is_repeated],
        counts=global_counts[is_repeated],
    )
    return pa.table(
        {**columns, "shard": pa.repeat(asked["shard"][0], len(columns["block"]))}
    )


def _search_shard(shard_table: pa.Table, index: RepeatIndex) -> pa.Table:
    """For each block, return bitmasks of the excerpt windows that also occur in a document with a smaller id."""
    decompress = zstandard.ZstdDecompressor().decompress
    content = b"".join(
        decompress(payload) for payload in shard_table["content"].to_pylist()
    )
    excerpts = TextBuffer(
        content, lengths_to_offsets(entries(shard_table, "sizes"))
    ).to_arrow()
    docs, groups, leads, window_counts = (
        entries(shard_table, field).astype(np.int64)
        for field in ("docs", "groups", "leads", "windows")
    )
    duplicate_masks = np.zeros(len(docs), np.int32)
    for group in np.unique(groups):
        members = np.flatnonzero(groups == group)
        encoded = excerpts.take(members).dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = window_counts[members]
        unique_excerpts = TextBuffer.of(encoded.dictionary)
        first_indices = min_by_group(codes, members)
        min_doc_ids = index.first_documents(
            unique_excerpts, min_by_group(codes, docs[members]), leads[first_indices]
        )
        is_duplicate = min_doc_ids[
            expand_spans(
                lengths_to_offsets(window_counts[first_indices])[codes], counts
            )
        ] < np.repeat(docs[members], counts)
        duplicate_masks[members] = np.add.reduceat(
            is_duplicate << expand_spans(0, counts), lengths_to_offsets(counts)[:-1]
        )
    block_ids = repeat_per_entry(shard_table, "block", "docs")
    has_match = duplicate_masks != 0
    return pa.table(
        group_entries_by_key(
            "block",
            block_ids[has_match],
            tickets=entries(shard_table, "tickets")[has_match],
            repeated=duplicate_masks[has_match],
        )
    )


class _AnchoredBlock:
    """The anchored windows of a block. Recomputing them in each pass is cheaper than shuffling them."""

    def __init__(self, rows: pa.Table, index: RepeatIndex, num_shards: int):
        self.index = index
        self.shards = num_shards
        self.docs = doc_ids(rows, _INT64_MAX)
        self.symbols = index.read(TextBuffer.of(rows["text"]))
        self.stretches = winnow(
            self.symbols.values,
            self.symbols.offsets,
            index.window,
            index.gram,
            index.choices,
        )

    def _addresses(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash spans to partition keys, with the shard id in the high 32 bits and more hash bits in the low 32.

        A hash collision only adds an extra candidate.
        """
        return (
            hash_spans(self.symbols.values, starts, length)
            % np.uint64(self.shards << 32)
        ).astype(np.int64)

    def prefix_counts(self) -> Columns:
        prefix_keys = [
            self._addresses(self.stretches.anchor, length)
            for length in self.index.prefix_lengths
        ]
        unique_keys, counts = np.unique(np.concatenate(prefix_keys), return_counts=True)
        return group_entries_by_key(
            "shard",
            unique_keys >> 32,
            prefixes=unique_keys.astype(np.int32),
            counts=counts.astype(np.int32),
        )

    def _candidates(self, global_counts: pa.Table) -> tuple[AnchorRuns, np.ndarray]:
        """Return the anchor runs that may contain a duplicate, along with their partition keys."""
        global_counts = global_counts.sort_by("shard")
        repeated_keys = repeat_per_entry(
            global_counts, "shard", "prefixes"
        ) << 32 | entries(global_counts, "prefixes").view(np.uint32)
        counts_with_default = np.append(entries(global_counts, "counts"), 1)
        longest_prefix_keys = self._addresses(
            self.stretches.anchor, self.index.prefix_lengths[-1]
        )
        pending_runs = self.stretches.select(
            find(repeated_keys, longest_prefix_keys) >= 0
        )
        assigned_runs = []
        partition_keys = []
        for length in self.index.prefix_lengths:
            prefix_keys = self._addresses(pending_runs.anchor, length)
            within_capacity = (
                counts_with_default[find(repeated_keys, prefix_keys)]
                <= self.index.capacity
            )
            assigned_runs.append(pending_runs.select(within_capacity))
            partition_keys.append(prefix_keys[within_capacity])
            pending_runs = pending_runs.select(~within_capacity)
        window_starts = expand_spans(pending_runs.first, pending_runs.windows)
        assigned_runs.append(
            AnchorRuns(
                window_starts,
                np.ones_like(window_starts),
                np.repeat(pending_runs.anchor, pending_runs.windows),
            )
        )
        partition_keys.append(self._addresses(window_starts, self.index.window))
        return AnchorRuns(*map(np.concatenate, zip(*assigned_runs))), np.concatenate(
            partition_keys
        )

    def _tickets(self, runs: AnchorRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt id and document id of each run. Runs with identical content share an excerpt id."""
        content_hashes = hash_spans(
            self.symbols.values, runs.first, runs.windows + self.index.window - 1
        )
        return (
            np.unique(content_hashes, return_inverse=True)[1],
            self.docs[find_segment_indices(self.symbols.offsets, runs.first)],
        )

    def excerpts(self, global_counts: pa.Table) -> Columns:
        runs, partition_keys = self._candidates(global_counts)
        excerpt_ids, docs = self._tickets(runs)
        first_indices = min_by_group(excerpt_ids, np.arange(len(excerpt_ids)))
        first_indices = first_indices[np.argsort(partition_keys[first_indices])]
        unique_runs = runs.select(first_indices)
        partition_keys = partition_keys[first_indices]
        excerpts = self.symbols.excerpts(
            unique_runs.first, unique_runs.windows + self.index.window - 1
        )
        columns = group_entries_by_key(
            "shard",
            partition_keys >> 32,
            tickets=excerpt_ids[first_indices],
            docs=min_by_group(excerpt_ids, docs)[excerpt_ids[first_indices]],
            groups=partition_keys % self.index.groups_per_shard,
            leads=unique_runs.anchor - unique_runs.first,
            windows=unique_runs.windows,
            sizes=np.diff(excerpts.offsets),
        )
        compress = zstandard.ZstdCompressor(1).compress
        shard_offsets = excerpts.offsets[columns["sizes"].offsets.to_numpy()]
        return {
            **columns,
            "content": [
                compress(excerpts.raw[start:end])
                for start, end in pairwise(shard_offsets)
            ],
        }

    def result(self, responses: pa.Table) -> Columns:
        runs, _ = self._candidates(responses.filter(pc.field("prefixes").is_valid()))
        excerpt_ids, docs = self._tickets(runs)
        masks_by_excerpt = np.zeros(len(excerpt_ids), np.int64)
        masks_by_excerpt[entries(responses, "tickets")] = entries(responses, "repeated")
        # Each excerpt was emitted with its smallest document id in the block; in later documents it is a full duplicate.
        is_later_doc = docs > min_by_group(excerpt_ids, docs)[excerpt_ids]
        duplicate_masks = np.where(
            is_later_doc, (1 << runs.windows) - 1, masks_by_excerpt[excerpt_ids]
        )
        run_starts = runs.first[duplicate_masks != 0]
        duplicate_masks = duplicate_masks[duplicate_masks != 0]
        # All windows in a run overlap at its anchor, so the lowest and highest set bits bound one contiguous span.
        lowest_bit = np.frexp(duplicate_masks & -duplicate_masks)[1] - 1
        highest_bit = np.frexp(duplicate_masks)[1] - 1
        spans = merge_spans(
            run_starts + lowest_bit,
            run_starts + highest_bit + self.index.window,
            self.symbols.offsets,
        )
        return self.index.describe(self.symbols, *spans)
