"""Detect benchmark contamination in training documents using winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length, xxhash64

from flagstone.llm.arrays import (
    AnchorRuns,
    find,
    hash_ngrams,
    merge_spans,
    find_segment_indices,
    expand_spans,
    find_runs,
    hash_spans,
    winnow,
)
from flagstone.llm.blocks import DocumentBlocks
from flagstone.llm.frames import (
    Columns,
    map_texts,
    compute_salted_totals,
    with_text_columns,
)
from flagstone.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TextBuffer,
    make_list_array,
    spans_by_text,
)
from flagstone.sources.storage import checkpointed
from flagstone.sources.tables import require_columns

_NGRAM_WORDS = 5
_BYTES_PER_ITEM = 16


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 8 << 20,
    block_bytes: int | None = None,
) -> DataFrame:
    """Flag the words in each document that match `window` consecutive words of a benchmark item.

    `benchmark` has `item_id` and `text`; an item with fewer words counts as one window. Words are runs of ASCII
    alphanumeric and non-ASCII characters, with A to Z lowercased. Adds `n_words`, `n_hit`, `hits` (maximal word
    spans, end exclusive), `items` (the sorted ids of the matched items), and `contaminated`.

    Both sides keep the minimum k-gram hash of every window, so matching windows are guaranteed to share a
    fingerprint. A matched fingerprint is expanded to the windows that selected it, which are compared word by word.
    A benchmark of up to `max_broadcast_bytes` is broadcast to avoid a shuffle. A larger one is joined on the
    fingerprints and then on the window hashes, so each document block receives only the items that it matches.

    Null texts and texts without words never match. Duplicate rows are processed independently, regardless of id.
    Item ids are deduplicated; an item with a null id flags words but is not listed. Other columns pass through unless
    their names collide with the added ones. Empty `docs` yields no rows, and an empty benchmark yields no hits.
    """
    require_columns(benchmark.columns, ["item_id", "text"], "the benchmark")
    items = benchmark.select("item_id", col("text").cast("string"))
    id_type = items.schema["item_id"].dataType.simpleString()
    added_schema = f"n_words bigint, n_hit bigint, hits {SPANS_TYPE}, items array<{id_type}>, contaminated boolean"
    estimated_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())
        return with_text_columns(
            docs,
            added_schema,
            lambda: _BenchmarkIndex(broadcast_items.value, window).overlap,
        )
    blocks = DocumentBlocks(docs, added_schema, block_bytes)
    candidates_df = _find_items_by_block(blocks, items, window)
    return blocks.finish(
        lambda rows, block_items: _BenchmarkIndex(block_items, window).overlap(rows),
        candidates_df,
    )


def _find_items_by_block(
    blocks: DocumentBlocks, items: DataFrame, window: int
) -> DataFrame:
    """Return the benchmark items that share a window with each block.

    Block fingerprints are first filtered to those in the benchmark, then expanded to full windows before joining
    to items. This avoids a join explosion when a common phrase occurs in many items and many blocks.
    """

    def fingerprint_items(batch: pa.RecordBatch) -> Columns:
        words = _HashedWords(batch)
        parts = [np.empty((4, 0), np.int64)]
        for length in words.window_lengths(window):
            runs, fingerprints = words.of_items(length, window)
            starts = expand_spans(runs.first, runs.windows)
            keys = np.stack(
                [
                    np.repeat(fingerprints, runs.windows),
                    hash_spans(words.hashes, starts, length),
                ]
            )
            parts.append(
                np.vstack(
                    [
                        find_segment_indices(words.offsets, starts),
                        np.full(len(starts), length),
                        keys.view(np.int64),
                    ]
                )
            )
        rows, lengths, fingerprints, window_hashes = np.concatenate(parts, axis=1)
        return {
            "item": batch["item"].take(rows),
            "length": lengths,
            "fingerprint": fingerprints,
            "window": window_hashes,
        }

    def fingerprint_block(rows: pa.Table) -> Columns:
        words = _HashedWords(rows)
        return {
            "fingerprint": _distinct_hashes(
                words.fingerprints(length)[1] for length in lengths
            )
        }

    def hash_candidate_windows(rows: pa.Table, matches: pa.Table) -> Columns:
        words = _HashedWords(rows)
        fingerprints = np.sort(matches["fingerprint"].to_numpy().view(np.uint64))
        return {
            "window": _distinct_hashes(
                hash_spans(words.hashes, words.extend(fingerprints, length), length)
                for length in lengths
            )
        }

    keyed_items_df = items.distinct().withColumn("item", xxhash64("item_id", "text"))
    windows_df = checkpointed(
        map_texts(
            keyed_items_df,
            "item bigint, length bigint, fingerprint bigint, window bigint",
            fingerprint_items,
        )
    )
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    matched_df = blocks.ask("fingerprint bigint", fingerprint_block).join(
        windows_df.select("fingerprint").distinct(), "fingerprint"
    )
    hits_df = _salted_join_by_block(
        blocks.ask("window bigint", hash_candidate_windows, matched_df),
        windows_df.select("window", "item"),
        "window",
    )
    return _salted_join_by_block(hits_df.distinct(), keyed_items_df, "item")


def _salted_join_by_block(
    requests_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Join block requests to `lookup_df` and drop `join_key`, salting by block to avoid skew from hot keys."""
    salted_df, salted_keys_df = compute_salted_totals(
        checkpointed(requests_df), join_key, "block"
    )
    return salted_df.join(
        salted_keys_df.join(lookup_df, join_key), [join_key, "salt"]
    ).drop(join_key, "salt")


def _distinct_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *hashes])).view(np.int64)


class _HashedWords:
    """The hashed words of a batch of documents or benchmark items."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        words = TextBuffer.of(rows["text"]).lower().words(ALPHANUMERIC)
        self.hashes = words.hashes()
        self.offsets = words.offsets
        self.counts = words.counts()

    def fingerprints(self, length: int) -> tuple[AnchorRuns, np.ndarray]:
        """Return the runs of `length`-word windows that share an anchor k-gram, and the hash of each anchor."""
        ngram_size = min(_NGRAM_WORDS, length)
        runs = winnow(
            self.hashes, self.offsets, length, ngram_size, length - ngram_size + 1
        )
        return runs, hash_ngrams(self.hashes, ngram_size)[runs.anchor]

    def extend(self, sorted_fingerprints: np.ndarray, length: int) -> np.ndarray:
        """Return the start offsets of the `length`-word windows whose fingerprint is in `sorted_fingerprints`."""
        runs, fingerprints = self.fingerprints(length)
        matched_runs = runs.select(find(sorted_fingerprints, fingerprints) >= 0)
        return expand_spans(matched_runs.first, matched_runs.windows)

    def window_lengths(self, window: int) -> list[int]:
        return np.unique(np.minimum(self.counts[self.counts > 0], window)).tolist()

    def of_items(self, length: int, window: int) -> tuple[AnchorRuns, np.ndarray]:
        """Return the runs and fingerprints of the items whose windows have `length` words."""
        runs, fingerprints = self.fingerprints(length)
        mask = (
            np.minimum(self.counts, window)[
                find_segment_indices(self.offsets, runs.first)
            ]
            == length
        )
        return runs.select(mask), fingerprints[mask]


class _WindowIndex:
    """Index of a benchmark's fingerprints and distinct windows of one length, mapping each window to its items."""

    def __init__(self, items: _HashedWords, length: int, window: int):
        self.words, self.length = items.hashes, length
        runs, fingerprints = items.of_items(length, window)
        self.fingerprints = np.unique(fingerprints)
        starts = expand_spans(runs.first, runs.windows)
        hashes = hash_spans(items.hashes, starts, length)
        order = np.argsort(hashes)
        self.heads, self.sizes = find_runs(hashes[order])
        self.hashes, self.starts = hashes[order[self.heads]], starts[order[self.heads]]
        self.items = find_segment_indices(items.offsets, starts[order])

    def occurrences(self, docs: _HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of matching windows in `docs`, and the matched (document, item) row index pairs."""
        starts = docs.extend(self.fingerprints, self.length)
        window_indices = find(self.hashes, hash_spans(docs.hashes, starts, self.length))
        is_match = window_indices >= 0
        for offset in range(self.length):
            is_match &= (
                docs.hashes[starts + offset]
                == self.words[self.starts[window_indices] + offset]
            )
        starts = starts[is_match]
        window_indices = window_indices[is_match]
        doc_rows, window_indices = np.divmod(
            np.unique(
                find_segment_indices(docs.offsets, starts) << 32 | window_indices
            ),
            1 << 32,
        )
        sizes = self.sizes[window_indices]
        return starts, np.stack(
            [
                np.repeat(doc_rows, sizes),
                self.items[expand_spans(self.heads[window_indices], sizes)],
            ]
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.ids = encoded_ids.dictionary
        self.id_numbers = encoded_ids.indices.fill_null(-1).to_numpy()
        words = _HashedWords(items)
        self.windows = [
            _WindowIndex(words, length, window)
            for length in words.window_lengths(window)
        ]

    def overlap(self, rows: pa.RecordBatch | pa.Table) -> Columns:
        docs = _HashedWords(rows)
        spans = [np.empty((2, 0), np.int64)]
        pairs = [np.empty((2, 0), np.int64)]
        for window_index in self.windows:
            starts, matched_pairs = window_index.occurrences(docs)
            spans.append(np.stack([starts, starts + window_index.length]))
            pairs.append(matched_pairs)
        hits, n_hit = spans_by_text(
            *merge_spans(*np.concatenate(spans, axis=1), docs.offsets), docs.offsets
        )
        doc_rows, item_rows = np.concatenate(pairs, axis=1)
        id_indices = self.id_numbers[item_rows]
        doc_rows, id_indices = np.divmod(
            np.unique((doc_rows << 32 | id_indices)[id_indices >= 0]), 1 << 32
        )
        items = make_list_array(
            np.searchsorted(doc_rows, np.arange(len(rows) + 1)),
            self.ids.take(id_indices),
        )
        return {
            "n_words": docs.counts,
            "n_hit": n_hit,
            "hits": hits,
            "items": items,
            "contaminated": n_hit > 0,
        }
