"""Drop boilerplate lines by probing a sharded perfect-hash index of the corpus's duplicate lines."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, pmod

from flagstone.llm.blocks import (
    DocumentBlocks,
    group_entries_by_key,
    entries,
    repeat_per_entry,
)
from flagstone.llm.frames import (
    Columns,
    doc_ids,
    documents,
    map_texts,
    with_text_columns,
)
from flagstone.llm.perfect_hash import PerfectHash
from flagstone.llm.texts import TextBuffer
from flagstone.sources.storage import checkpointed

_ADDED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
_SHARD_SCHEMA = "shard bigint, bits binary, level_sizes array<bigint>, fingerprints binary, counts binary, keepers binary"
_INT64_MIN = np.iinfo(np.int64).min
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    keys_per_shard: int = 500_000,
    max_broadcast_keys: int = 2_000_000,
    block_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents, keeping each only in the one with the largest id.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A to Z. Lines shorter than
    `min_chars` characters after normalisation are always kept. Replaces `text` and adds `n_lines` (the original
    line count) and `n_dropped`.

    Lines are shuffled only as 128-bit hashes. The index takes about 21 bytes per duplicate line. With up to
    `max_broadcast_keys` keys it is broadcast and the texts are not shuffled; otherwise, document blocks send
    their distinct hashes to the shards for lookup. Both strategies give the same result.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the same id count as
    one document, as do all rows with a null id, which sorts lowest. Other columns pass through unless their names
    collide with the added ones. Empty input yields no rows.
    """
    duplicates_df = checkpointed(_find_duplicate_lines(docs, min_chars))
    num_keys = duplicates_df.count()
    num_shards = max(1, math.ceil(num_keys / keys_per_shard))
    index_df = (
        duplicates_df.withColumn("shard", pmod("high", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_Shard.build, _SHARD_SCHEMA)
    )
    if num_keys <= max_broadcast_keys:
        return _probe_without_shuffle(docs, index_df, num_shards, min_docs, min_chars)
    return _probe_shards(
        DocumentBlocks(docs, _ADDED_SCHEMA, block_bytes),
        index_df,
        num_shards,
        min_docs,
        min_chars,
    )


def _find_duplicate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, document count and largest document id of each line found in two or more documents."""

    def hash_lines(batch: pa.RecordBatch) -> Columns:
        lines = _Lines(batch, min_chars)
        high, low = lines.keys[lines.key_numbers].view(np.int64).T
        return {"high": high, "low": low, "doc_id": lines.docs}

    return (
        map_texts(documents(docs), "high bigint, low bigint, doc_id bigint", hash_lines)
        .groupBy("high", "low")
        .agg(count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .filter("count > 1")
    )


def _probe_without_shuffle(
    docs: DataFrame, index_df: DataFrame, num_shards: int, min_docs: int, min_chars: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in index_df.collect()]
    )

    def make_batch_fn():
        shards = {row["shard"]: _Shard(row) for row in broadcast_index.value}

        def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
            lines = _Lines(batch, min_chars)
            shard_ids, (counts, max_doc_ids) = lines.homes(num_shards), np.zeros(
                (2, len(lines.keys)), np.int64
            )
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                counts[in_shard], max_doc_ids[in_shard] = shard.probe(
                    lines.keys[in_shard]
                )
            return lines.without(counts >= min_docs, max_doc_ids)

        return deduplicate_batch

    return with_text_columns(docs, _ADDED_SCHEMA, make_batch_fn)


def _probe_shards(
    blocks: DocumentBlocks,
    index_df: DataFrame,
    num_shards: int,
    min_docs: int,
    min_chars: int,
) -> DataFrame:
    def build_requests(rows: pa.Table) -> Columns:
        lines = _Lines(rows, min_chars)
        high, low = lines.keys.view(np.int64).T
        return group_entries_by_key(
            "shard",
            lines.homes(num_shards),
            tickets=np.arange(len(high)),
            high=high,
            low=low,
        )

    def look_up_keys(shard_rows: pa.Table, requests: pa.Table) -> pa.Table:
        keys = np.column_stack(
            [entries(requests, "high"), entries(requests, "low")]
        ).view(np.uint64)
        counts, max_doc_ids = np.zeros((2, len(keys)), np.int64)
        for row in shard_rows.to_pylist():
            counts, max_doc_ids = _Shard(row).probe(keys)
        block_ids = repeat_per_entry(requests, "block", "high")
        key_indices = entries(requests, "tickets")
        is_frequent = counts >= min_docs
        return pa.table(
            group_entries_by_key(
                "block",
                block_ids[is_frequent],
                tickets=key_indices[is_frequent],
                keepers=max_doc_ids[is_frequent],
            )
        )

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> Columns:
        lines = _Lines(rows, min_chars)
        key_indices = entries(responses, "tickets")
        is_frequent = np.zeros(len(lines.keys), bool)
        max_doc_ids = np.zeros(len(lines.keys), np.int64)
        is_frequent[key_indices], max_doc_ids[key_indices] = True, entries(
            responses, "keepers"
        )
        return lines.without(is_frequent, max_doc_ids)

    requests_df = blocks.ask(
        "shard bigint, tickets array<int>, high array<bigint>, low array<bigint>",
        build_requests,
    )
    cogrouped = index_df.groupBy("shard").cogroup(requests_df.groupBy("shard"))
    return blocks.finish(
        deduplicate_block,
        cogrouped.applyInArrow(
            look_up_keys, "block bigint, tickets array<int>, keepers array<bigint>"
        ),
    )


class _Shard:
    """A perfect hash and the arrays it indexes. Fingerprints are used to reject keys that are not in the shard."""

    def __init__(self, row: Mapping):
        self.hash = PerfectHash(row["bits"], row["level_sizes"])
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        self.counts = np.frombuffer(row["counts"], np.uint32)
        self.keepers = np.frombuffer(row["keepers"], np.int64)

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        keys = np.column_stack([lines["high"], lines["low"]]).view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
        row = {
            "shard": lines["shard"][0].as_py(),
            "bits": perfect_hash.bits,
            "level_sizes": perfect_hash.level_sizes,
            "fingerprints": by_slot["low"].to_numpy().tobytes(),
            "counts": by_slot["count"]
            .to_numpy()
            .clip(max=np.iinfo(np.uint32).max)
            .astype(np.uint32)
            .tobytes(),
            "keepers": by_slot["keeper"].to_numpy().tobytes(),
        }
        return pa.Table.from_pylist([row])

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's document count (0 if not indexed) and the id of the document that retains the line."""
        slots = self.hash.slots(keys)
        is_member = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return np.where(is_member, self.counts[slots], 0), self.keepers[slots]


class _Lines:
    """The lines of a document batch. `places` indexes those long enough to hash; `keys` holds the distinct hashes."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, min_chars: int):
        self.by_text = [text.split(b"\n") for text in TextBuffer.of(rows["text"])]
        self.n_lines = np.array([len(lines) for lines in self.by_text], np.int64)
        line_indices, key_indices, digests = [], [], {}
        for line_index, key in enumerate(
            line.strip().lower() for lines in self.by_text for line in lines
        ):
            if (
                len(key) >= 4 * min_chars
                or len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars
            ):
                line_indices.append(line_index)
                key_indices.append(
                    digests.setdefault(xxhash.xxh3_128_digest(key), len(digests))
                )
        self.places, self.key_numbers = np.array([line_indices, key_indices], np.int64)
        self.keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        self.docs = np.repeat(doc_ids(rows, _INT64_MIN), self.n_lines)[self.places]

    def homes(self, num_shards: int) -> np.ndarray:
        return self.keys[:, 0].view(np.int64) % num_shards

    def without(self, is_frequent: np.ndarray, max_doc_ids: np.ndarray) -> Columns:
        keep_mask = np.ones(self.n_lines.sum(), bool)
        keep_mask[self.places] = ~is_frequent[self.key_numbers] | (
            max_doc_ids[self.key_numbers] == self.docs
        )
        keep_flags = iter(keep_mask.tolist())
        retained_lines = [
            list(compress(lines, islice(keep_flags, len(lines))))
            for lines in self.by_text
        ]
        texts = pa.array(
            [b"\n".join(lines) for lines in retained_lines], pa.binary()
        ).view(pa.string())
        return {
            "text": texts,
            "n_lines": self.n_lines,
            "n_dropped": self.n_lines - [len(lines) for lines in retained_lines],
        }
