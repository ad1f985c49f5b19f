"""Partition documents into size-bounded blocks that exchange lookup requests and responses with hash shards.

A block requests each distinct key once, so a hot key found in most documents costs only one entry per block.
All entries from one block to one shard are batched into the array columns of a single row. Texts are shuffled
only once: Spark reuses that shuffle for every pass over the blocks within a query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from flagstone.llm.arrays import lengths_to_offsets, find_runs
from flagstone.llm.frames import Columns, ColumnAppender, ddl_to_arrow_schema
from flagstone.llm.texts import make_list_array

_MIN_BLOCK_BYTES = 4 << 20
_BYTES_PER_KEY = 16
_BYTES_PER_ROW = 64


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the corpus size as total text bytes plus a fixed per-row overhead."""
    return (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )


def balanced_block_bytes(corpus_bytes: int) -> int:
    """Return the block size for a corpus: 4 MB up to 1 TB, growing to 40 MB at 100 TB.

    This limits skew: the block count never exceeds the number of keys per block, so a hot key requested by every
    block at most doubles the entries in its shard.
    """
    return max(_MIN_BLOCK_BYTES, math.isqrt(_BYTES_PER_KEY * corpus_bytes))


def _sort_documents(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about `block_bytes` of text, for adding the `added_schema` columns.

    The block size defaults to `balanced_block_bytes`. Each block's rows and their order are deterministic across
    passes and task retries.
    """

    def __init__(
        self, docs: DataFrame, added_schema: str, block_bytes: int | None = None
    ):
        self._extension = ColumnAppender(docs, added_schema)
        input_df = self._extension.input
        corpus_bytes = estimate_corpus_bytes(input_df)
        self.count = max(
            1,
            math.ceil(
                corpus_bytes / (block_bytes or balanced_block_bytes(corpus_bytes))
            ),
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count))
        self._blocks = input_df.withColumn("block", block_id).groupBy("block")

    def ask(
        self,
        schema: str,
        compute: Callable[..., Columns],
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `compute` to each block and any earlier responses. Return rows of `schema` plus the source `block`."""
        schema = f"{schema}, block bigint"
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(
            key: tuple, table: pa.Table, *responses: pa.Table
        ) -> pa.Table:
            columns = compute(_sort_documents(table), *responses)
            return pa.table(
                {
                    **columns,
                    "block": np.full(
                        len(columns[arrow_schema.names[0]]), key[0].as_py()
                    ),
                },
                arrow_schema,
            )

        if responses_df is None:
            return self._blocks.applyInArrow(
                lambda key, table: process_block(key, table), schema
            )
        cogrouped = self._blocks.cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, table, responses: process_block(key, table, responses), schema
        )

    def finish(
        self, compute: Callable[[pa.Table, pa.Table], Columns], responses_df: DataFrame
    ) -> DataFrame:
        """Return the documents with the new columns computed from each block and its responses."""
        append_columns = self._extension.appender()

        def process_block(table: pa.Table, responses: pa.Table) -> pa.Table:
            table = _sort_documents(table)
            return append_columns(table, compute(table, responses))

        cogrouped = self._blocks.cogroup(responses_df.groupBy("block"))
        return self._extension.restore(
            cogrouped.applyInArrow(process_block, self._extension.schema)
        )


def group_entries_by_key(
    key_column: str, group_keys: np.ndarray, **fields: np.ndarray
) -> dict[str, pa.Array]:
    """Group entries into one row per distinct key, with the key in `key_column` and a list column for each field."""
    order = np.argsort(group_keys, kind="stable")
    starts, lengths = find_runs(group_keys[order])
    list_columns = {
        field: make_list_array(lengths_to_offsets(lengths), values[order])
        for field, values in fields.items()
    }
    return {key_column: pa.array(group_keys[order[starts]], pa.int64()), **list_columns}


def entries(table: pa.Table, list_column: str) -> np.ndarray:
    """Flatten a list column into a single numpy array."""
    return pc.list_flatten(table[list_column]).to_numpy()


def repeat_per_entry(
    table: pa.Table, value_column: str, list_column: str
) -> np.ndarray:
    """Repeat each row's value in `value_column` once per element of its `list_column`."""
    return np.repeat(
        table[value_column].to_numpy(),
        pc.list_value_length(table[list_column]).to_numpy(),
    )
