"""Spark helpers for the corpus operators: batched text functions, size-checked broadcasts, salted aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, explode, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagstone.llm.arrays import find_runs
from flagstone.session import get_shuffle_partitions
from flagstone.sources.storage import checkpointed
from flagstone.sources.tables import require_columns

MAX_BROADCAST_ROWS = 500_000
BATCH_BYTES = 1 << 19

Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as bigint, `text` as string, and any `extra_cols`."""
    require_columns(docs.columns, ["doc_id", "text"], "the documents")
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def doc_ids(rows: pa.RecordBatch | pa.Table, fill_value: int) -> np.ndarray:
    return rows["doc_id"].fill_null(fill_value).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about `size` bytes of text each, to bound the size of derived arrays."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts, _ = find_runs(np.cumsum(lengths, dtype=np.int64) // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(df: DataFrame, schema: str, batch_fn: BatchFunction) -> DataFrame:
    """Map each small batch of a DataFrame with a `text` column to any number of rows, without a shuffle."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return df.mapInArrow(process_partition, schema)


class ColumnAppender:
    """Appends the columns in `added_schema`, computed by a Python function, to a DataFrame of documents.

    Pass-through columns get temporary positional aliases, so their names may be duplicated or have special characters.
    """

    def __init__(self, docs: DataFrame, added_schema: str):
        self._added = StructType.fromDDL(added_schema)
        reserved_names = {"doc_id", "text", *self._added.names}
        aliases = [
            name.lower() if name.lower() in reserved_names else f"_{i}"
            for i, name in enumerate(docs.columns)
        ]
        self._names = {
            alias: name
            for alias, name in zip(aliases, docs.columns)
            if alias not in reserved_names
        }
        self.input = documents(docs.toDF(*aliases), *self._names)
        passthrough_fields = [
            field for field in self.input.schema if field.name not in self._added.names
        ]
        self.schema = StructType([*passthrough_fields, *self._added])

    def appender(self) -> Callable:
        """Return a function that appends the new columns to a batch or table of input rows."""
        added_schema = to_arrow_schema(self._added)
        names = self.schema.names

        def append(rows: pa.RecordBatch | pa.Table, columns: Columns):
            passthrough_cols = rows.select(names[: -len(added_schema)]).columns
            return type(rows).from_arrays(
                [
                    *passthrough_cols,
                    *pa.RecordBatch.from_pydict(columns, added_schema).columns,
                ],
                names,
            )

        return append

    def restore(self, output: DataFrame) -> DataFrame:
        return output.toDF(*(self._names.get(name, name) for name in output.columns))


def with_text_columns(
    docs: DataFrame, added_schema: str, start: Callable[[], BatchFunction]
) -> DataFrame:
    """Add columns to documents without a shuffle. Each task calls `start` once to create its batch function."""
    column_appender = ColumnAppender(docs, added_schema)
    append = column_appender.appender()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = start()
        for batch in split_batches(batches):
            yield append(batch, batch_fn(batch))

    return column_appender.restore(
        column_appender.input.mapInArrow(process_partition, column_appender.schema)
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its row count is small enough. Assumes narrow rows."""
    lookup_df = checkpointed(df)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def compute_salted_totals(
    df: DataFrame, key: str, salt_by: Column | str, *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the salted rows and their per-key aggregates, for a skew-resistant join on `key` and `salt`.

    The salt is derived from `salt_by`. Aggregates are computed once per key and replicated only for the salts
    present in that key's rows, so a small group costs no more than in an unsalted join.
    """
    salted_df = df.withColumn(
        "salt", pmod(F.hash(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    totals_df = salted_df.groupBy(key).agg(
        *agg_exprs, collect_set("salt").alias("salt")
    )
    return salted_df, totals_df.withColumn("salt", explode("salt"))


def with_group_totals(
    df: DataFrame, key: str, salt_by: Column | str, *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregate but salted to spread large groups across tasks."""
    salted_df, totals_df = compute_salted_totals(df, key, salt_by, *agg_exprs)
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")
