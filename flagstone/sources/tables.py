"""Schemas, readers and writers for the Parquet tables in a data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagstone.session import run_concurrently
from flagstone.sources import storage

_SERVICE_LINE_COLUMNS = {
    "line_id": "bigint",
    "finished_at": "timestamp",
    "line": "string",
}

TABLE_SCHEMAS = {
    "labelled_posts": {
        "post_id": "bigint",
        "content": "string",
        "label": "string",
        "content_int": "string",
    },
    "holdout_posts": {"post_id": "bigint", "text": "string", "label": "string"},
    "legacy_posts": {
        "post_id": "bigint",
        "text": "string",
        "moderation_detected": "string",
    },
    "text_map": {"custom_id": "string", "text": "string"},
    "result_lines": _SERVICE_LINE_COLUMNS,
    "error_lines": _SERVICE_LINE_COLUMNS,
    "predict_requests": {
        "request_id": "bigint",
        "client_id": "bigint",
        "received_at": "timestamp",
        "batch_size": "int",
        "texts": "array<string>",
    },
    "score_log": {
        "score_id": "bigint",
        "client_id": "bigint",
        "scored_at": "timestamp",
        "text": "string",
        "p_lr": "double",
        "p_boost_tfidf": "double",
        "p_boost_semantic": "double",
        "flagged": "boolean",
    },
    "stop_words": {"word": "string"},
    "token_vectors": {"token": "string", "embedding": "array<float>"},
    "vocabulary": {
        "term": "string",
        "term_index": "int",
        "df": "bigint",
        "total": "bigint",
        "idf": "double",
    },
    "linear_terms": {"term": "string", "idf": "double", "coef": "double"},
    "tree_nodes": {
        "node_id": "bigint",
        "model": "string",
        "tree_no": "int",
        "is_root": "boolean",
        "is_leaf": "boolean",
        "term": "string",
        "dim": "int",
        "cut": "double",
        "below_id": "bigint",
        "above_id": "bigint",
        "leaf": "double",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

OPTIONAL_COLUMNS = frozenset({"content_int"})

_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_TASK = 128 << 20
_MAX_BROADCAST_FILE_BYTES = 16 << 20


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any required columns missing from `source`."""
    present = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"{source} lacks the required column(s): {', '.join(missing)}")


def conform_to_schema(
    frame: DataFrame, columns: Mapping[str, str], source: str
) -> DataFrame:
    """Select `columns` and cast them to their declared types. Missing optional columns are filled with nulls."""
    require_columns(
        frame.columns,
        [name for name in columns if name not in OPTIONAL_COLUMNS],
        source,
    )
    present = {name.lower() for name in frame.columns}
    return frame.selectExpr(
        *(
            f"cast({name if name in present else 'null'} as {dtype}) as {name}"
            for name, dtype in columns.items()
        )
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Mapping[str, str] | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read a table with its declared schema or the given `columns`. Raise if it or a required column is missing.

    Set `spread` for jobs with expensive per-text processing: it repartitions a table that is too small
    to give every core an input split. Large tables are never repartitioned.
    """
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"Missing table {name}: {path}")
    frame = conform_to_schema(
        spark.read.parquet(path), columns or TABLE_SCHEMAS[name], name
    )
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        size_bytes = storage.size_in_bytes(spark, path)
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if (
            size_bytes < num_cores * _MAX_BYTES_PER_TASK
            and len(frame.inputFiles()) < num_partitions
        ):
            return frame.repartition(num_partitions)
    return frame


def is_broadcastable(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is small enough on disk to broadcast."""
    return (
        storage.size_in_bytes(spark, table_path(data_dir, name))
        <= _MAX_BROADCAST_FILE_BYTES
    )


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table to join with rows pre-aggregated by word. It is broadcast if small, otherwise shuffled."""
    frame = read_table(spark, data_dir, name)
    return frame.hint("broadcast") if is_broadcastable(spark, data_dir, name) else frame


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dictionary: bool = True,
) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any existing output, and return the written table.

    Disable `dictionary` encoding for high-cardinality values, such as vector components.
    """
    spark = frame.sparkSession
    with storage.replacing(spark, path) as target:
        frame.write.option("parquet.enable.dictionary", dictionary).parquet(
            target, partitionBy=list(partition_by)
        )
    return spark.read.schema(frame.schema).parquet(path)


def write_tables(
    output_dir: str, frames: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write several DataFrames concurrently, each to `<output_dir>/<name>`."""
    spark = next(iter(frames.values())).sparkSession
    writes = {
        name: partial(write_table, frame, f"{output_dir}/{name}")
        for name, frame in frames.items()
    }
    return run_concurrently(spark, writes)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows held on the driver, such as report metrics."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
