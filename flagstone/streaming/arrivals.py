"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flagstone.session import SHUFFLE_PARTITIONS_KEY, setting, get_shuffle_partitions
from flagstone.sources import storage
from flagstone.sources.tables import TABLE_SCHEMAS, to_ddl, table_path

# These jobs accept arbitrarily late data and never evict state, so keep it on disk in RocksDB.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size of a streaming job.

    By default, the job processes all available files and stops; rerun it to pick up new ones. Set `every` to
    an interval such as '1 minute' to keep it running. `max_files` limits the files per micro-batch.
    """

    every: str | None = None
    max_files: int = 10_000


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger: Pace
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    if not storage.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"Missing table {name}: {table_path(data_dir, name)}")
    # The file source requires a directory or a glob. Braces form a glob that also matches a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    # By default, Spark ignores files with a modification time more than a week older than the latest file's.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.max_files, maxFileAge="36500d"
    )
    return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(pattern)


def run(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    trigger: Pace,
) -> None:
    """Run streaming queries concurrently from their checkpoints in `output_dir` until all finish or one fails."""
    trigger_args = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    with ExitStack() as query_stack:
        queries = []
        with ExitStack() as settings_stack:
            for key, value in {
                **_STATE_STORE_DEFAULTS,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
            }.items():
                settings_stack.enter_context(
                    setting(spark, key, spark.conf.get(key, None) or value)
                )
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger_args).start(
                        checkpointLocation=f"{output_dir}/checkpoints/{name}"
                    )
                )
                query_stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
