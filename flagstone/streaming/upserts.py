"""A streaming Parquet sink that upserts rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from flagstone.sources import storage

MANIFEST_FILE = "table.json"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each micro-batch adds a directory of changed rows; `read` returns the latest per key.

    Write cost therefore scales with the changes, not the table size. Above `max_parts` directories, the newest
    are compacted; an older part is included only once the newer ones total half its size, so a large base is
    rarely rewritten. The `table.json` manifest lists the active parts and is written last, which makes a batch
    atomic and its replay after a crash idempotent. Without `keys`, the table is append-only.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    max_parts: int = 16

    def _manifest(self) -> dict:
        path = f"{self.folder}/{MANIFEST_FILE}"
        return (
            storage.read_json(self.spark, path)
            if storage.exists(self.spark, path)
            else {"batch": None, "parts": []}
        )

    def _newest(self, parts: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_batch", "long")
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
        if len(parts) < 2 or not self.keys:
            return df
        return (
            df.groupBy(*self.keys)
            .agg(max_by(struct(*schema.names), "_batch").alias("row"))
            .select("row.*")
        )

    def _add(self, df: DataFrame) -> str:
        part = storage.unique_name("part")
        df.write.parquet(f"{self.folder}/{part}")
        return part

    def _compacted(self, parts: Sequence[str]) -> list[str]:
        sizes = [
            storage.size_in_bytes(self.spark, f"{self.folder}/{part}") for part in parts
        ]
        merge_start = len(parts) - 2
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        return [*parts[:merge_start], self._add(self._newest(parts[merge_start:]))]

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch that has at most one row per key. Pass this method to `foreachBatch`."""
        manifest = self._manifest()
        if manifest["parts"] and batch_id < manifest["batch"]:
            raise RuntimeError(
                f"{self.folder} is ahead of the stream's checkpoint; start both anew"
            )
        if batch_id == manifest["batch"] and not self.keys:
            # The replayed batch is already written, but it must still run for the stream to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        parts = [
            *manifest["parts"],
            self._add(batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))),
        ]
        if len(parts) > self.max_parts:
            parts = self._compacted(parts)
        storage.write_json(
            self.spark,
            f"{self.folder}/{MANIFEST_FILE}",
            {"batch": batch_id, "parts": parts},
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._manifest()["parts"]).drop("_batch")
