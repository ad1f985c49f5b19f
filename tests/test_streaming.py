"""Test that streaming results match batch results regardless of file order, file boundaries and restarts."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagstone.streaming import jobs, jobs_sql
from flagstone.streaming.arrivals import Pace
from flagstone.streaming.upserts import UpsertTable
from tests import odd_rows
from tests.support import START, assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_predict_requests": ["predict_requests"],
    "stream_merge_results": ["result_lines", "error_lines"],
    "stream_upsert_verdicts": ["result_lines"],
    "stream_hourly_decisions": ["score_log"],
    "stream_client_confusion": ["score_log"],
}


class FileStreamSimulator:
    """Deliver each streamed table to a data directory as three shuffled files with decreasing modification times."""

    def __init__(self, source: str, data_dir: Path, streamed_tables: list[str]):
        self.folder = shutil.copytree(
            source,
            data_dir,
            ignore=shutil.ignore_patterns(*(f"{name}.*" for name in streamed_tables)),
        )
        self.tables = {
            name: pq.read_table(f"{source}/{name}.parquet") for name in streamed_tables
        }
        for name in streamed_tables:
            (data_dir / f"{name}.parquet").mkdir()

    def deliver(self, *file_indices: int, only: str | None = None) -> str:
        for name in [only] if only else self.tables:
            row_order = np.random.default_rng(0).permutation(self.tables[name].num_rows)
            for file_index in file_indices:
                path = self.folder / f"{name}.parquet/{file_index}.parquet"
                pq.write_table(self.tables[name].take(row_order[file_index::3]), path)
                os.utime(
                    path, (0, (START - timedelta(days=30 * file_index)).timestamp())
                )
        return str(self.folder)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_files_and_restart(
    spark, odd_dir, tmp_path, name
):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "inbox", STREAMED_TABLES[name])
    job = getattr(jobs, name)
    output_dir = f"{tmp_path}/out"
    job(spark, simulator.deliver(0), output_dir)
    result_df = job(spark, simulator.deliver(1, 2), output_dir, Pace(max_files=1))
    assert_same_rows(result_df, run_sql(getattr(jobs_sql, name.upper()), odd_dir))
    if name == "stream_predict_requests":
        assert sorted(
            row.request_id
            for row in spark.read.parquet(f"{output_dir}/rejected").collect()
        ) == [5, 6, 7, 11]


@pytest.mark.parametrize(
    "order", [("result_lines", "error_lines"), ("error_lines", "result_lines")]
)
def test_errors_and_results_merge_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, order
):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "inbox", list(order))
    for table in order:
        result_df = jobs.stream_merge_results(
            spark, simulator.deliver(0, 1, 2, only=table), f"{tmp_path}/out"
        )
    assert_same_rows(result_df, run_sql(jobs_sql.STREAM_MERGE_RESULTS, odd_dir))
    assert (
        spark.read.parquet(f"{tmp_path}/out/unreadable_lines").count()
        == len(odd_rows.MALFORMED_LINES) + 2
    )


@pytest.mark.parametrize("name", ["stream_upsert_verdicts", "stream_predict_requests"])
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    data_dir = FileStreamSimulator(
        odd_dir, tmp_path / "inbox", STREAMED_TABLES[name]
    ).deliver(0, 1, 2)
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        getattr(jobs, name)(spark, data_dir, f"{tmp_path}/out", Pace(max_files=1))
    result_df = getattr(jobs, name)(
        spark, data_dir, f"{tmp_path}/out", Pace(max_files=1)
    )
    assert_same_rows(result_df, run_sql(getattr(jobs_sql, name.upper()), odd_dir))


def test_upsert_table_compacts_and_keeps_latest_row_per_key(spark, tmp_path):
    def make_updates(batch_id):
        return spark.range(batch_id, batch_id + 2).selectExpr(
            "nullif(id, 2) as key", f"{batch_id} as value"
        )

    table = UpsertTable(
        spark, str(tmp_path), ["key"], make_updates(0).schema, max_parts=2
    )
    for batch_id in range(4):
        table.upsert(make_updates(batch_id), batch_id)
    assert dict(table.read().collect()) == {0: 0, 1: 1, None: 2, 3: 3, 4: 3}
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2
    with pytest.raises(RuntimeError, match="ahead"):
        table.upsert(make_updates(0), 0)


def test_small_batches_do_not_read_or_rewrite_large_base_part(
    spark, tmp_path, monkeypatch
):
    base_df = spark.range(100_000).selectExpr("id as key", "hash(id) as value")
    table = UpsertTable(spark, str(tmp_path), ["key"], base_df.schema)
    original_newest = UpsertTable._newest
    merged_parts = []
    table.upsert(base_df, 0)
    [base_part] = tmp_path.glob("part-*")
    monkeypatch.setattr(
        UpsertTable,
        "_newest",
        lambda self, parts: merged_parts.extend(parts) or original_newest(self, parts),
    )
    for batch_id in range(1, 19):
        table.upsert(
            spark.sql(f"select {batch_id % 5}L as key, {batch_id} as value"), batch_id
        )
    assert len(merged_parts) == 16 and base_part.name not in merged_parts
    assert dict(table.read().filter("key < 5").collect()) == {
        0: 15,
        1: 16,
        2: 17,
        3: 18,
        4: 14,
    }
    assert table.read().count() == 100_000
