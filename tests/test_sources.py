import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error
from flagstone.sources import storage
from flagstone.sources.tables import read_table, write_table
from tests.odd_rows import TEXTS
from tests.support import physical_plan

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *TEXTS,
    "\r",
    "\n",
    "\r\n",
    "a\rb",
    '"',
    '""',
    '"a"',
    ",",
    "\\",
    '\\"',
    " a ",
    "N/A",
    "\ufeffa",
    "a\x00b",
    "\x00",
    "\x1a",
    "post_id,content,label,content_int",
    "\npost_id,content,label,content_int\n",
    "long " * 300_000,
]
POSTS = [
    (post_id, text, EDGE_CASE_STRINGS[post_id - 1], EDGE_CASE_STRINGS[post_id - 2])
    for post_id, text in enumerate(EDGE_CASE_STRINGS)
]
ROUND_TRIP_ROWS = [
    (post_id, *(value or None for value in values)) for post_id, *values in POSTS
]


def test_overwrite_archives_previous_output(spark, tmp_path):
    original_df = write_table(spark.range(5), f"{tmp_path}/table")
    assert write_table(original_df.filter("id < 2"), f"{tmp_path}/table").count() == 2
    [archived_dir] = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(archived_dir)).count() == 5


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            spark.range(1).select(raise_error("on purpose").cast("long").alias("id")),
            f"{tmp_path}/table",
        )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5


def test_failed_swap_restores_previous_output(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    with pytest.raises(Exception, match="_drafts"), storage.replacing(
        spark, f"{tmp_path}/table"
    ) as staging_dir:
        assert not storage.exists(spark, staging_dir)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5


def test_default_output_dir_is_unique_under_checkpoint_dir(spark):
    output_dir = storage.resolve_output_dir(spark, None, "job")
    assert Path(output_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert output_dir != storage.resolve_output_dir(spark, None, "job")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = physical_plan(
        read_table(spark, small_dir, "score_log", spread=True)
        .filter("p_lr > 0.5")
        .select("score_id")
    )
    assert (
        "GreaterThan(p_lr,0.5)" in plan
        and "ReadSchema: struct<score_id:bigint,p_lr:double>" in plan
    )
