"""Directory and small-file helpers for any Hadoop-compatible file system. Nothing here deletes data."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flagstone.session import is_local


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flagstone-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage. The result survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or posixpath.join(get_shared_dir(spark), unique_name(job_name))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` on success, or `path` itself if it does not exist yet.

    Existing output stays readable until the write completes. It is then backed up to the sibling `_replaced`
    directory, so neither a failed run nor a mistyped path loses data. If the new output cannot be moved
    into place, the backup is restored.
    """
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    version = unique_name(name)
    staging_path, backup_path = (
        posixpath.join(parent, subdir, version) for subdir in ("_drafts", "_replaced")
    )
    yield staging_path
    move(spark, path, backup_path)
    try:
        move(spark, staging_path, path)
    finally:
        if not exists(spark, path):
            move(spark, backup_path, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    parent, name = posixpath.split(path)
    fs, temp_path = _get_fs_and_path(
        spark, posixpath.join(parent, unique_name(f"_{name}"))
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(temp_path, hadoop.Path(path), options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Missing file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
