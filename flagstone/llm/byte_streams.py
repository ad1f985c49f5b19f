"""Read files of any size as raw byte streams, from any storage system that Spark supports.

Spark's binary source loads each file into a single row, which takes several times the file size in memory and
fails at 2 GB. The text source streams, but decompresses `.gz` files and aborts at the first corrupt byte. Hadoop's
pass-through codec disables decompression. It also makes a file non-splittable, so one task reads its lines in order.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagstone.llm.arrays import lengths_to_offsets, find_runs
from flagstone.llm.texts import make_list_array

FileFunction = Callable[[str, Iterator[bytes]], Iterable[pa.RecordBatch]]

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# The codec's config key as documented by Hadoop, and its variant in the shaded Hadoop client bundled with Spark.
_EXTENSION_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def map_files(
    spark: SparkSession,
    input_dir: str,
    extension: str,
    schema: str,
    parse_file: FileFunction,
) -> DataFrame:
    """Convert each file with `extension` to rows by calling `parse_file` on its path and byte chunks, without a shuffle.

    Empty files are skipped, and a leading UTF-8 byte-order mark is stripped.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (path, file_size), chunks in groupby(
            _iter_file_chunks(batches), itemgetter(0, 1)
        ):
            yield from parse_file(
                path, _restore_line_endings(path, file_size, map(itemgetter(2), chunks))
            )

    passthrough_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        **dict.fromkeys(_EXTENSION_KEYS, extension),
    }
    lines_df = spark.read.options(**passthrough_options).text(
        input_dir, lineSep="\n", pathGlobFilter=f"*{extension}"
    )
    columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        "cast(value as binary) as line",
    )
    return lines_df.selectExpr(*columns).mapInArrow(process_partition, schema)


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (path, file size, newline-joined lines) for each file in each batch."""
    for batch in batches:
        starts, counts = find_runs(
            batch["file_path"].dictionary_encode().indices.to_numpy()
        )
        chunks = pc.binary_join(
            make_list_array(lengths_to_offsets(counts), batch["line"]),
            pa.scalar(b"\n", batch["line"].type),
        )
        paths, file_sizes = (
            batch[name].take(starts).to_pylist() for name in ("file_path", "file_size")
        )
        yield from zip(paths, file_sizes, chunks.to_pylist())


def _restore_line_endings(
    path: str, file_size: int, chunks: Iterable[bytes]
) -> Iterator[bytes]:
    """Restore the newlines between chunks, and the trailing newline if the file size implies one."""
    bytes_read = 0
    for i, chunk in enumerate(chunks):
        restored = b"\n" + chunk if i else chunk
        bytes_read += len(restored)
        yield restored
    expected_sizes = (file_size, file_size - len(codecs.BOM_UTF8))
    if bytes_read + 1 in expected_sizes:
        yield b"\n"
    elif bytes_read not in expected_sizes:
        raise OSError(
            f"Read {bytes_read} bytes of {path}, which has {file_size}: it was changed, split or unpacked"
        )
