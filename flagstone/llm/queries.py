"""Reports that run each corpus operator with production settings on the full tables in a data directory.

Reports return counts and digests instead of text so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, get, sha2, size, sort_array

from flagstone.llm.decontamination import find_benchmark_overlap
from flagstone.llm.language import fit_language_model, identify_languages
from flagstone.llm.line_dedup import drop_repeated_lines
from flagstone.llm.minhash import MinHash
from flagstone.llm.near_dedup import group_near_copies
from flagstone.llm.packing import pack_documents
from flagstone.llm.quality import score_quality
from flagstone.llm.suffix_array import remove_repeated_bytes
from flagstone.llm.suffix_trees import remove_repeated_passages
from flagstone.llm.toxicity import fit_toxicity_model, score_toxicity
from flagstone.llm.warc import PAGE_COLUMNS, scan_archives, write_archives
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, table_path

_TEXT_COLUMN_TYPES = {"doc_id": "bigint", "text": "string"}
_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_texts(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "documents", _TEXT_COLUMN_TYPES, spread=spread)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def summarize_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the layout of packed pieces with a checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document. Lines found in three or more documents are kept only in the last."""
    cleaned = drop_repeated_lines(read_texts(spark, data_dir, spread=False))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the valid records."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages", PAGE_COLUMNS), archive_dir)
    records = scan_archives(spark, archive_dir).filter("problem is null")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 50-byte substrings against earlier documents."""
    cleaned = remove_repeated_bytes(read_texts(spark, data_dir, spread=False))
    n_spans = size("removed").cast("bigint")
    digest = sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, its quality probability, and whether it is kept."""
    scored, _ = score_quality(read_texts(spark, data_dir))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "p_quality")


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by deduplicating 50-word passages against earlier documents."""
    cleaned = remove_repeated_passages(read_texts(spark, data_dir, spread=False))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, using a network trained without the holdout split."""
    labelled = read_table(
        spark, data_dir, "documents", {**_TEXT_COLUMN_TYPES, "lang": "string"}
    )
    predictions = identify_languages(
        read_texts(spark, data_dir), fit_language_model(labelled.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    overlap = find_benchmark_overlap(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    n_items = size("items").cast("bigint").alias("n_items")
    digest = sha2(items_csv, 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a Jaccard threshold of 0.85."""
    return group_near_copies(read_texts(spark, data_dir), MinHash(threshold=0.85))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and nearest training example. Training excludes the holdout split."""
    docs = read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", {"doc_id": "bigint", "toxic": "int"})
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out()))
    )
    nearest = get("neighbours", 0)["doc_id"].alias("nearest_example")
    return scored.select("doc_id", is_held_out(), "score", "predicted", nearest)


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    docs = read_texts(spark, data_dir, spread=False)
    return summarize_pieces(
        pack_documents(docs, tokenizer_path or default_tokenizer_path())
    )
