"""Pipeline from raw documents to packed training sequences, in five stages that are each written to Parquet.

Every stage takes the session, the previous stage's output, and the data directory. All but the last return only
the `DOCUMENT_COLUMNS` present in their input; any other columns are dropped. Nulls in `lang`, `source` and
`n_chars` never cause a row to be dropped, texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flagstone.llm.decontamination import find_benchmark_overlap
from flagstone.llm.language import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from flagstone.llm.line_dedup import drop_repeated_lines
from flagstone.llm.near_dedup import drop_near_copies
from flagstone.llm.packing import pack_documents
from flagstone.llm.queries import (
    default_tokenizer_path,
    is_held_out,
    summarize_pieces,
    read_benchmark,
)
from flagstone.session import get_session
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import table_path, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Below 0.5 so that documents mixing two known languages are kept.
MIN_LANGUAGE_SCORE = 0.4


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or score below `MIN_LANGUAGE_SCORE` for every known language.

    The model is trained on the input's `lang` column. If no document is labelled, only the letter filter applies.
    """
    docs = _select_document_columns(docs)
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(has_letter())
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _select_document_columns(identify_languages(docs, model).filter(is_known))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last document, and recompute `n_chars`.

    Documents left blank by this are dropped. Documents that were already blank are kept; null text becomes empty.
    """
    cleaned_df = drop_repeated_lines(_select_document_columns(docs)).filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        _select_document_columns(docs).columns
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (similarity 0.8). Keep rows with no words or id."""
    return _select_document_columns(drop_near_copies(_select_document_columns(docs)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = find_benchmark_overlap(
        _select_document_columns(docs), read_benchmark(spark, sf_dir)
    )
    return _select_document_columns(flagged_df.filter("not contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per piece with its position, token ids and checksum."""
    return summarize_pieces(
        pack_documents(docs, default_tokenizer_path()), "padding", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    corpus_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{corpus_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(get_session(), args.data, args.output)
