"""Identify languages with a byte-level convolutional network trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from flagstone.llm.byte_network import ByteNetwork
from flagstone.llm.frames import Columns, prepare_lookup_table, with_text_columns
from flagstone.llm.texts import TextBuffer
from flagstone.sources.tables import conform_to_schema

UNDETERMINED = "und"


def has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `languages` follows the network's output order; if it is empty, `network` is None."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, batch: pa.RecordBatch) -> Columns:
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(batch),
                "score": [0.0] * len(batch),
            }
        probs = self.network.probabilities(TextBuffer.of(batch["text"]).lower())
        return {
            "lang_pred": pa.array(self.languages).take(probs.argmax(axis=1)),
            "score": probs.max(axis=1),
        }


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1_000,
    max_texts: int = 20_000,
    excerpt_chars: int = 1_024,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on a bounded, stratified sample. Only the `text` and `lang` columns are read.

    The sample has about `texts_per_language` texts per language and at most `max_texts` in total, balanced across
    languages. Each text contributes `excerpt_chars` characters from a pseudo-random offset. Sampling is hash-based,
    so the model does not depend on row order. Rows with a null language or no letters are dropped, and duplicates
    count once. If no rows remain, an empty model is returned.
    """
    valid_df = (
        conform_to_schema(
            labelled_df, {"text": "string", "lang": "string"}, "the labelled texts"
        )
        .dropna()
        .filter(has_letter())
    )
    hashed_df = valid_df.withColumn(
        "lot", shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    )
    lang_stats_df = hashed_df.groupBy("lang").agg(
        approx_count_distinct("lot").alias("texts"), F.min("lot").alias("first")
    )
    # The hashes in `lot` are uniform, so a text's rank within its language can be approximated without sorting.
    approx_rank = (col("lot") - col("first")) / 2.0**63 * col("texts")
    start = (col("lot") % (greatest(length("text") - excerpt_chars, lit(0)) + 1)).cast(
        "int"
    ) + 1
    excerpts_df = (
        hashed_df.join(prepare_lookup_table(lang_stats_df), "lang")
        .filter(approx_rank < texts_per_language)
        .select(
            approx_rank.alias("place"),
            "lang",
            substring("text", start, excerpt_chars).alias("text"),
        )
    )
    sample = (
        excerpts_df.distinct()
        .orderBy(*excerpts_df.columns)
        .limit(max_texts)
        .toArrow()
        .sort_by("lang")
    )
    if not len(sample):
        return LanguageModel()
    labels = sample["lang"].combine_chunks().dictionary_encode()
    network = ByteNetwork.train(
        TextBuffer.of(sample["text"]).lower(), labels.indices.to_numpy(), steps, seed
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the model's most likely language for the whole text, and its probability as `score`.

    Uses only `text` and needs no shuffle. Texts that are null or have no letters get "und" with score 0, as do all
    texts if the model is empty. Ties go to the language that sorts first. Duplicate rows and null ids get no special
    handling. Other columns pass through unless their names collide with the added ones. Empty input yields no rows.
    """
    return with_text_columns(
        docs, "lang_pred string, score double", lambda: model.predict
    ).withColumns(
        {
            "lang_pred": when(has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter(), col("score")).otherwise(0.0),
        }
    )
