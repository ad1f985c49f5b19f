"""Jobs that monitor scored traffic to prioritize reviews and detect model bias and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from flagstone.functions.decisions import ThreeModelVote, TwoModelVote
from flagstone.functions.numbers import are_probabilities
from flagstone.functions.text import has_text, words
from flagstone.operators import sketches, triage
from flagstone.operators.skew import join_lookup
from flagstone.plans.inputs import load_voted_log
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import (
    is_broadcastable,
    read_lookup,
    read_table,
    write_table,
)


def _is_pending_review() -> Column:
    return col("flagged").isNull() & has_text(col("text"))


def review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: TwoModelVote = TwoModelVote(),
) -> DataFrame:
    """Write a per-client queue of unreviewed texts that are neither safe nor high-confidence hate predictions."""
    is_borderline = (col("p") > vote.low) & (col("p") <= vote.min_hate_confidence)
    pending_df = load_voted_log(spark, data_dir, vote).filter(
        _is_pending_review() & is_borderline
    )
    queue = triage.with_queue_position(pending_df).select(
        "score_id", "client_id", "queue_position", "p", "text"
    )
    return write_table(
        queue, f"{resolve_output_dir(spark, output_dir, 'review')}/queue"
    )


def member_disagreement(
    spark: SparkSession, data_dir: str, count: int = 500
) -> DataFrame:
    """Return the unreviewed texts on which the three models disagree most, to prioritize for labelling."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        _is_pending_review() & are_probabilities(*ThreeModelVote.members)
    )
    return triage.rank_by_disagreement(score_log, ThreeModelVote.members, count)


def false_positive_words(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Measure keyword bias as the false positive rate of the texts containing each word."""
    negatives = load_voted_log(spark, data_dir, vote, spread=True).filter(
        ~col("flagged")
    )
    return triage.false_positive_rate_by_word(
        negatives, vote.is_hate(), read_lookup(spark, data_dir, "stop_words")
    )


def vocabulary_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved vocabulary's daily token coverage. A drop indicates that retraining is needed."""
    score_log = read_table(spark, data_dir, "score_log", spread=True)
    vocabulary = read_table(spark, data_dir, "linear_terms")
    return triage.coverage_by_day(
        score_log, vocabulary, is_broadcastable(spark, data_dir, "linear_terms")
    )


def approx_probability_quantiles(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Estimate the median and tail quantiles of the ensemble probability for each client."""
    return sketches.approx_quantiles(load_voted_log(spark, data_dir, vote), "client_id")


def approx_frequent_words(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Estimate the most frequent words in texts classified as hate, without counting every word."""
    predicted_hate_df = load_voted_log(spark, data_dir, vote, spread=True).filter(
        vote.is_hate()
    )
    occurrences = predicted_hate_df.select(explode(words(col("text"))).alias("word"))
    stop_words = read_table(spark, data_dir, "stop_words").withColumn(
        "is_stop_word", lit(True)
    )
    joined_df = join_lookup(
        occurrences, stop_words, "word", is_broadcastable(spark, data_dir, "stop_words")
    )
    return sketches.estimate_frequent_words(
        joined_df.filter(col("is_stop_word").isNull())
    )
