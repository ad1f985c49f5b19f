"""Triage of scored traffic: review queue, model disagreement, word bias, vocabulary coverage and rule impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from flagstone.functions.numbers import to_utc_date
from flagstone.functions.rules import FLAGS
from flagstone.functions.text import preview, tokens, words
from flagstone.operators.ordering import (
    RangeBounds,
    with_running_totals,
    top_n_per_group,
)
from flagstone.operators.skew import join_lookup


def with_queue_position(borderline: DataFrame) -> DataFrame:
    """Add a 1-based `queue_position` per client, ordered by `p` descending, then `score_id` ascending."""
    with_sort_key = borderline.withColumn("falling", -col("p"))
    bounds = RangeBounds.of(with_sort_key, ["falling", "score_id"])
    numbered = with_running_totals(
        with_sort_key, ["client_id"], bounds, {"queue_position": lit(1)}
    )
    return numbered.select(*borderline.columns, "queue_position")


def rank_by_disagreement(
    scored: DataFrame, member_columns: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows ranked by `spread`, the range of the ensemble members' probabilities."""
    spreads = scored.select(
        "score_id",
        (greatest(*member_columns) - least(*member_columns)).alias("spread"),
        *member_columns,
        preview(col("text"), 120).alias("preview"),
    )
    return top_n_per_group(spreads, [], [desc("spread"), "score_id"], count).select(
        "rank", *spreads.columns
    )


def false_positive_rate_by_word(
    negatives: DataFrame,
    predicted_hate: Column,
    stop_words: DataFrame,
    min_texts: int = 5,
) -> DataFrame:
    """Compute the false positive `rate` of non-hateful texts containing each `word`, and its `lift` over the overall rate."""
    overall_rate = negatives.agg(avg(predicted_hate.cast("double"))).scalar()
    return (
        negatives.select(
            predicted_hate.alias("wrong"),
            explode(array_distinct(words(col("text")))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_texts"), count_if("wrong").alias("n_false_positives")
        )
        .filter(col("n_texts") >= min_texts)
        .join(stop_words, "word", "left_anti")
        .withColumn("rate", col("n_false_positives") / col("n_texts"))
        .withColumn("lift", try_divide(col("rate"), overall_rate))
    )


def coverage_by_day(
    traffic: DataFrame, vocabulary: DataFrame, is_broadcastable: bool
) -> DataFrame:
    """Compute the share of in-vocabulary tokens per UTC `day`, and count the texts that have none.

    If the vocabulary `is_broadcastable`, tokens are joined and aggregated map-side, so only one narrow row per
    text is shuffled.
    """
    unigrams = vocabulary.filter(~col("term").contains(" ")).select(
        col("term").alias("token"), lit(1).alias("known")
    )
    occurrences = (
        traffic.filter(col("text").isNotNull())
        .select(
            "score_id",
            to_utc_date(col("scored_at")).alias("day"),
            tokens(col("text")).alias("tokens"),
        )
        .select("score_id", "day", explode_outer("tokens").alias("token"))
    )
    per_text = (
        join_lookup(occurrences, unigrams, "token", is_broadcastable)
        .groupBy("score_id", "day")
        .agg(F.count("token").alias("tokens"), F.count("known").alias("known"))
    )
    return per_text.groupBy("day").agg(
        F.count("*").alias("n_texts"),
        F.sum("tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        try_divide(F.sum("known"), F.sum("tokens")).alias("coverage"),
        count_if(col("known") == 0).alias("n_blind"),
    )


def summarize_rule_impact(traced: DataFrame, threshold: float) -> DataFrame:
    """For each rule `flag`, count the labelled texts that trigger it and the predictions the rules fix or break."""
    is_hate = col("label") == 1
    correct_before, correct_after = (
        (col(name) >= threshold) == is_hate for name in ("raw_prob", "final_prob")
    )
    outcomes = traced.groupBy(*FLAGS).agg(
        F.count("*").alias("n_texts"),
        count_if(is_hate).alias("n_flagged"),
        count_if(~correct_before & correct_after).alias("n_mended"),
        count_if(correct_before & ~correct_after).alias("n_spoiled"),
    )
    count_columns = outcomes.columns[len(FLAGS) :]
    flag_structs = [
        struct(
            lit(flag).alias("flag"),
            *(
                expr(f"coalesce(sum(if({flag}, {name}, 0)), 0) as {name}")
                for name in count_columns
            ),
        )
        for flag in FLAGS
    ]
    return outcomes.agg(array(*flag_structs).alias("rows")).select(inline("rows"))
