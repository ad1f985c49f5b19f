"""Profiles of a labelled corpus: text lengths and frequent words per class."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from flagstone.functions.text import words
from flagstone.operators.ordering import top_n_per_group
from flagstone.operators.terms import count_frequencies

# Text length bin edges, in characters, used to compute the hate rate.
LENGTH_EDGES = (0, 50, 100, 200, 500, 2000)


def length_counts(posts: DataFrame) -> DataFrame:
    """Compute `n_posts` per `label` and `length`. A corpus of n characters has under sqrt(2n) distinct lengths."""
    return posts.groupBy(
        "label", F.length("content").cast("bigint").alias("length")
    ).agg(count("*").alias("n_posts"))


def histogram(lengths: DataFrame, bins: int = 50) -> DataFrame:
    """Group `length_counts` output into equal-width bins over each class's length range, including empty bins.

    A length on an edge goes to the upper bin. A class with a single length gets a range of width 1.
    """
    class_window = Window.partitionBy("label")
    padding = when(col("shortest") == col("longest"), 0.5).otherwise(0.0)
    low = col("shortest") - padding
    high = col("longest") + padding
    bin_expr = expr(
        f"if(shortest = longest, {bins // 2}, least({bins - 1}, {bins} * (length - shortest) div (longest - shortest)))"
    )
    bin_counts = (
        lengths.withColumns(
            {
                "shortest": F.min("length").over(class_window),
                "longest": F.max("length").over(class_window),
            }
        )
        .groupBy("label", "shortest", "longest", bin_expr.cast("int").alias("bin"))
        .agg(F.sum("n_posts").alias("n_posts"))
        .groupBy("label", "shortest", "longest")
        .agg(map_from_entries(collect_list(struct("bin", "n_posts"))).alias("counts"))
    )
    bin_index = col("bin")
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "label",
        "bin",
        (low + bin_index * (high - low) / bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        coalesce(try_element_at("counts", bin_index), lit(0)).alias("n_posts"),
    )


def hate_rate_by_length(
    lengths: DataFrame, edges: Sequence[int] = LENGTH_EDGES
) -> DataFrame:
    """Compute the hate rate from `length_counts` output for each non-empty bin `bin_low` < length <= `bin_high`."""
    length = col("length")
    bin_exprs = (
        when(
            (length > low) & (length <= high),
            struct(lit(low).alias("bin_low"), lit(high).alias("bin_high")),
        )
        for low, high in pairwise(edges)
    )
    return (
        lengths.withColumn("band", coalesce(*bin_exprs))
        .filter(col("band").isNotNull())
        .groupBy("band.bin_low", "band.bin_high")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum(col("n_posts") * col("label")).alias("n_hate"),
        )
        .withColumn("hate_ratio", col("n_hate") / col("n_posts"))
    )


def word_counts(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute the document frequency `df` and `total` count per `label` and `word`, excluding stop words."""
    frequencies = count_frequencies(
        posts, words(col("content")), ["label"]
    ).withColumnRenamed("term", "word")
    return frequencies.join(stop_words, "word", "left_anti")


def top_words(
    frequencies: DataFrame,
    class_sizes: DataFrame,
    n: int = 20,
    min_df: int = 5,
    max_df: float = 0.8,
) -> DataFrame:
    """Return each class's `n` most frequent words with a document frequency between `min_df` and `max_df * n_posts`."""
    # Broadcast the two class sizes. Decimal arithmetic avoids dropping a word that is exactly at the limit.
    candidates = frequencies.join(broadcast(class_sizes), "label").filter(
        f"df between {min_df} and {max_df}BD * n_posts"
    )
    ranked = top_n_per_group(candidates, ["label"], [desc("total"), "word"], n)
    return ranked.select("label", "rank", "word", "total", "df")


def word_cloud_weights(frequencies: DataFrame, n: int = 100) -> DataFrame:
    """Return each class's `n` most frequent words, with their `weight` relative to its top word."""
    weight = col("total") / F.max("total").over(Window.partitionBy("label"))
    ranked = top_n_per_group(frequencies, ["label"], [desc("total"), "word"], n)
    return ranked.select("label", "word", "total", weight.alias("weight"))
