"""Jobs that profile the labelled data and produce tables for charting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagstone.functions.labels import numeric_label
from flagstone.functions.text import tokens
from flagstone.operators import cleaning, profiling, sketches
from flagstone.plans.inputs import load_clean_posts
from flagstone.session import cached
from flagstone.sources.reports import write_report
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_lookup, create_small_df, write_tables

_CLASS_NAME = "case label when 0 then 'clean' when 1 then 'hate' else 'all' end"

# SQL expressions for the series, item and value columns of each chart.
_CHART_POINTS = {
    "class_count": (_CLASS_NAME, "'posts'", "n_posts"),
    "length_histogram": (_CLASS_NAME, "bin", "n_posts"),
    "top_words_by_class": (_CLASS_NAME, "word", "total"),
    "word_cloud_terms": (_CLASS_NAME, "word", "weight"),
    "hate_ratio_by_length": ("'all'", "bin_high", "hate_ratio"),
}


def _load_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_counts(load_clean_posts(spark, data_dir, numeric_label))


def _load_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = load_clean_posts(spark, data_dir, numeric_label, spread=True)
    return profiling.word_counts(posts, read_lookup(spark, data_dir, "stop_words"))


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a text length histogram per class, with equal-width bins over that class's range."""
    return profiling.histogram(_load_length_counts(spark, data_dir), bins)


def hate_ratio_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hateful posts in each text length bin."""
    return profiling.hate_rate_by_length(_load_length_counts(spark, data_dir))


def top_words_by_class(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most frequent words per class, excluding stop words and very rare or very common words."""
    class_counts = cleaning.class_counts(
        load_clean_posts(spark, data_dir, numeric_label)
    )
    return profiling.top_words(_load_word_counts(spark, data_dir), class_counts, count)


def word_cloud_terms(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the most frequent words per class, with relative weights for sizing them in a word cloud."""
    return profiling.word_cloud_weights(_load_word_counts(spark, data_dir), count)


def explore_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five chart tables using two scans, and return their data points in one long-format table."""
    output_path = resolve_output_dir(spark, output_dir, "explore")
    with cached(_load_length_counts(spark, data_dir)) as length_counts, cached(
        _load_word_counts(spark, data_dir)
    ) as word_counts:
        class_counts = length_counts.groupBy("label").agg(
            F.sum("n_posts").alias("n_posts")
        )
        charts = {
            "class_count": class_counts,
            "length_histogram": profiling.histogram(length_counts),
            "top_words_by_class": profiling.top_words(word_counts, class_counts),
            "word_cloud_terms": profiling.word_cloud_weights(word_counts),
            "hate_ratio_by_length": profiling.hate_rate_by_length(length_counts),
        }
        saved_tables = write_tables(output_path, charts)
    write_report(spark, output_path, {"posts_per_class": saved_tables["class_count"]})
    points = [
        saved_tables[name].selectExpr(
            f"'{name}' as chart",
            f"{series} as series",
            f"string({item}) as item",
            f"double({value}) as value",
        )
        for name, (series, item, value) in _CHART_POINTS.items()
    ]
    return reduce(DataFrame.union, points)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams per class, to size a vocabulary before fitting it."""
    posts = load_clean_posts(spark, data_dir, spread=True).select(
        "label", tokens(col("content")).alias("tokens")
    )
    estimates = (
        sketches.approx_count_distinct_terms(posts)
        .withColumn("scope", expr(_CLASS_NAME))
        .drop("label")
    )
    expected_keys = [
        {"scope": scope, "ngram": ngram}
        for scope in ("clean", "hate", "all")
        for ngram in (1, 2)
    ]
    return (
        create_small_df(spark, expected_keys, "scope string, ngram int")
        .join(estimates, ["scope", "ngram"], "left")
        .fillna(0)
    )
