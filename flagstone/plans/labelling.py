"""Jobs that clean the labelled datasets and profile their labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flagstone.functions.labels import numeric_label
from flagstone.operators import cleaning
from flagstone.plans import inputs
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, write_table


def clean_labels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts for training: those with content and a label that normalizes to "0" or "1"."""
    return inputs.load_clean_posts(spark, data_dir)


def clean_labels_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts for exploratory analysis: those with content and a numeric label that truncates to 0 or 1."""
    return inputs.load_clean_posts(spark, data_dir, numeric_label)


def clean_labels_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy posts with true/false, yes/no and 1/0 labels normalized to 1/0."""
    return inputs.load_legacy_texts(spark, data_dir)


def unify_labelled_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the cleaned posts from all three labelled datasets and write one table with a `source` column."""
    sources = {
        "labelled_posts": inputs.load_labelled_texts(spark, data_dir),
        "holdout_posts": inputs.load_holdout_texts(spark, data_dir, spread=False),
        "legacy_posts": inputs.load_legacy_texts(spark, data_dir),
    }
    source_dfs = [
        posts.select(
            lit(name).alias("source"), "post_id", col("text").alias("content"), "label"
        )
        for name, posts in sources.items()
    ]
    return write_table(
        reduce(DataFrame.unionByName, source_dfs),
        f"{resolve_output_dir(spark, output_dir, 'unify')}/unified",
    )


def raw_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per raw label value and show how each label rule parses that value."""
    return cleaning.profile_raw_labels(read_table(spark, data_dir, "labelled_posts"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the weights that linear and tree models use to correct class imbalance."""
    return cleaning.compute_class_weights(inputs.load_clean_posts(spark, data_dir))
