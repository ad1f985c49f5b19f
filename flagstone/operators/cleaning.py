"""Clean raw labelled data into rows with text and a 0/1 label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, posexplode

from flagstone.functions.labels import CLASSES, LabelRule, numeric_label, strict_label
from flagstone.functions.text import has_text
from flagstone.sources.tables import require_columns


def clean_labels(
    posts: DataFrame, rule: LabelRule, text: str = "content", label: str = "label"
) -> DataFrame:
    """Return `post_id`, the text column and a 0/1 `label` for posts with text and a label that `rule` can parse."""
    require_columns(posts.columns, ["post_id", text, label], "The labelled input")
    return (
        posts.filter(has_text(col(text)) & col(label).isNotNull())
        .select("post_id", text, rule(col(label)).alias("label"))
        .filter(col("label").isNotNull())
    )


def class_counts(posts: DataFrame) -> DataFrame:
    """Count posts per `label` as `n_posts`."""
    return posts.groupBy("label").agg(count("*").alias("n_posts"))


def profile_raw_labels(posts: DataFrame) -> DataFrame:
    """Return each raw `label`, including null, with its frequency and its value under the strict and numeric rules."""
    total = posts.agg(count("*")).scalar()
    return class_counts(posts).select(
        col("label").alias("raw_label"),
        "n_posts",
        (col("n_posts") / total).alias("share"),
        strict_label(col("label")).alias("strict_label"),
        numeric_label(col("label")).alias("numeric_label"),
    )


def compute_class_weights(posts: DataFrame) -> DataFrame:
    """Return the size of each class present and the sample weights that balance the two classes."""
    class_sizes = posts.agg(
        array(*(count_if(col("label") == label) for label in CLASSES)).alias("sizes")
    )
    n_negative = col("sizes")[0]
    n_posts = col("n_posts")
    total = n_negative + col("sizes")[1]
    return (
        class_sizes.select("sizes", posexplode("sizes").alias("label", "n_posts"))
        .filter(n_posts > 0)
        .select(
            "label",
            "n_posts",
            (n_posts / total).alias("share"),
            (total / (2 * n_posts)).alias("balanced_weight"),
            (n_negative / n_posts).alias("boost_weight"),
        )
    )
