"""Loaders for the cleaned input datasets shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flagstone.functions.decisions import ThreeModelVote, TwoModelVote
from flagstone.functions.labels import LabelRule, strict_label, yes_no_label
from flagstone.functions.numbers import are_probabilities
from flagstone.models import store
from flagstone.models.features import Features
from flagstone.operators.cleaning import clean_labels
from flagstone.operators.merging import LabellingRun
from flagstone.sources.tables import read_table

LOGGED_MODELS = (*ThreeModelVote.members, "vote")


def load_clean_posts(
    spark: SparkSession,
    data_dir: str,
    label_rule: LabelRule = strict_label,
    spread: bool = False,
) -> DataFrame:
    """Load `post_id`, `content` and `label` for the valid posts in the main labelled dataset."""
    return clean_labels(
        read_table(spark, data_dir, "labelled_posts", spread=spread), label_rule
    )


def load_labelled_texts(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the cleaned posts with `content` renamed to `text`, the column the models expect."""
    return load_clean_posts(spark, data_dir, spread=spread).withColumnRenamed(
        "content", "text"
    )


def load_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `post_id` and `text` for all posts in the main dataset with non-null content, regardless of label."""
    posts = read_table(spark, data_dir, "labelled_posts", spread=True)
    return posts.filter(col("content").isNotNull()).select(
        "post_id", col("content").alias("text")
    )


def load_holdout_texts(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Load `post_id`, `text` and `label` for the valid posts in the holdout dataset."""
    return clean_labels(
        read_table(spark, data_dir, "holdout_posts", spread=spread),
        strict_label,
        text="text",
    )


def load_legacy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `post_id`, `text` and `label` for the valid posts in the legacy dataset."""
    return clean_labels(
        read_table(spark, data_dir, "legacy_posts"),
        yes_no_label,
        "text",
        "moderation_detected",
    )


def load_labelling_run(spark: SparkSession, data_dir: str) -> LabellingRun:
    return LabellingRun(
        *(read_table(spark, data_dir, name) for name in LabellingRun._fields)
    )


def load_token_encoder(spark: SparkSession, data_dir: str) -> Features:
    return store.encoder_from(read_table(spark, data_dir, "token_vectors"))


def with_two_model_vote(score_log: DataFrame, vote: TwoModelVote) -> DataFrame:
    """Keep rows with valid scores from both models, adding the soft vote `p` and the moderator's `label`."""
    return score_log.filter(are_probabilities(*vote.members)).withColumns(
        {"p": vote.probability(), "label": col("flagged").cast("int")}
    )


def load_voted_log(
    spark: SparkSession, data_dir: str, vote: TwoModelVote, spread: bool = False
) -> DataFrame:
    return with_two_model_vote(
        read_table(spark, data_dir, "score_log", spread=spread), vote
    )


def load_reviewed_log(
    spark: SparkSession, data_dir: str, vote: TwoModelVote
) -> DataFrame:
    """Load the rows from `load_voted_log` that a moderator has reviewed."""
    return load_voted_log(spark, data_dir, vote).filter(col("flagged").isNotNull())


def load_traced_log(
    spark: SparkSession, data_dir: str, vote: ThreeModelVote, reviewed: bool = False
) -> DataFrame:
    """Load log rows with valid scores from all three models, adding the vote trace and the moderator's `label`."""
    score_log = read_table(spark, data_dir, "score_log", spread=True).filter(
        are_probabilities(*vote.members)
    )
    if reviewed:
        score_log = score_log.filter(col("flagged").isNotNull())
    return vote.trace(score_log).withColumn("label", col("flagged").cast("int"))


def load_scores_by_model(
    spark: SparkSession, data_dir: str, vote: TwoModelVote, reviewed: bool = True
) -> DataFrame:
    """Unpivot the score log to `label`, `model` and `p`, with one row per valid score from `LOGGED_MODELS`."""
    score_log = read_table(spark, data_dir, "score_log")
    if reviewed:
        score_log = score_log.filter(col("flagged").isNotNull())
    scores = score_log.select(
        col("flagged").cast("int").alias("label"),
        *ThreeModelVote.members,
        when(are_probabilities(*vote.members), vote.probability()).alias("vote"),
    )
    return scores.unpivot("label", list(LOGGED_MODELS), "model", "p").filter(
        are_probabilities("p")
    )
