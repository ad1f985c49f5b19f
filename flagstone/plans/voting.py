"""Jobs that replay and tune the rule layer and ensemble voting using logged model probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from flagstone.functions.decisions import CALIBRATED_VOTE, ThreeModelVote, TwoModelVote
from flagstone.functions.numbers import are_probabilities
from flagstone.functions.rules import FLAGS, RuleSet
from flagstone.models.ensemble import save_vote
from flagstone.operators import metrics, triage
from flagstone.plans import inputs
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, create_small_df

# Candidate configurations for the search: semantic weight, lexical weight and hate threshold.
CANDIDATE_VOTES = tuple(
    TwoModelVote(semantic_weight=semantic, lexical_weight=lexical, high=threshold)
    for semantic, lexical, threshold in [
        (0.7, 0.3, 0.5),
        (0.6, 0.4, 0.6),
        (0.5, 0.5, 0.65),
        (0.4, 0.6, 0.75),
        (0.3, 0.7, 0.8),
        (1.0, 0.0, 0.85),
        (0.0, 1.0, 0.7),
    ]
)


def rule_flags(
    spark: SparkSession, data_dir: str, rules: RuleSet = RuleSet()
) -> DataFrame:
    """Flag quotation, reported speech, condemnation, disclaimers, coded phrases and negation in every text."""
    score_log = read_table(spark, data_dir, "score_log", spread=True)
    return score_log.withColumns(rules.flags(col("text"))).select("score_id", *FLAGS)


def rule_multiplier(
    spark: SparkSession, data_dir: str, rules: RuleSet = RuleSet()
) -> DataFrame:
    """Compute the multiplier that the rule layer applies to each text's hate probability."""
    return rule_flags(spark, data_dir, rules).select(
        "score_id", rules.multiplier().alias("multiplier")
    )


def vote_two_models(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Return the soft vote of the logged lexical and semantic probabilities, with its predicted and served labels."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        are_probabilities(*vote.members)
    )
    return vote.decide(score_log).select(
        "score_id", "p", "level", "label", "confidence", "served_label"
    )


def served_label_outcomes(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Aggregate traffic volume and the moderator-confirmed hate rate by served label.

    Unlike binary metrics, this shows the outcomes in the uncertain band and the review workload it would create.
    """
    score_log = read_table(spark, data_dir, "score_log").filter(
        are_probabilities(*vote.members)
    )
    return (
        vote.decide(score_log)
        .groupBy("served_label")
        .agg(
            count("*").alias("n_texts"),
            count("flagged").alias("n_reviewed"),
            count_if("flagged").alias("n_hate"),
            avg(col("flagged").cast("double")).alias("hate_rate"),
        )
    )


def vote_three_models(
    spark: SparkSession, data_dir: str, vote: ThreeModelVote = ThreeModelVote()
) -> DataFrame:
    """Return the soft vote of the three logged model scores before and after the rule layer, with its label."""
    return inputs.load_traced_log(spark, data_dir, vote).select(
        "score_id",
        "raw_prob",
        "multiplier",
        "final_prob",
        vote.label(col("final_prob")).alias("label"),
    )


def apply_calibrator(
    spark: SparkSession, data_dir: str, vote: ThreeModelVote = CALIBRATED_VOTE
) -> DataFrame:
    """Compare logged predictions before and after calibration. Labels are unchanged if `vote` has no calibrator."""
    return inputs.load_traced_log(spark, data_dir, vote).select(
        "score_id",
        "final_prob",
        "calibrated_prob",
        vote.label(col("final_prob")).alias("label_before"),
        vote.label(coalesce("calibrated_prob", "final_prob")).alias("label_after"),
    )


def rule_impact(
    spark: SparkSession, data_dir: str, vote: ThreeModelVote = ThreeModelVote()
) -> DataFrame:
    """Count the errors that the rule layer corrects and introduces on reviewed texts, per flag."""
    return triage.summarize_rule_impact(
        inputs.load_traced_log(spark, data_dir, vote, reviewed=True), vote.high
    )


def ensemble_config_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    votes: Sequence[TwoModelVote] = CANDIDATE_VOTES,
) -> DataFrame:
    """Compare two-model voting configurations by F1 in one pass and save the best, breaking ties by input order."""
    candidates = [
        (
            {
                "config": config_id,
                "semantic_weight": vote.semantic_weight,
                "lexical_weight": vote.lexical_weight,
                "threshold": vote.high,
            },
            vote.probability() > vote.high,
        )
        for config_id, vote in enumerate(votes, start=1)
    ]
    results = metrics.compare_decisions(
        inputs.load_reviewed_log(spark, data_dir, votes[0]), candidates
    ).drop(*metrics.CONFUSION_COLUMNS)
    rows = results.collect()
    best_row = min(rows, key=lambda row: (-row.f1, row.config))
    save_vote(
        spark,
        votes[best_row.config - 1],
        resolve_output_dir(spark, output_dir, "vote-search"),
    )
    schema = results.withColumn("is_best", lit(False)).schema
    return create_small_df(
        spark, [{**row.asDict(), "is_best": row is best_row} for row in rows], schema
    )
