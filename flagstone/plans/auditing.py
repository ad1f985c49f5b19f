"""Jobs that audit the saved ensemble against labels, its own score log and the external labelling service.

Models are loaded from `model_dir` if given, otherwise from the model tables in the data directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    map_filter,
    map_keys,
    size,
    when,
)

from flagstone.functions.decisions import (
    CALIBRATED_VOTE,
    HATE,
    MAYBE_HATE,
    SAFE,
    ThreeModelVote,
    TwoModelVote,
)
from flagstone.functions.numbers import are_probabilities
from flagstone.models.ensemble import (
    load_vote,
    save_ensemble,
    save_vote,
    resolve_ensemble,
)
from flagstone.operators import merging, metrics, scoring
from flagstone.plans import inputs
from flagstone.plans.evaluation import evaluate_vote
from flagstone.plans.voting import CANDIDATE_VOTES
from flagstone.session import cached
from flagstone.sources.reports import write_report
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, create_small_df, write_table

UNSCORED = "UNSCORED"

_TUNING_RESULT = (
    "setting string, semantic_weight double, lexical_weight double, low_threshold double, high_threshold double, "
    "tuning_f1 double, tn bigint, fp bigint, fn bigint, tp bigint, n_uncertain bigint, f1 double, roc_auc double"
)


def tune_and_evaluate_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    votes: Sequence[TwoModelVote] = CANDIDATE_VOTES,
) -> DataFrame:
    """Select the two-model vote with the best F1 on the labelled data and compare it with the default on the holdout set.

    Ties go to the earlier candidate. The best vote is saved in `model_dir` if given, otherwise with the models in
    `ensemble` under the output directory. Scoring jobs load it along with the models.
    """
    output_path = resolve_output_dir(spark, output_dir, "tune")
    default_vote = TwoModelVote()
    ensemble = resolve_ensemble(spark, data_dir, default_vote, model_dir)
    labelled = scoring.with_probabilities(
        inputs.load_labelled_texts(spark, data_dir, spread=True), ensemble.models
    )
    candidates = list(dict.fromkeys([*votes, default_vote]))
    candidate_metrics = metrics.compare_decisions(
        labelled, [({}, vote.probability() > vote.high) for vote in candidates]
    ).collect()
    tuning_f1 = {vote: row.f1 for vote, row in zip(candidates, candidate_metrics)}
    best_vote = max(votes, key=tuning_f1.get)
    ensemble_dir = model_dir or f"{output_path}/ensemble"
    if model_dir:
        save_vote(spark, best_vote, model_dir)
    else:
        save_ensemble(spark, replace(ensemble, vote=best_vote), ensemble_dir)

    def evaluate_setting(
        member_scores: DataFrame, setting: str, vote: TwoModelVote
    ) -> dict:
        uncertain_count = vote.decide(member_scores).agg(
            count_if(col("label") == MAYBE_HATE).alias("n_uncertain")
        )
        report = evaluate_vote(
            member_scores, vote, f"{output_path}/{setting}", uncertain=uncertain_count
        )
        vote_params = {
            **asdict(vote),
            "low_threshold": vote.low,
            "high_threshold": vote.high,
        }
        metric_values = report["summary"][0] | report["roc"][0] | report["uncertain"][0]
        return {
            "setting": setting,
            **vote_params,
            "tuning_f1": tuning_f1[vote],
            **metric_values,
        }

    votes_by_setting = {
        "default": default_vote,
        "tuned": load_vote(spark, ensemble_dir, TwoModelVote),
    }
    with cached(
        scoring.with_probabilities(
            inputs.load_holdout_texts(spark, data_dir), ensemble.models
        )
    ) as holdout:
        rows = [
            evaluate_setting(holdout, setting, vote)
            for setting, vote in votes_by_setting.items()
        ]
    search_results = [{**asdict(vote), "f1": tuning_f1[vote]} for vote in votes]
    write_report(spark, output_path, {"search": search_results, "holdout": rows})
    return create_small_df(spark, rows, _TUNING_RESULT)


def rescore_logged_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    logged_vote: ThreeModelVote = CALIBRATED_VOTE,
) -> DataFrame:
    """Rescore all logged texts, and count texts and moderator verdicts for each pair of old and new labels.

    Row-level labels are written to `rescored` under the output directory. The old label is derived by applying
    `logged_vote` to the logged probabilities, and is UNSCORED if any of them is missing or invalid.
    """
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir)
    score_log = read_table(spark, data_dir, "score_log", spread=True).filter(
        col("text").isNotNull()
    )
    old_label = when(
        are_probabilities(*logged_vote.members), col("served_label")
    ).otherwise(UNSCORED)
    with_old_label = logged_vote.decide(score_log).select(
        "score_id", "text", "flagged", old_label.alias("old_label")
    )
    with_new_label = scoring.classify(with_old_label, ensemble).withColumnRenamed(
        "served_label", "new_label"
    )
    path = f"{resolve_output_dir(spark, output_dir, 'rescore')}/rescored"
    rescored = write_table(
        with_new_label.select(
            "score_id", "old_label", "new_label", "confidence", "flagged"
        ),
        path,
    )
    return rescored.groupBy("old_label", "new_label").agg(
        count("*").alias("n_texts"),
        count("flagged").alias("n_reviewed"),
        count_if("flagged").alias("n_flagged"),
        avg("confidence").alias("mean_confidence"),
    )


def missed_categories(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the ensemble's predicted label counts and recall for each category marked by the external service.

    Only error-free verdicts are included, and only texts with a marked category are scored.
    """
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir)
    run = inputs.load_labelling_run(spark, data_dir)
    marked_categories = map_keys(
        map_filter("categories", lambda _, is_marked: is_marked)
    )
    results = run.results(with_categories=True).select(
        "custom_id", "flagged", marked_categories.alias("categories")
    )
    marked_texts = merging.training_rows(
        merging.merge(run, results.filter(size("categories") > 0)), keep_errors=False
    )
    label = col("served_label")
    return (
        scoring.classify(marked_texts, ensemble)
        .select(explode("categories").alias("category"), label, "confidence")
        .groupBy("category")
        .agg(
            count("*").alias("n_marked"),
            count_if(label == HATE).alias("n_hate"),
            count_if(label == MAYBE_HATE).alias("n_maybe"),
            count_if(label == SAFE).alias("n_safe"),
            (count_if(label == HATE) / count("*")).alias("recall"),
            avg("confidence").alias("mean_confidence"),
        )
    )
