"""Jobs that score labelled data with saved models and report evaluation metrics.

Models are loaded from `model_dir` if given, otherwise from the model tables in the data directory. The
voting configuration saved in `model_dir` is used unless the `vote` argument overrides it.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flagstone.functions.decisions import (
    CALIBRATED_VOTE,
    EVALUATION_VOTE,
    ThreeModelVote,
    TwoModelVote,
)
from flagstone.functions.text import preview
from flagstone.models.ensemble import save_ensemble, resolve_ensemble, resolve_model
from flagstone.operators import curves, metrics, sampling, scoring
from flagstone.operators.training import DECISION_THRESHOLD
from flagstone.plans import inputs
from flagstone.session import cached, run_concurrently
from flagstone.sources.reports import write_report
from flagstone.sources.storage import checkpointed, resolve_output_dir
from flagstone.sources.tables import create_small_df, write_table

_PREVIEW_CHARACTERS = 100
_PROFILE = ("p_min", "p_max", "p_mean", "p_median", "p_std")


def build_metric_sections(
    scored: DataFrame, predicted: Column, thresholds: Sequence[float]
) -> dict:
    """Build the report sections common to all evaluations from the `label` and `p` columns."""
    confusion_matrix = metrics.compute_confusion_matrix(scored, predicted)
    return {
        "summary": metrics.summary(confusion_matrix),
        "per_class": metrics.per_class_report(confusion_matrix),
        "thresholds": metrics.evaluate_thresholds(scored, thresholds),
        "roc": curves.area_under_roc(scored),
    }


def write_evaluation(
    scored: DataFrame,
    predicted: Column,
    folder: str,
    n_first: int = 10,
    n_worst: int = 3,
    **more: object,
) -> dict:
    """Write and return the full evaluation report for posts with `post_id`, `text`, `label` and `p`.

    The posts are cached so that they are scored only once.
    """
    text_preview = preview(col("text"), _PREVIEW_CHARACTERS).alias("text")
    with cached(
        scored.select("post_id", text_preview, "label", "p", lit("all").alias("posts"))
    ) as cached_df:
        sections = build_metric_sections(cached_df, predicted, metrics.THRESHOLDS) | {
            "probabilities": curves.summarize_scores(
                cached_df, "posts", ["all"]
            ).select(*_PROFILE),
            "first_predictions": metrics.first_predictions(
                cached_df, "post_id", predicted, n_first, _PREVIEW_CHARACTERS
            ),
            "worst_errors": metrics.top_misclassifications(
                cached_df, "post_id", predicted, n_worst, _PREVIEW_CHARACTERS
            ),
        }
        return write_report(scored.sparkSession, folder, more | sections)


def evaluate_vote(
    members: DataFrame, vote: TwoModelVote, folder: str, **more: object
) -> dict:
    """Apply `vote` to the member probabilities and write its evaluation report, including weights and thresholds."""
    scored = members.withColumn("p", vote.probability())
    return write_evaluation(scored, vote.is_hate(), folder, vote=asdict(vote), **more)


def _metrics_schema(counts: Sequence[str], ratios: Sequence[str]) -> str:
    return ", ".join(
        [*(f"{name} bigint" for name in counts), *(f"{name} double" for name in ratios)]
    )


def evaluate_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: TwoModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the two-model ensemble on the full holdout set, and save the ensemble alongside the report."""
    output_path = resolve_output_dir(spark, output_dir, "evaluate")
    ensemble = resolve_ensemble(spark, data_dir, EVALUATION_VOTE, model_dir, vote)
    member_scores = scoring.with_probabilities(
        inputs.load_holdout_texts(spark, data_dir), ensemble.models
    )
    steps = {
        "save": partial(save_ensemble, spark, ensemble, f"{output_path}/ensemble"),
        "report": partial(evaluate_vote, member_scores, ensemble.vote, output_path),
    }
    report = run_concurrently(spark, steps)["report"]
    metric_values = dict(
        ChainMap(*report["summary"], *report["roc"], *report["probabilities"])
    )
    return create_small_df(
        spark,
        [metric_values],
        _metrics_schema(
            metrics.CONFUSION_COLUMNS, [*metrics.QUALITY_METRICS, "roc_auc", *_PROFILE]
        ),
    )


def evaluate_lexical_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a fast evaluation of only the linear model on all labelled data, returning metrics per threshold."""
    model = resolve_model(spark, data_dir, "p_lr", model_dir)
    scored = scoring.with_probabilities(
        inputs.load_labelled_texts(spark, data_dir, spread=True), {"p": model}
    )
    output_path = resolve_output_dir(spark, output_dir, "evaluate")
    report = write_evaluation(
        scored, col("p") >= DECISION_THRESHOLD, output_path, n_first=15, n_worst=5
    )
    rows = [row | report["roc"][0] for row in report["thresholds"]]
    return create_small_df(
        spark,
        rows,
        "threshold double, "
        + _metrics_schema(
            metrics.CONFUSION_COLUMNS, [*metrics.QUALITY_METRICS, "roc_auc"]
        ),
    )


def evaluate_ensemble_stages(
    spark: SparkSession,
    data_dir: str,
    vote: ThreeModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute ROC-AUC, Brier score and F1 on the holdout set for each stage of the full ensemble.

    The stages are the three member models, their vote, the rule-adjusted probability and, if there is a
    calibrator, the calibrated probability. Each predicts hate at or above the vote's upper threshold.
    """
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir, vote)
    stages = [*ensemble.vote.members, "raw_prob", "final_prob", "calibrated_prob"]
    traced = checkpointed(
        scoring.classify(inputs.load_holdout_texts(spark, data_dir), ensemble).select(
            "label", *stages
        )
    )
    scores = traced.unpivot("label", stages, "stage", "p").filter(col("p").isNotNull())
    stage_metrics = scores.groupBy("stage").agg(
        metrics.brier_score(col("p")).alias("brier"),
        *metrics.confusion_aggregates(col("p") >= ensemble.vote.high),
    )
    return stage_metrics.join(curves.area_under_roc(scores, ["stage"]), "stage").select(
        "stage", "roc_auc", "brier", *metrics.metric_columns(*metrics.QUALITY_METRICS)
    )


def evaluate_saved_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Reproduce the train/test split and evaluate the saved TF-IDF tree model on the test rows only."""
    output_path = resolve_output_dir(spark, output_dir, "evaluate")
    model = resolve_model(spark, data_dir, "p_boost_tfidf", model_dir)
    posts = sampling.two_way_split(
        inputs.load_labelled_texts(spark, data_dir), "post_id"
    ).rows
    is_test = col("split") == "test"
    is_hate = col("p") > DECISION_THRESHOLD
    scored = scoring.with_probabilities(posts.filter(is_test), {"p": model}).withColumn(
        "predicted", is_hate.cast("int")
    )
    test_predictions = write_table(scored.drop("text"), f"{output_path}/predictions")
    write_report(
        spark,
        output_path,
        build_metric_sections(test_predictions, is_hate, metrics.THRESHOLDS),
    )
    return test_predictions.unionByName(
        posts.filter(~is_test).drop("text"), allowMissingColumns=True
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, patience: int = 50, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved semantic model's holdout ROC-AUC after each tree to find the early stopping point."""
    model = resolve_model(spark, data_dir, "p_boost_semantic", model_dir)
    curve = curves.auc_by_tree(inputs.load_holdout_texts(spark, data_dir), model)
    best_iteration, last_iteration = curves.find_early_stopping_point(curve, patience)
    rows = [
        {
            "n_trees": n_trees,
            "roc_auc": curve[n_trees - 1],
            "is_best": n_trees == best_iteration,
        }
        for n_trees in range(1, last_iteration + 1)
    ]
    return create_small_df(spark, rows, "n_trees int, roc_auc double, is_best boolean")
