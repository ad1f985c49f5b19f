"""Jobs that evaluate the models against moderator labels in the score log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagstone.functions.decisions import TwoModelVote
from flagstone.operators import curves, metrics, sketches
from flagstone.plans.inputs import (
    LOGGED_MODELS,
    load_reviewed_log,
    load_scores_by_model,
)
from flagstone.sources.tables import create_small_df


def _fill_missing_models(results: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Add a row for each model with no scores, with 0 in the `counts` columns and null in the others."""
    models = create_small_df(
        results.sparkSession,
        [{"model": name} for name in LOGGED_MODELS],
        "model string",
    )
    return models.join(results, "model", "left").fillna(0, list(counts))


def confusion_matrix(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute the ensemble's confusion matrix, error rate and overall metrics."""
    return metrics.summary(
        metrics.compute_confusion_matrix(
            load_reviewed_log(spark, data_dir, vote), vote.is_hate()
        )
    )


def classification_report(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    return metrics.per_class_report(
        metrics.compute_confusion_matrix(
            load_reviewed_log(spark, data_dir, vote), vote.is_hate()
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    vote: TwoModelVote = TwoModelVote(),
    thresholds: Sequence[float] = metrics.THRESHOLDS,
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at each decision threshold."""
    return metrics.evaluate_thresholds(
        load_reviewed_log(spark, data_dir, vote), thresholds
    )


def worst_errors(
    spark: SparkSession,
    data_dir: str,
    vote: TwoModelVote = TwoModelVote(),
    count: int = 5,
) -> DataFrame:
    """Return the ensemble's most confident false positives and false negatives."""
    return metrics.top_misclassifications(
        load_reviewed_log(spark, data_dir, vote), "score_id", vote.is_hate(), count, 100
    )


def preview_predictions(
    spark: SparkSession,
    data_dir: str,
    vote: TwoModelVote = TwoModelVote(),
    count: int = 15,
) -> DataFrame:
    """Return the first `count` reviewed texts with their predicted and actual classes, for spot checks."""
    return metrics.first_predictions(
        load_reviewed_log(spark, data_dir, vote), "score_id", vote.is_hate(), count, 70
    )


def metrics_by_client(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and exact ROC-AUC for each client."""
    client_stats = curves.area_under_roc(
        load_reviewed_log(spark, data_dir, vote),
        ["client_id"],
        predicted=vote.is_hate(),
    )
    return client_stats.select(
        "client_id",
        *metrics.CONFUSION_COLUMNS,
        *metrics.metric_columns("precision", "recall", "f1"),
        "roc_auc",
    )


def roc_auc(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute the exact ROC-AUC for each model and for the ensemble."""
    auc_df = curves.area_under_roc(
        load_scores_by_model(spark, data_dir, vote), ["model"]
    )
    return _fill_missing_models(auc_df, ["n_positive", "n_negative"])


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    vote: TwoModelVote = TwoModelVote(),
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate each model's ROC-AUC with guaranteed bounds, using histograms to avoid shuffling or sorting scores."""
    return sketches.bounded_roc_auc(
        load_scores_by_model(spark, data_dir, vote), "model", LOGGED_MODELS, tolerance
    )


def average_precision(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute the exact step-wise area under the precision-recall curve for each model and for the ensemble."""
    auc_df = curves.area_under_precision_recall(
        load_scores_by_model(spark, data_dir, vote), ["model"]
    )
    return _fill_missing_models(auc_df, ["n_rows", "n_positive"])


def best_f1_threshold(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Find the threshold that maximizes each model's F1, using every distinct score as a candidate."""
    return _fill_missing_models(
        curves.best_operating_point(
            load_scores_by_model(spark, data_dir, vote), ["model"]
        )
    )


def probability_profile(
    spark: SparkSession, data_dir: str, vote: TwoModelVote = TwoModelVote()
) -> DataFrame:
    """Compute each model's score range, mean, exact median and standard deviation, including unreviewed rows."""
    scores = load_scores_by_model(spark, data_dir, vote, reviewed=False)
    return _fill_missing_models(
        curves.summarize_scores(scores, "model", LOGGED_MODELS), ["n_rows"]
    )
