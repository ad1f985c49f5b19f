"""Jobs that score posts and serve prediction requests with saved models.

Models are loaded from `model_dir` if provided, or from the model tables in the data directory otherwise.
Models from `model_dir` use the voting configuration saved with them unless `vote` overrides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagstone.functions.decisions import CALIBRATED_VOTE, ThreeModelVote, TwoModelVote
from flagstone.functions.numbers import sigmoid
from flagstone.functions.rules import FLAGS
from flagstone.models.ensemble import (
    Ensemble,
    load_ensemble,
    resolve_ensemble,
    resolve_model,
)
from flagstone.operators import requests, scoring, terms
from flagstone.operators.requests import (
    BULK_LIMITS,
    DEBUG_LIMITS,
    STANDARD_LIMITS,
    ServiceLimits,
)
from flagstone.plans import inputs
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import (
    is_broadcastable,
    read_table,
    write_table,
    write_tables,
)


def score_saved_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's in-vocabulary term count and probability from the saved logistic regression model."""
    posts = inputs.load_all_texts(spark, data_dir)
    model = read_table(spark, data_dir, "linear_terms")
    return terms.linear_scores(
        posts, "post_id", model, is_broadcastable(spark, data_dir, "linear_terms")
    )


def _score_trees(
    spark: SparkSession, data_dir: str, member: str, model_dir: str | None
) -> DataFrame:
    model = resolve_model(spark, data_dir, member, model_dir)
    scored_df = scoring.with_margins(
        inputs.load_all_texts(spark, data_dir), {"margin": model}
    )
    return scored_df.select("post_id", "margin", sigmoid(col("margin")).alias("p"))


def score_saved_tfidf_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each post's log-odds and probability from the saved tree model trained on TF-IDF features."""
    return _score_trees(spark, data_dir, "p_boost_tfidf", model_dir)


def score_saved_semantic_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each post's log-odds and probability from the saved tree model trained on text embeddings."""
    return _score_trees(spark, data_dir, "p_boost_semantic", model_dir)


def classify_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a label and confidence for every post. This is the batch equivalent of the prediction service.

    Models from `model_dir` use their saved voting configuration; the model tables use the full ensemble.
    """
    ensemble = (
        load_ensemble(spark, model_dir)
        if model_dir
        else resolve_ensemble(spark, data_dir, CALIBRATED_VOTE)
    )
    classified_df = scoring.classify(inputs.load_all_texts(spark, data_dir), ensemble)
    predictions = classified_df.select(
        "post_id", col("served_label").alias("label"), "confidence"
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, output_dir, 'classify')}/verdicts"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the limits of the standard, debug and bulk services."""
    statuses = read_table(spark, data_dir, "predict_requests").select(
        "request_id",
        requests.n_texts().alias("n_texts"),
        STANDARD_LIMITS.status().alias("standard_status"),
        DEBUG_LIMITS.status().alias("debug_status"),
        BULK_LIMITS.status().alias("bulk_status"),
    )
    return statuses.distinct()


def _write_predictions_and_rejects(
    predictions: DataFrame, rejected_df: DataFrame, run_dir: str
) -> DataFrame:
    return write_tables(run_dir, {"predictions": predictions, "rejected": rejected_df})[
        "predictions"
    ]


def serve_requests(
    requests_df: DataFrame,
    ensemble: Ensemble,
    limits: ServiceLimits,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `predictions` for requests that pass validation, and write the remaining requests to `rejected`."""
    run_dir = resolve_output_dir(requests_df.sparkSession, output_dir, "predict")
    return _write_predictions_and_rejects(
        requests.predictions(requests_df, limits, ensemble),
        requests.rejected(requests_df, limits),
        run_dir,
    )


def predict_two_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: TwoModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve requests with the lexical and semantic models, downgrading low-confidence hate predictions."""
    ensemble = resolve_ensemble(spark, data_dir, TwoModelVote(), model_dir, vote)
    return serve_requests(
        read_table(spark, data_dir, "predict_requests"),
        ensemble,
        STANDARD_LIMITS,
        output_dir,
    )


def predict_three_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: ThreeModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve requests with the full ensemble: three models, the rule layer and the calibrator."""
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir, vote)
    return serve_requests(
        read_table(spark, data_dir, "predict_requests"),
        ensemble,
        STANDARD_LIMITS,
        output_dir,
    )


def predict_in_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: ThreeModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve bulk requests of any size in chunks, without calibration, and write one response per request."""
    run_dir = resolve_output_dir(spark, output_dir, "predict")
    requests_df = read_table(spark, data_dir, "predict_requests")
    predictions = serve_requests(
        requests_df,
        resolve_ensemble(spark, data_dir, ThreeModelVote(), model_dir, vote),
        BULK_LIMITS,
        run_dir,
    )
    write_table(requests.responses(predictions), f"{run_dir}/responses")
    return predictions


def predict_debug_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vote: ThreeModelVote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a debug trace for each requested text: model scores, rule flags and the probability at each stage."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir, vote)
    traces = scoring.classify(
        requests.extract_accepted_texts(requests_df, DEBUG_LIMITS), ensemble
    ).select(
        "request_id",
        "text_index",
        "text",
        *ensemble.vote.members,
        *FLAGS,
        "multiplier",
        col("raw_prob").alias("raw_ensemble_prob"),
        "final_prob",
        "calibrated_prob",
    )
    return _write_predictions_and_rejects(
        traces,
        requests.rejected(requests_df, DEBUG_LIMITS),
        resolve_output_dir(spark, output_dir, "debug"),
    )
