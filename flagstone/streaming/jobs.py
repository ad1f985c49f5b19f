"""Streaming jobs. Each returns a snapshot of its output table when the stream terminates.

Rerun a job with the same `output_dir` to ingest new files or to resume after a stop: every file is
processed exactly once. There are no watermarks, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flagstone.functions.decisions import CALIBRATED_VOTE, TwoModelVote
from flagstone.functions.numbers import are_probabilities
from flagstone.models.ensemble import Vote, resolve_ensemble
from flagstone.operators import merging, metrics, requests, service_lines
from flagstone.plans.inputs import with_two_model_vote
from flagstone.session import cached
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table
from flagstone.streaming.arrivals import Pace, read_table_stream, run
from flagstone.streaming.upserts import UpsertTable

_PREDICTIONS = "request_id bigint, text_index int, label string, confidence double"


def _parquet_stream_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.format("parquet").option("path", path)


def _upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    name: str,
    output_dir: str | None,
    pace: Pace,
) -> DataFrame:
    spark = aggregate_df.sparkSession
    job_dir = resolve_output_dir(spark, output_dir, name)
    table = UpsertTable(spark, f"{job_dir}/{name}", keys, aggregate_df.schema)
    run(
        spark,
        {
            name: aggregate_df.writeStream.outputMode("update").foreachBatch(
                table.upsert
            )
        },
        job_dir,
        pace,
    )
    return table.read()


def stream_predict_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    vote: Vote | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming request once, using the model tables or the trained models in `model_dir`."""
    job_dir = resolve_output_dir(spark, output_dir, "predictions")
    requests_df = read_table_stream(spark, data_dir, "predict_requests", pace)
    ensemble = resolve_ensemble(spark, data_dir, CALIBRATED_VOTE, model_dir, vote)
    table = UpsertTable(
        spark, f"{job_dir}/predictions", [], StructType.fromDDL(_PREDICTIONS)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Large models are applied with joins, which scan the batch more than once and are unsupported on a stream.
        with cached(batch_df):
            table.upsert(requests.predict_texts(batch_df, ensemble), batch_id)

    writers = {
        "predictions": requests.extract_accepted_texts(
            requests_df, requests.STANDARD_LIMITS
        ).writeStream.foreachBatch(score_batch),
        "rejected": _parquet_stream_writer(
            requests.rejected(requests_df, requests.STANDARD_LIMITS),
            f"{job_dir}/rejected",
        ),
    }
    run(spark, writers, job_dir, pace)
    return table.read()


def stream_merge_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the merged table as result and error files arrive in any order.

    The stored table has one narrow row of line counts per id. A micro-batch upserts only the ids it contains
    and reads no text, and an id with millions of lines costs no more than any other.
    The texts are joined and the counts expanded into rows at read time.
    """
    job_dir = resolve_output_dir(spark, output_dir, "merged")
    text_map_df = read_table(spark, data_dir, "text_map")
    labelling_run = merging.LabellingRun(
        text_map_df,
        *(
            read_table_stream(spark, data_dir, name, pace)
            for name in ("result_lines", "error_lines")
        ),
    )
    counts_df = merging.line_counts(labelling_run)
    table = UpsertTable(
        spark, f"{job_dir}/line_counts", ["custom_id"], counts_df.schema
    )
    malformed_df = service_lines.unreadable_lines(
        labelling_run.results(), labelling_run.errors()
    )
    writers = {
        "line_counts": counts_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        ),
        "unreadable_lines": _parquet_stream_writer(
            malformed_df, f"{job_dir}/unreadable_lines"
        ),
    }
    run(spark, writers, job_dir, pace)
    return merging.spell_out(text_map_df, table.read())


def stream_upsert_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest verdict and the verdict count for each id as results and retries arrive."""
    results_df = service_lines.parse_results(
        read_table_stream(spark, data_dir, "result_lines", pace)
    )
    verdicts_df = (
        results_df.dropna(subset=["custom_id", "flagged"])
        .groupBy("custom_id")
        .agg(
            F.max(struct("finished_at", "line_id", "flagged")).alias("latest"),
            count("*").alias("n_verdicts"),
        )
        .select(
            "custom_id",
            "latest.flagged",
            "latest.finished_at",
            "latest.line_id",
            "n_verdicts",
        )
    )
    return _upsert_aggregate(verdicts_df, ["custom_id"], "verdicts", output_dir, pace)


def stream_hourly_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    vote: TwoModelVote = TwoModelVote(),
) -> DataFrame:
    """Maintain the count and mean probability of safe, uncertain and hateful decisions per UTC hour."""
    scores_df = read_table_stream(spark, data_dir, "score_log", pace).filter(
        are_probabilities(*vote.members)
    )
    hourly_df = (
        vote.decide(scores_df)
        .groupBy(window("scored_at", "1 hour"), "label")
        .agg(count("*").alias("n_texts"), avg("p").alias("mean_p"))
        .select(col("window.start").alias("hour_start"), "label", "n_texts", "mean_p")
    )
    return _upsert_aggregate(
        hourly_df, ["hour_start", "label"], "hourly_decisions", output_dir, pace
    )


def stream_client_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    vote: TwoModelVote = TwoModelVote(),
) -> DataFrame:
    """Maintain the confusion matrix, F1 score and unreviewed text count for each client."""
    client_metrics_df = (
        with_two_model_vote(read_table_stream(spark, data_dir, "score_log", pace), vote)
        .groupBy("client_id")
        .agg(
            count_if(col("label").isNull()).alias("n_unreviewed"),
            *metrics.confusion_aggregates(vote.is_hate()),
        )
        .select("*", *metrics.metric_columns("f1"))
    )
    return _upsert_aggregate(
        client_metrics_df, ["client_id"], "client_confusion", output_dir, pace
    )
