"""Validate prediction requests against service limits and generate predictions for their texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from flagstone.models.ensemble import Ensemble
from flagstone.operators.scoring import classify

ACCEPTED = "ok"
DEFAULT_BATCH_SIZE = 64


@dataclass(frozen=True)
class ServiceLimits:
    """Request limits for a prediction service. `batch_size` is ignored when `max_batch_size` is unset."""

    max_texts: int | None = None
    max_batch_size: int | None = None

    def status(self) -> Column:
        """Return a column containing `ACCEPTED` or the request's rejection reason."""
        texts = col("texts")
        status = when(texts.isNull() | exists(texts, isnull), "malformed").when(
            n_texts() == 0, "no_texts"
        )
        if self.max_texts:
            status = status.when(n_texts() > self.max_texts, "too_many")
        if self.max_batch_size:
            status = status.when(
                ~col("batch_size").between(1, self.max_batch_size), "bad_batch_size"
            )
        return status.otherwise(ACCEPTED)


STANDARD_LIMITS = ServiceLimits(max_texts=1_000)
DEBUG_LIMITS = ServiceLimits(max_texts=500)
BULK_LIMITS = ServiceLimits(max_batch_size=1_000)


def n_texts() -> Column:
    return coalesce(array_size("texts"), lit(0))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, which are exact duplicates. Streaming state retains every ID indefinitely."""
    if requests.isStreaming:
        # Spark only deduplicates before the shuffle in batch queries; a retry storm would overload one task.
        requests = requests.mapInArrow(_deduplicate_within_batches, requests.schema)
    return requests.dropDuplicates(["request_id"])


def rejected(requests: DataFrame, limits: ServiceLimits) -> DataFrame:
    """Return the deduplicated requests that fail validation, with the rejection `reason`."""
    return deduplicate_requests(
        requests.withColumn("reason", limits.status()).filter(col("reason") != ACCEPTED)
    )


def extract_accepted_texts(requests: DataFrame, limits: ServiceLimits) -> DataFrame:
    """Return `request_id`, `text_index` and `text` for every text in an accepted request.

    Bulk services accept requests of any length, so their texts are repartitioned in chunks of
    `batch_size` to keep one very large request from creating a straggler task.
    """
    texts = deduplicate_requests(requests.filter(limits.status() == ACCEPTED)).select(
        "request_id", "batch_size", posexplode("texts").alias("text_index", "text")
    )
    if limits.max_batch_size:
        texts = texts.repartition(
            "request_id",
            expr(f"text_index div coalesce(batch_size, {DEFAULT_BATCH_SIZE})"),
        )
    return texts.drop("batch_size")


def predict_texts(texts: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Predict a `label` and `confidence` for each row from `extract_accepted_texts`."""
    classified_df = classify(texts, ensemble)
    return classified_df.select(
        "request_id", "text_index", col("served_label").alias("label"), "confidence"
    )


def predictions(
    requests: DataFrame, limits: ServiceLimits, ensemble: Ensemble
) -> DataFrame:
    """Return a prediction for every text in the accepted requests."""
    return predict_texts(extract_accepted_texts(requests, limits), ensemble)


def responses(predictions_df: DataFrame) -> DataFrame:
    """Return one row per request with its `predictions` in text order. Row size is bounded by the request's size."""
    sorted_predictions = sort_array(
        collect_list(struct("text_index", "label", "confidence"))
    )
    return predictions_df.groupBy("request_id").agg(
        lit("success").alias("status"), sorted_predictions.alias("predictions")
    )
