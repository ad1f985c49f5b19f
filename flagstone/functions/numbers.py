"""Numeric column expressions for probabilities, ratios, vectors and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    date_from_unix_date,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    try_divide,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high]."""
    return greatest(lit(low), least(lit(high), value))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def are_probabilities(*column_names: str) -> Column:
    """Check that all the named columns are in [0, 1]. Never true for null or NaN."""
    return expr(" AND ".join(f"{name} >= 0 AND {name} <= 1" for name in column_names))


def euclidean_norm(vector: Column) -> Column:
    """Return the L2 norm of an array of doubles, or null if it is null or contains a null, NaN or infinity."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: when(acc < float("inf"), sqrt(acc)),
    )


def normalize_vector(vector: Column, norm: Column) -> Column:
    """Divide a vector by its norm. Zero vectors are returned unchanged."""
    return when(norm == 0, vector).when(norm > 0, transform(vector, lambda x: x / norm))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
