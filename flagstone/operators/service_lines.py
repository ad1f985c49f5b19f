"""Parse JSON Lines results and errors from an external moderation service."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline_outer,
    lit,
    map_keys,
    try_divide,
    try_element_at,
    when,
)

UNREADABLE = "unreadable"
NO_RESULT = "no_result"
OK = "ok"

_VERDICT_FIELDS = {"flagged": "boolean"}
_CATEGORY_FIELDS = {
    "categories": "map<string, boolean>",
    "category_scores": "map<string, double>",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def _with_parsed_record(lines: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse `line` into a `record` struct, which is null unless the line is exactly one complete JSON object.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the line is wrapped
    in an array, followed by a sentinel that must parse as the second and last element. The array and the
    sentinel use a random field name, so a line that closes the array early cannot forge them.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_FIELD}":['),
            col("line"),
            lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<{fields_ddl}, {_SENTINEL_FIELD}: boolean>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        col("broken").isNull()
        & (array_size(_SENTINEL_FIELD) == 2)
        & get(_SENTINEL_FIELD, 1)[_SENTINEL_FIELD]
    )
    # The generator blocks predicate pushdown, so each line is parsed only once regardless of downstream use.
    return (
        lines.select("*", inline_outer(array(envelope)))
        .withColumn("record", when(is_valid, get(_SENTINEL_FIELD, 0)))
        .drop(_SENTINEL_FIELD, "broken")
    )


def parse_results(lines: DataFrame, with_categories: bool = False) -> DataFrame:
    """Parse each `line`, adding `status`, `custom_id` and the first result's `flagged` value.

    If `with_categories` is set, also add that result's `categories` and `category_scores` maps.
    """
    fields = {**_VERDICT_FIELDS, **(_CATEGORY_FIELDS if with_categories else {})}
    result_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    parsed_df = _with_parsed_record(
        lines,
        f"custom_id: string, response: struct<body: struct<results: array<struct<{result_ddl}>>>>",
    )
    results = col("record.response.body.results")
    status = (
        when(col("record").isNull(), UNREADABLE)
        .when(array_size(results) > 0, OK)
        .otherwise(NO_RESULT)
    )
    return parsed_df.select(
        *lines.columns,
        status.alias("status"),
        "record.custom_id",
        *(get(results, 0)[name].alias(name) for name in fields),
    )


def parse_errors(lines: DataFrame) -> DataFrame:
    """Parse each `line`, adding `status` and the failed request's `custom_id`."""
    status = when(col("record").isNull(), UNREADABLE).otherwise(OK)
    return _with_parsed_record(lines, "custom_id: string").select(
        *lines.columns, status.alias("status"), "record.custom_id"
    )


def is_parseable() -> Column:
    return col("status") != UNREADABLE


def unreadable_lines(results: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the malformed lines from the parsed results and errors, tagged with their source `file`."""
    malformed_results = results.filter(~is_parseable()).select(
        lit("results").alias("file"), "line"
    )
    return malformed_results.union(
        errors.filter(~is_parseable()).select(lit("errors").alias("file"), "line")
    )


def map_keys_or_empty(map_col: str) -> Column:
    """Return the keys of a map column, or an empty array if the map is null."""
    return coalesce(map_keys(map_col), array().cast("array<string>"))


def explode_categories(results: DataFrame) -> DataFrame:
    """Explode each parsed result into one row per `category` in either map, with `marked` and `score`."""
    category = col("category")
    return results.withColumn(
        "category",
        explode(
            array_union(
                map_keys_or_empty("categories"), map_keys_or_empty("category_scores")
            )
        ),
    ).withColumns(
        {
            "marked": try_element_at("categories", category),
            "score": try_element_at("category_scores", category),
        }
    )


def summarize_categories(results: DataFrame) -> DataFrame:
    """Aggregate the evaluated and flagged counts, flag rate, and mean and max score per category."""
    n_evaluated = count("marked")
    n_flagged = count_if("marked")
    return (
        explode_categories(results)
        .groupBy("category")
        .agg(
            n_evaluated.alias("n_judged"),
            n_flagged.alias("n_marked"),
            try_divide(n_flagged, n_evaluated).alias("marked_rate"),
            avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )
