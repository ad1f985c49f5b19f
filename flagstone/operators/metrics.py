"""Binary classification metrics. Inputs have a ground-truth 0/1 `label` and a probability `p`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    stack,
    struct,
    when,
)

from flagstone.functions.decisions import HATE, SAFE
from flagstone.functions.numbers import safe_divide
from flagstone.functions.text import preview
from flagstone.operators.ordering import top_n_per_group

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)

# Numerator and denominator of each metric, in terms of the confusion matrix counts.
_METRIC_FORMULAS = {
    "wrong_percent": ("100 * (fp + fn)", "tn + fp + fn + tp"),
    "accuracy": ("tn + tp", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
QUALITY_METRICS = ("accuracy", "precision", "recall", "f1")


def confusion_aggregates(predicted: Column) -> list[Column]:
    """Return the tn, fp, fn and tp aggregates for a boolean prediction. Rows with a null label are ignored."""
    cell_index = 2 * col("label") + predicted.cast("int")
    return [
        count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION_COLUMNS)
    ]


def metric_columns(*names: str) -> list[Column]:
    """Return columns that compute the named metrics from confusion matrix counts. Undefined metrics are 0."""
    return [
        safe_divide(*map(expr, _METRIC_FORMULAS[name])).alias(name) for name in names
    ]


def compute_confusion_matrix(
    scored: DataFrame, predicted: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix per group. Without groups, the result always has one row."""
    return scored.groupBy(*groups).agg(*confusion_aggregates(predicted))


def summary(confusion_matrix: DataFrame) -> DataFrame:
    """Return the confusion matrix with the error count, error percentage and overall metrics."""
    return confusion_matrix.select(
        *CONFUSION_COLUMNS,
        expr("fp + fn").alias("n_wrong"),
        *metric_columns("wrong_percent", *QUALITY_METRICS),
    )


def per_class_report(confusion_matrix: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    n_safe = tn + fp
    n_hate = fn + tp
    n_rows = tn + fp + fn + tp
    safe_metrics = [
        safe_divide(tn, tn + fn),
        safe_divide(tn, n_safe),
        safe_divide(2 * tn, 2 * tn + fp + fn),
    ]
    hate_metrics = [
        safe_divide(tp, tp + fp),
        safe_divide(tp, n_hate),
        safe_divide(2 * tp, 2 * tp + fp + fn),
    ]
    null_metric = lit(None).cast("double")
    entries = {
        SAFE: [*safe_metrics, n_safe],
        HATE: [*hate_metrics, n_hate],
        "accuracy": [null_metric, null_metric, safe_divide(tn + tp, n_rows), n_rows],
        "macro avg": [
            *((s + h) / 2 for s, h in zip(safe_metrics, hate_metrics)),
            n_rows,
        ],
        "weighted avg": [
            *(
                safe_divide(s * n_safe + h * n_hate, n_rows)
                for s, h in zip(safe_metrics, hate_metrics)
            ),
            n_rows,
        ],
    }
    values = [value for entry, row in entries.items() for value in (lit(entry), *row)]
    return confusion_matrix.select(
        stack(lit(len(entries)), *values).alias(
            "entry", "precision", "recall", "f1", "support"
        )
    )


def compare_decisions(
    scored: DataFrame, decisions: Sequence[tuple[Mapping[str, object], Column]]
) -> DataFrame:
    """Evaluate decision rules in one pass, returning a row of settings, confusion counts and metrics for each."""
    rows = [
        struct(
            *(lit(value).alias(name) for name, value in settings.items()),
            *confusion_aggregates(predicted),
        )
        for settings, predicted in decisions
    ]
    return (
        scored.agg(array(*rows).alias("rows"))
        .select(inline("rows"))
        .select("*", *metric_columns(*QUALITY_METRICS))
    )


def evaluate_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix and metrics per threshold, predicting hate when `p >= threshold`."""
    return compare_decisions(
        scored,
        [({"threshold": threshold}, col("p") >= threshold) for threshold in thresholds],
    )


def brier_score(probability: Column) -> Column:
    """Return an aggregate for the mean squared error between a probability and the label."""
    return avg((probability - col("label")) ** 2)


def first_predictions(
    scored: DataFrame, key: str, predicted: Column, n: int, preview_length: int
) -> DataFrame:
    """Return the first `n` rows ordered by `key`, with the predicted and actual class and a `text` preview."""
    is_hate = col("label") == 1
    return (
        scored.orderBy(key)
        .limit(n)
        .select(
            key,
            "p",
            when(predicted, HATE).otherwise(SAFE).alias("predicted"),
            when(is_hate, HATE).otherwise(SAFE).alias("actual"),
            (predicted == is_hate).alias("is_match"),
            preview(col("text"), preview_length).alias("preview"),
        )
    )


def top_misclassifications(
    scored: DataFrame, key: str, predicted: Column, n: int, preview_length: int
) -> DataFrame:
    """Return the `n` false positives with the highest `p` and the `n` false negatives with the lowest, ranked."""
    misclassified = scored.filter(predicted != (col("label") == 1)).select(
        when(predicted, "false_positive").otherwise("false_negative").alias("kind"),
        when(predicted, -col("p")).otherwise(col("p")).alias("doubt"),
        key,
        "p",
        preview(col("text"), preview_length).alias("preview"),
    )
    return top_n_per_group(misclassified, ["kind"], ["doubt", key], n).select(
        "kind", "rank", key, "p", "preview"
    )
