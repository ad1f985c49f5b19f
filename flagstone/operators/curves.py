"""Exact metrics that depend on the global ranking of scores. Inputs have a 0/1 `label` and a score `p`.

Equal scores are aggregated before the shuffle, and distinct scores are sorted within ranges
(see `ordering`), so neither heavily duplicated texts nor a dominant group can overload a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    percentile_approx,
    posexplode_outer,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from flagstone.functions.numbers import safe_divide
from flagstone.models.classifiers import TextModel
from flagstone.operators.metrics import CONFUSION_COLUMNS, metric_columns
from flagstone.operators.ordering import RangeBounds, with_running_totals
from flagstone.operators.scoring import with_staged_margins
from flagstone.operators.selection import ValueRange, find_values_at_ranks
from flagstone.sources.storage import checkpointed

# Approximate number of rows whose margins a task sorts at once, regardless of input size.
_ROWS_PER_RANGE = 250_000
_SAMPLED_PER_RANGE = 100


def _count_labels_by_score(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scored.groupBy(*groups, "p").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def area_under_roc(
    scored: DataFrame,
    groups: Sequence[str] = (),
    bounds: RangeBounds | None = None,
    predicted: Column | None = None,
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `roc_auc` per group. `roc_auc` is null if either class is missing.

    ROC-AUC is the fraction of positive-negative pairs that are concordant (the positive scores higher), with ties
    counting half. A window counts them within each range; cross-range pairs are derived from the range totals.
    If `predicted`, a boolean expression on `p`, is given, the same pass also computes its confusion matrix.
    """
    confusion_exprs = {}
    if predicted is not None:
        outcomes = product(("negatives", "positives"), (~predicted, predicted))
        confusion_exprs = {
            name: when(condition, col(count_col)).otherwise(0)
            for name, (count_col, condition) in zip(CONFUSION_COLUMNS, outcomes)
        }
    running_window = (
        Window.partitionBy(*groups, "range")
        .orderBy("p")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = (
        (bounds or RangeBounds.of(scored, ["p"]))
        .assign(_count_labels_by_score(scored, groups))
        .withColumn(
            "wins",
            col("positives")
            * (F.sum("negatives").over(running_window) - col("negatives") / 2),
        )
        .withColumns(confusion_exprs)
        .groupBy(*groups, "range")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "wins", *confusion_exprs)
            )
        )
    )
    return _combine_range_auc(range_totals, groups, list(confusion_exprs))


def _combine_range_auc(
    range_totals: DataFrame, groups: Sequence[str], confusion_cols: Sequence[str] = ()
) -> DataFrame:
    totals = aggregate(
        sort_array(collect_list(struct("range", "positives", "negatives", "wins"))),
        expr("struct(0L as positives, 0L as negatives, 0D as wins)"),
        lambda acc, x: struct(
            (acc.positives + x.positives).alias("positives"),
            (acc.negatives + x.negatives).alias("negatives"),
            (acc.wins + x.wins + x.positives.cast("double") * acc.negatives).alias(
                "wins"
            ),
        ),
    )
    return (
        range_totals.groupBy(*groups)
        .agg(
            totals.alias("totals"),
            *(F.sum(name).alias(name) for name in confusion_cols),
        )
        .selectExpr(
            *groups,
            *confusion_cols,
            "totals.positives as n_positive",
            "totals.negatives as n_negative",
            "try_divide(totals.wins, double(totals.positives) * totals.negatives) as roc_auc",
        )
    )


def operating_points(
    scored: DataFrame, groups: Sequence[str], range_filter: Column | None = None
) -> DataFrame:
    """Return, per group and distinct `p`, its `positives`, the `tp` and `fp` at that threshold, and their totals.

    `range_filter` selects score ranges by their `tp` and `fp` sums, as in `with_running_totals`.
    """
    label_counts = checkpointed(_count_labels_by_score(scored, groups)).withColumn(
        "falling", -col("p")
    )
    measures = {"tp": col("positives"), "fp": col("negatives")}
    return with_running_totals(
        label_counts,
        groups,
        RangeBounds.of(label_counts, ["falling"]),
        measures,
        range_filter,
    )


def area_under_precision_recall(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positive` and step-wise `average_precision` (null without positives) per group."""
    return (
        operating_points(scored, groups)
        .groupBy(*groups)
        .agg(
            expr("sum(positives + negatives) as n_rows"),
            expr("sum(positives) as n_positive"),
            expr(
                "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) as average_precision"
            ),
        )
    )


def _may_contain_best_f1(groups: Sequence[str]) -> Column:
    """Check whether a score range's F1 upper bound reaches the group's best F1 at the end of any range.

    The upper bound assumes a threshold that includes all of the range's positives and none of its negatives.
    """
    tp = col("tp") + col("own_tp")
    fp = col("fp")
    n_positive = col("total_tp")
    f1_upper_bound = safe_divide(2 * tp, tp + fp + n_positive)
    f1_at_range_end = safe_divide(2 * tp, tp + fp + col("own_fp") + n_positive)
    return (n_positive > 0) & (
        f1_upper_bound >= F.max(f1_at_range_end).over(Window.partitionBy(*groups))
    )


def best_operating_point(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the best-F1 `threshold` and its metrics per group with positives. Ties go to the higher threshold."""
    points = (
        operating_points(scored, groups, _may_contain_best_f1(groups))
        .filter(col("total_tp") > 0)
        .select(
            *groups,
            col("p").alias("threshold"),
            "tp",
            "fp",
            expr("total_tp - tp as fn"),
        )
    )
    best = points.groupBy(*groups).agg(
        F.max(struct(*metric_columns("f1"), "threshold", "tp", "fp", "fn")).alias(
            "best"
        )
    )
    return best.select(*groups, "best.*").select(
        *groups,
        "threshold",
        "tp",
        "fp",
        "fn",
        *metric_columns("precision", "recall"),
        "f1",
    )


def summarize_scores(
    scored: DataFrame, group_col: str, group_names: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max, mean, exact median and population standard deviation of `p` per named group."""

    def get_median_ranks(size: int) -> list[int]:
        return [(size + 1) // 2, size // 2 + 1] if size else []

    group_sizes, values = find_values_at_ranks(
        scored.select(col(group_col).alias("group"), col("p").alias("value")),
        [ValueRange(name, 0.0, 1.0) for name in group_names],
        lambda sizes: {name: get_median_ranks(size) for name, size in sizes.items()},
    )
    medians = [
        when(
            col(group_col) == name,
            sum(values[name, rank] for rank in get_median_ranks(size)) / 2,
        )
        for name, size in group_sizes.items()
    ]
    return scored.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.min("p").alias("p_min"),
        F.max("p").alias("p_max"),
        avg("p").alias("p_mean"),
        coalesce(*medians).alias("p_median"),
        stddev_pop("p").alias("p_std"),
    )


def _range_bounds_by_tree(df: DataFrame, model: TextModel) -> dict[int, list[float]]:
    """Estimate range boundaries for the margins after each tree. They affect partition balance, never results."""
    n_ranges = math.ceil(df.count() / _ROWS_PER_RANGE)
    if n_ranges < 2:
        return {}
    sample = with_staged_margins(
        df.sample(_SAMPLED_PER_RANGE / _ROWS_PER_RANGE, seed=0), model
    )
    # With a plain posexplode, Spark would add a filter for empty arrays that scores every row a second time.
    margins = sample.select(posexplode_outer("stages").alias("tree", "p"))
    edges = percentile_approx(
        "p", [i / n_ranges for i in range(1, n_ranges)], 10 * n_ranges
    )
    return dict(margins.groupBy("tree").agg(edges).collect())


def _count_labels_by_tree(df: DataFrame, model: TextModel) -> DataFrame:
    """Return arrays of the distinct margins `p` and their class counts per Arrow batch, `tree` and `range`."""
    edges_by_tree = _range_bounds_by_tree(df, model)

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for tree, margins in enumerate(
                batch["stages"].flatten().to_numpy().reshape(len(batch), -1).T
            ):
                values, inverse = np.unique(margins, return_inverse=True)
                counts = (
                    np.bincount(inverse, labels == label).astype(np.int32)
                    for label in (1, 0)
                )
                range_ids, offsets = np.unique(
                    np.searchsorted(edges_by_tree.get(tree, []), values),
                    return_index=True,
                )
                arrays = (
                    pa.ListArray.from_arrays(np.append(offsets, len(values)), arr)
                    for arr in (values, *counts)
                )
                columns = [np.full(len(range_ids), tree), range_ids, *arrays]
                yield pa.record_batch(
                    columns, ["tree", "range", "p", "positives", "negatives"]
                )

    schema = "tree bigint, range bigint, p array<double>, positives array<int>, negatives array<int>"
    return (
        with_staged_margins(df, model)
        .select("label", "stages")
        .mapInArrow(count_labels, schema)
    )


def _count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    values, *counts = (
        tallies[name].combine_chunks().flatten().to_numpy()
        for name in ("p", "positives", "negatives")
    )
    inverse = np.unique(values, return_inverse=True)[1]
    positives, negatives = (np.bincount(inverse, count) for count in counts)
    concordant_pairs = (positives * (negatives.cumsum() - negatives / 2)).sum()
    totals = {
        "positives": [int(positives.sum())],
        "negatives": [int(negatives.sum())],
        "wins": [concordant_pairs],
    }
    return pa.table(
        {"tree": tallies["tree"][:1], "range": tallies["range"][:1], **totals}
    )


def auc_by_tree(df: DataFrame, model: TextModel) -> list[float]:
    """Return the ensemble's exact ROC-AUC after each tree, or an empty list if either class is missing.

    Every row has one margin per tree, so margins are shuffled as arrays rather than exploded into rows.
    """
    schema = (
        "tree bigint, range bigint, positives bigint, negatives bigint, wins double"
    )
    range_totals = (
        _count_labels_by_tree(df, model)
        .groupBy("tree", "range")
        .applyInArrow(_count_concordant_pairs, schema)
    )
    curve = (
        _combine_range_auc(range_totals, ["tree"])
        .select("tree", "roc_auc")
        .dropna()
        .collect()
    )
    return [auc for _, auc in sorted(curve)]


def find_early_stopping_point(curve: Iterable[float], patience: int) -> tuple[int, int]:
    """Return the best number of trees and the number at which early stopping triggers or the curve ends."""
    best_n_trees, best_auc, n_trees = 0, -1.0, 0
    for n_trees, auc in enumerate(curve, start=1):
        if auc > best_auc:
            best_n_trees, best_auc = n_trees, auc
        elif n_trees - best_n_trees >= patience:
            break
    return best_n_trees, n_trees
