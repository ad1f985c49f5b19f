"""Approximate aggregations with documented error bounds and memory use independent of input size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    stack,
)

from flagstone.functions.text import bigrams
from flagstone.operators.selection import ValueRange, split_into_bins
from flagstone.operators.skew import partial_merge_key
from flagstone.sources.tables import create_small_df

PERCENTILES = (5, 25, 50, 75, 95)

_BINS_PER_PASS = 2_048
_HLL_BITS = 14


def approx_quantiles(
    scored_df: DataFrame,
    group_col: str,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 8_192,
) -> DataFrame:
    """Estimate percentiles of `p` with KLL sketches merged in two stages, giving one `estimate` per group and `percent`.

    Exact for groups of up to `sketch_size` rows. At the default size, larger groups have a rank error below 0.04% at 99% confidence.
    """
    quantiles = lit([percentile / 100 for percentile in percentiles])
    sketches_df = (
        scored_df.withColumn("part", partial_merge_key(scored_df))
        .groupBy(group_col, "part")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("p", sketch_size).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n_rows"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumn("estimate", kll_sketch_get_quantile_double("sketch", quantiles))
    )
    return (
        sketches_df.withColumn("percent", lit(list(percentiles)))
        .select(group_col, "n_rows", inline(arrays_zip("percent", "estimate")))
        .select(group_col, "percent", "n_rows", "estimate")
    )


def _count_ambiguous_pairs(span: ValueRange) -> int:
    """Count the positive-negative pairs in a bin whose order is unknown. A single-valued bin has only known ties."""
    return span.marked * (span.rows - span.marked) if span.low < span.high else 0


def _auc_bounds(bins: Sequence[ValueRange]) -> dict:
    positives = negatives = twice_u_statistic = 0
    for span in bins:
        twice_u_statistic += span.marked * (2 * negatives + span.rows - span.marked)
        positives, negatives = (
            positives + span.marked,
            negatives + span.rows - span.marked,
        )
    counts = {"n_positive": positives, "n_negative": negatives}
    if not positives or not negatives:
        return counts
    n_ambiguous = sum(map(_count_ambiguous_pairs, bins))
    numerators = {
        "estimate": twice_u_statistic,
        "auc_low": twice_u_statistic - n_ambiguous,
        "auc_high": twice_u_statistic + n_ambiguous,
    }
    return counts | {
        name: numerator / (2 * positives * negatives)
        for name, numerator in numerators.items()
    }


def _select_bins_to_refine(
    bins: Sequence[ValueRange], tolerance: float
) -> list[ValueRange]:
    """Return the fewest bins to refine so the rest fit within half of `tolerance`, or [] if `tolerance` is already met."""
    max_ambiguous = (
        tolerance
        * sum(span.marked for span in bins)
        * sum(span.rows - span.marked for span in bins)
    )
    sorted_bins = sorted(bins, key=_count_ambiguous_pairs)
    cumulative_pairs = list(accumulate(map(_count_ambiguous_pairs, sorted_bins)))
    return [
        span
        for span, n_pairs in zip(sorted_bins, cumulative_pairs)
        if cumulative_pairs[-1] > max_ambiguous and n_pairs > max_ambiguous / 2
    ]


def bounded_roc_auc(
    scored_df: DataFrame,
    group_col: str,
    group_names: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ROC-AUC for each named group from a histogram of `p`, with bounds at most `tolerance` apart.

    Only pairs within the same bin contribute to the error. One pass is almost always enough; if scores
    are concentrated in a few bins, additional passes refine only those bins.
    """
    values_df = scored_df.select(
        col(group_col).alias("group"), col("p").alias("value"), "label"
    )
    histograms = {name: [ValueRange(name, 0.0, 1.0)] for name in group_names}
    bins_to_refine = [bins[0] for bins in histograms.values()]
    while bins_to_refine:
        refined_bins = split_into_bins(
            values_df,
            bins_to_refine,
            col("label") == 1,
            bins=max(2, _BINS_PER_PASS // len(bins_to_refine)),
        )
        histograms = {
            name: [
                sub_bin for span in bins for sub_bin in refined_bins.get(span, [span])
            ]
            for name, bins in histograms.items()
        }
        bins_to_refine = [
            span
            for bins in histograms.values()
            for span in _select_bins_to_refine(bins, tolerance)
        ]
    return create_small_df(
        scored_df.sparkSession,
        [{group_col: name, **_auc_bounds(bins)} for name, bins in histograms.items()],
        f"{group_col} string, n_positive bigint, n_negative bigint, estimate double, auc_low double, auc_high double",
    )


def approx_count_distinct_terms(posts: DataFrame) -> DataFrame:
    """Compute `n_occurrences` and `n_distinct` for terms in `tokens`, by `label` (null for all labels) and `ngram`.

    `n_distinct` is a HyperLogLog estimate with a standard error below 1%.
    """
    tokens = col("tokens")
    ngrams = stack(lit(2), lit(1), tokens, lit(2), bigrams(tokens)).alias(
        "ngram", "terms"
    )
    ngrams_df = posts.withColumn("part", partial_merge_key(posts)).select(
        "label", "part", ngrams
    )
    partial_sketches_df = (
        ngrams_df.select("label", "ngram", "part", explode("terms").alias("term"))
        .groupBy("label", "ngram", "part")
        .agg(count("*").alias("n"), hll_sketch_agg("term", _HLL_BITS).alias("sketch"))
    )
    return partial_sketches_df.groupingSets(
        [("label", "ngram"), ("ngram",)], "label", "ngram"
    ).agg(
        F.sum("n").alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )


def estimate_frequent_words(
    occurrences: DataFrame, min_support: float = 0.0015, max_error: float = 0.0005
) -> DataFrame:
    """Return each `word` whose count `estimate` is at least `min_support * n_words`, accurate to `max_error * n_words`.

    A frequent-items sketch tracking k items has an error below 3.5/k of the total count. Partial sketches
    are merged in two stages so that no single task receives all of them.
    """
    max_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_support - max_error))
    merged_df = (
        occurrences.withColumn("part", partial_merge_key(occurrences))
        .groupBy("part")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
        # Group by a constant so empty input yields no rows. A global aggregation fails with no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            F.sum("n").alias("n_words"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (word, estimate)", "n_words"
    ).filter(col("estimate") >= min_support * col("n_words"))
