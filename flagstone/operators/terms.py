"""Count terms, fit TF-IDF vocabularies and score texts against a term table, entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    get,
    inline,
    inline_outer,
    lit,
    log,
    log2,
    posexplode,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from flagstone.functions.numbers import safe_divide, sigmoid
from flagstone.functions.text import terms
from flagstone.models.features import INTERCEPT, with_tokens
from flagstone.operators.skew import join_lookup
from flagstone.session import get_shuffle_partitions

_MAX_TOP_K_CANDIDATES = 10_000_000


@dataclass(frozen=True)
class VocabularySettings:
    """Keep the `max_terms` most frequent terms with document frequency from `min_df` (count) to `max_df` (fraction)."""

    max_terms: int = 40_000
    max_ngram: int = 2
    min_df: int = 3
    max_df: float = 0.95


def _explode_terms(
    texts: DataFrame, term_array: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Explode an array into one row per `term`. `is_last` flags one occurrence of each distinct term per input row."""
    sorted_terms = texts.select(*group_cols, sort_array(term_array).alias("term"))
    adjacent_pairs = arrays_zip(
        "term", F.slice("term", 2, array_size("term")).alias("next")
    )
    return sorted_terms.select(*group_cols, inline(adjacent_pairs)).withColumn(
        "is_last", ~col("term").eqNullSafe(col("next"))
    )


def count_frequencies(
    texts: DataFrame, term_array: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the document frequency (`df`) and occurrence count (`total`) per group and `term`.

    Only a term's last occurrence in each sorted array counts toward `df`. Both counts therefore come from
    one shuffle with map-side aggregation, and individual (text, term) rows are never shuffled.
    """
    return (
        _explode_terms(texts, term_array, group_cols)
        .groupBy(*group_cols, "term")
        .agg(count_if("is_last").alias("df"), count("*").alias("total"))
    )


def count_terms(texts: DataFrame, key: str, keep_empty: bool = False) -> DataFrame:
    """Compute the term frequency (`tf`) per `key` and `term` from `tokens`.

    Each text's sorted terms are run-length encoded, which avoids a shuffle. If `keep_empty` is set,
    a text without tokens produces one row with null `term` and `tf`.
    """
    sorted_terms = col("ordered")
    run_ends = F.filter(
        sequence(lit(0), array_size(sorted_terms)),
        lambda i: ~get(sorted_terms, i).eqNullSafe(get(sorted_terms, i + 1)),
    )
    previous_ends = F.slice(array_prepend("last", -1), 1, array_size("last"))
    runs = arrays_zip(
        array_distinct(sorted_terms).alias("term"),
        "last",
        previous_ends.alias("before"),
    )
    return (
        texts.select(key, sort_array(terms(col("tokens"))).alias("ordered"))
        .withColumn("last", run_ends)
        .select(key, inline_outer(runs) if keep_empty else inline(runs))
        .selectExpr(key, "term", "bigint(last - before) as tf")
    )


def _top_terms(term_counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` terms by `total`, breaking ties by ascending `term`.

    Every partition sends its local top k to a single task. On a large cluster that is too many candidates,
    so a coarse histogram of the totals first prunes terms that cannot be in the top k.
    """
    if k * get_shuffle_partitions(term_counts.sparkSession) > _MAX_TOP_K_CANDIDATES:
        bin_index = floor(16 * log2("total"))
        histogram = term_counts.groupBy(bin_index.alias("band")).count()
        covers_top_k = F.sum("count").over(Window.orderBy(desc("band"))) >= k
        cutoff_bin = histogram.select(
            when(covers_top_k, col("band")).alias("band")
        ).agg(coalesce(F.max("band"), lit(0)))
        term_counts = term_counts.filter(bin_index >= cutoff_bin.scalar())
    return term_counts.orderBy(desc("total"), "term").limit(k)


def fit_vocabulary(
    texts: DataFrame, n_texts: int, settings: VocabularySettings
) -> DataFrame:
    """Fit a vocabulary on `n_texts` rows of `tokens`, returning `term`, `term_index`, `df`, `total` and `idf`.

    Frequency ties are broken by code-point order, which also determines `term_index`.
    """
    return _build_vocabulary(
        count_frequencies(texts, terms(col("tokens"), settings.max_ngram)),
        n_texts,
        settings,
    )


def count_out_of_fold_frequencies(
    texts: DataFrame, n_folds: int, settings_grid: Sequence[VocabularySettings]
) -> DataFrame:
    """Count every candidate `term` for the vocabularies in `settings_grid`, in one pass over `tokens` and `fold`.

    `df` and `total` are arrays whose element n holds the count excluding fold n.
    """
    terms_by_ngram = {
        settings.max_ngram: terms(col("tokens"), settings.max_ngram)
        for settings in settings_grid
    }

    def sum_out_of_fold(count_col: str) -> Column:
        sums = (
            F.sum(when(col("fold") != fold, col(count_col)).otherwise(0))
            for fold in range(n_folds)
        )
        return array(*sums).alias(count_col)

    occurrences = _explode_terms(texts, terms_by_ngram[max(terms_by_ngram)], ["fold"])
    occurrences = occurrences.withColumns(
        {"df": col("is_last").cast("int"), "total": lit(1)}
    )
    term_counts = occurrences.groupBy("term").agg(
        sum_out_of_fold("df"), sum_out_of_fold("total")
    )
    return term_counts.filter(
        array_max("df") >= min(settings.min_df for settings in settings_grid)
    )


def fit_out_of_fold_vocabulary(
    term_counts: DataFrame, fold: int, n_texts: int, settings: VocabularySettings
) -> DataFrame:
    """Compute the `fit_vocabulary` result for the `n_texts` rows outside `fold` from `count_out_of_fold_frequencies`."""
    train_counts = term_counts.select(
        "term", col("df")[fold].alias("df"), col("total")[fold].alias("total")
    )
    is_within_max_ngram = array_size(split("term", " ")) <= settings.max_ngram
    return _build_vocabulary(
        train_counts.filter(is_within_max_ngram & (col("df") > 0)), n_texts, settings
    )


def _build_vocabulary(
    term_counts: DataFrame, n_texts: int, settings: VocabularySettings
) -> DataFrame:
    max_doc_count = math.floor(Fraction(str(settings.max_df)) * n_texts)
    selected_terms = _top_terms(
        term_counts.filter(col("df").between(settings.min_df, max_doc_count)),
        settings.max_terms,
    )
    indexed_terms = selected_terms.agg(
        collect_list(struct("term", "df", "total")).alias("kept")
    ).select(posexplode(sort_array("kept")).alias("term_index", "entry"))
    idf = log((1 + n_texts) / (1 + col("entry.df"))) + 1
    return indexed_terms.select(
        "entry.term", "term_index", "entry.df", "entry.total", idf.alias("idf")
    )


def linear_scores(
    texts: DataFrame, key: str, model: DataFrame, is_small: bool
) -> DataFrame:
    """Score each `text` against a (`term`, `idf`, `coef`) table, returning matched term count `n_terms` and probability `p`.

    The model is joined with `join_lookup`, so it can be any size. Texts with no matching terms use only the intercept.
    """
    is_intercept = col("term") == INTERCEPT
    intercept = (
        model.filter(is_intercept).agg(coalesce(F.sum("coef"), lit(0.0))).scalar()
    )
    tf_idf = (1 + log("tf")) * col("idf")
    sums = (
        join_lookup(
            count_terms(with_tokens(texts), key, keep_empty=True),
            model.filter(~is_intercept),
            "term",
            is_small,
        )
        .groupBy(key)
        .agg(
            count("idf").alias("n_terms"),
            F.sum(tf_idf * col("coef")).alias("dot"),
            F.sum(tf_idf * tf_idf).alias("squares"),
        )
    )
    p = sigmoid(intercept + safe_divide(col("dot"), sqrt("squares")))
    return sums.select(key, col("n_terms").cast("int"), p.alias("p"))
