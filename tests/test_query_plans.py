"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from flagstone.operators import curves, ordering
from flagstone.plans import (
    exploration,
    features,
    labelling,
    monitoring,
    prediction,
    quality,
    voting,
)
from flagstone.sources.storage import checkpointed
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

# The keyless shuffle of a scalar subquery, which receives only one row per task.
SINGLE_PARTITION = []


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each shuffle, ordered from the scan upward."""
    return [
        re.findall(r"(\w+)#", partitioning)
        for partitioning in re.findall(r"[ -]Exchange (.*)", plan)
    ][::-1]


@pytest.mark.parametrize(
    "job",
    [
        labelling.clean_labels_strict,
        features.normalize_and_tokenize,
        features.term_counts,
        features.normalize_embeddings,
        voting.vote_two_models,
        voting.apply_calibrator,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert (
        not shuffle_keys(plan) and "Python" not in plan and plan.count("from_json") <= 1
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.confusion_matrix,
        quality.threshold_sweep,
        quality.roc_auc,
        quality.average_precision,
        quality.best_f1_threshold,
        quality.metrics_by_client,
        monitoring.approx_probability_quantiles,
    ],
)
def test_score_jobs_scan_log_once_and_prune_text_column(
    spark, tiny_dir, monkeypatch, job
):
    plans = []
    monkeypatch.setattr(
        curves,
        "checkpointed",
        lambda df: plans.append(physical_plan(df)) or checkpointed(df),
    )
    plans.append(physical_plan(job(spark, tiny_dir)))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", "\n".join(plans))
    assert "text#" not in scanned_columns


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.tfidf_weights, []),
        (prediction.score_saved_linear, [["post_id"], SINGLE_PARTITION]),
        (prediction.score_saved_semantic_trees, []),
        (monitoring.vocabulary_coverage_by_day, [["score_id", "day"], ["day"]]),
        (monitoring.false_positive_words, [["word"], SINGLE_PARTITION]),
        (monitoring.member_disagreement, [["_part"]]),
    ],
)
def test_jobs_shuffle_only_on_expected_keys(spark, tiny_dir, job, expected):
    assert shuffle_keys(physical_plan(job(spark, tiny_dir))) == expected


@pytest.mark.parametrize(
    "job",
    [
        exploration.approx_vocabulary_size,
        monitoring.approx_probability_quantiles,
        monitoring.member_disagreement,
    ],
)
def test_sketch_and_top_k_jobs_do_not_coalesce_input_partitions(spark, tiny_dir, job):
    assert "Coalesce" not in physical_plan(job(spark, tiny_dir))


def test_top_words_applies_partial_limit_before_shuffling_by_class(spark, tiny_dir):
    plan = physical_plan(exploration.top_words_by_class(spark, tiny_dir))
    assert "SortMergeJoin" not in plan and re.search(
        r"WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    "job", [quality.roc_auc, quality.average_precision, quality.metrics_by_client]
)
def test_scores_are_sorted_within_ranges_only(spark, tiny_dir, job):
    windows = re.findall(r"- Window .*", physical_plan(job(spark, tiny_dir)))
    assert windows and all(
        re.search(r"range#|_cell#|_w\d+#", window) for window in windows
    )


def test_candidate_threshold_ranges_are_broadcast_only_within_limit(
    spark, tiny_dir, monkeypatch
):
    assert "Broadcast" in physical_plan(quality.best_f1_threshold(spark, tiny_dir))
    monkeypatch.setattr(ordering, "_MAX_BROADCAST_OFFSETS", 1)
    assert "Broadcast" not in physical_plan(quality.best_f1_threshold(spark, tiny_dir))
