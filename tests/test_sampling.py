import math
from collections import Counter

import pytest

from flagstone.operators import sampling
from flagstone.plans import draws, labelling
from tests.support import assert_same_rows, physical_plan

CLASS_SIZES = [(823, 180), (7, 2), (1, 1), (5, 0), (0, 0)]


def posts(spark, num_clean, num_hate):
    return spark.range(num_clean + num_hate).selectExpr(
        "id * 7 - 50 as post_id", f"int(id >= {num_clean}) as label"
    )


def per_class(df) -> tuple[int, int]:
    counts = Counter(row.label for row in df.collect())
    return counts[0], counts[1]


@pytest.mark.parametrize(("clean", "hate"), CLASS_SIZES)
def test_samples_have_exact_sizes(spark, clean, hate):
    df = posts(spark, clean, hate)
    total = clean + hate
    proportional_counts = (
        (100 * clean // total, 100 * hate // total) if total > 100 else (clean, hate)
    )
    assert sum(per_class(sampling.uniform_sample(df, "post_id", 100))) == min(
        100, total
    )
    assert (
        per_class(sampling.proportional_sample(df, "post_id", 100))
        == proportional_counts
    )
    assert per_class(sampling.capped_sample(df, "post_id", 200)) == (
        min(200, clean),
        min(200, hate),
    )
    assert per_class(sampling.balanced_sample(df, "post_id")) == (min(clean, hate),) * 2


@pytest.mark.parametrize(("clean", "hate"), CLASS_SIZES)
def test_splits_have_exact_sizes_and_are_stratified(spark, clean, hate):
    df = posts(spark, clean, hate)
    total = clean + hate
    test_size = -(-total // 5)
    holdout_size = -(-3 * total // 10)
    cases = [
        (
            sampling.two_way_split(df, "post_id"),
            {"test": test_size, "train": total - test_size},
            1,
        ),
        (
            sampling.three_way_split(df, "post_id"),
            {
                "test": -(-holdout_size // 2),
                "validation": holdout_size // 2,
                "train": total - holdout_size,
            },
            2,
        ),
    ]
    for split, expected, tolerance in cases:
        counts = Counter((row.split, row.label) for row in split.rows.collect())
        assert split.sizes == {
            name: {0: counts[name, 0], 1: counts[name, 1]} for name in expected
        }
        for name, size in expected.items():
            assert counts[name, 0] + counts[name, 1] == size
            assert abs(counts[name, 1] - size * hate / max(total, 1)) <= tolerance


@pytest.mark.parametrize(("clean", "hate"), CLASS_SIZES)
def test_folds_differ_by_at_most_one_row(spark, clean, hate):
    counts = Counter(
        (row.label, row.fold)
        for row in sampling.k_fold_split(
            posts(spark, clean, hate), "post_id"
        ).rows.collect()
    )
    for label, class_size in enumerate((clean, hate)):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_only_on_seed_and_avoids_shuffle(spark):
    df = posts(spark, 800, 200)
    split_df = sampling.two_way_split(df, "post_id").rows
    assert "Exchange" not in physical_plan(split_df)
    assert_same_rows(
        split_df,
        sampling.two_way_split(
            df.repartition(5).sortWithinPartitions("label"), "post_id"
        ).rows,
    )
    assert set(split_df.collect()) != set(
        sampling.two_way_split(df, "post_id", seed=1).rows.collect()
    )


def test_uniform_sample_is_independent_of_key_order(spark):
    counts = Counter(
        row.id // 5_000
        for row in sampling.uniform_sample(spark.range(50_000), "id", 10_000).collect()
    )
    assert sum(counts.values()) == 10_000
    assert all(
        abs(counts[decile] - 1_000) < 4 * math.sqrt(1_000 * 0.9 * 0.8)
        for decile in range(10)
    )


def test_sampling_jobs_return_unchanged_posts(spark, odd_dir):
    cleaned_rows = set(labelling.clean_labels_strict(spark, odd_dir).collect())
    capped_rows = set(draws.sample_stratified_capped(spark, odd_dir, cap=9).collect())
    assert len(capped_rows) == 18 and capped_rows < cleaned_rows
    assert (
        set(draws.sample_stratified_proportional(spark, odd_dir).collect())
        == cleaned_rows
    )
    assert len(set(draws.sample_uniform(spark, odd_dir, size=500).collect())) == 500
    assert {row[:2] for row in draws.stratified_folds(spark, odd_dir).collect()} == {
        row[::2] for row in cleaned_rows
    }


@pytest.mark.parametrize(
    "job", [draws.split_train_test, draws.split_train_validation_test]
)
def test_each_split_partition_can_be_read_independently(
    spark, tiny_dir, empty_dir, tmp_path, job
):
    rows = job(spark, tiny_dir, str(tmp_path)).collect()
    for split_name in {row.split for row in rows}:
        split_df = spark.read.parquet(f"{tmp_path}/posts/split={split_name}")
        assert split_df.columns == ["post_id", "content", "label"]
        assert {row.post_id for row in split_df.collect()} == {
            row.post_id for row in rows if row.split == split_name
        }
    assert job(spark, empty_dir).collect() == []
