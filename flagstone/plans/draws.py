"""Jobs that sample, balance and split the labelled data. Results are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagstone.operators import sampling
from flagstone.operators.sampling import SEED, Split
from flagstone.plans.inputs import load_clean_posts
from flagstone.sources.files import write_csv
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, write_table


def sample_uniform(
    spark: SparkSession, data_dir: str, size: int = 1_500, seed: int = SEED
) -> DataFrame:
    """Return a uniform random sample of exactly `size` raw posts, for quick experiments."""
    posts = read_table(spark, data_dir, "labelled_posts").select(
        "post_id", "content", "label"
    )
    return sampling.uniform_sample(posts, "post_id", size, seed)


def sample_stratified_proportional(
    spark: SparkSession, data_dir: str, size: int = 30_000, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of up to `size` clean posts that preserves the class proportions."""
    return sampling.proportional_sample(
        load_clean_posts(spark, data_dir), "post_id", size, seed
    )


def sample_stratified_capped(
    spark: SparkSession, data_dir: str, cap: int = 25_000, seed: int = SEED
) -> DataFrame:
    """Return an evaluation sample with at most `cap` clean posts per class."""
    return sampling.capped_sample(
        load_clean_posts(spark, data_dir), "post_id", cap, seed
    )


def balance_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Undersample the majority class to the size of the minority class, and export the result as CSV."""
    balanced = sampling.balanced_sample(
        load_clean_posts(spark, data_dir), "post_id", seed
    )
    write_csv(
        balanced, f"{resolve_output_dir(spark, output_dir, 'balance')}/balanced.csv"
    )
    return balanced


def _write_split(split: Split, output_dir: str | None) -> DataFrame:
    path = f"{resolve_output_dir(split.rows.sparkSession, output_dir, 'split')}/posts"
    return write_table(split.rows, path, partition_by=["split"]).select(
        "post_id", "label", "split"
    )


def split_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a stratified 80/20 split of the clean posts, partitioned by `split`."""
    return _write_split(
        sampling.two_way_split(load_clean_posts(spark, data_dir), "post_id", seed=seed),
        output_dir,
    )


def split_train_validation_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a stratified 70/15/15 split of the clean posts, partitioned by `split`."""
    return _write_split(
        sampling.three_way_split(
            load_clean_posts(spark, data_dir), "post_id", seed=seed
        ),
        output_dir,
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, count: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign the clean posts to `count` cross-validation folds, stratified by class."""
    return sampling.k_fold_split(
        load_clean_posts(spark, data_dir), "post_id", count, seed
    ).rows.select("post_id", "label", "fold")
