"""Skew-resistant joins and row numbering for data with hot keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from flagstone.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SAMPLED_ROWS_PER_SALT = 25
_MAX_HOT_KEYS = 1_000
_COPIES_PER_CHUNK = 4_096


class HotKey(NamedTuple):
    """The join side where a hot key is most frequent, and its sampled row count on that side."""

    side: int
    rows: int


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. A sample is sufficient because it only affects partitioning."""
    return df.sample(_SAMPLE_FRACTION, seed=0)


def find_hot_keys(samples: Sequence[DataFrame], key: str) -> dict[Any, HotKey]:
    """Find the keys that are frequent in any of the samples.

    Keys outside the top 1,000 each account for less than 0.1% of the rows and do not need salting.
    """
    tagged_samples = (
        sample.select(key, lit(side).alias("side"))
        for side, sample in enumerate(samples)
    )
    hot_key_counts = (
        reduce(DataFrame.union, tagged_samples)
        .filter(col(key).isNotNull() | (col("side") == 0))
        .groupBy(key, "side")
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return {
        row[key]: HotKey(row["side"], row["count"]) for row in reversed(hot_key_counts)
    }


def _null_safe_isin(key: str, values: Collection) -> Column:
    return when(col(key).isNull(), None in values).otherwise(
        col(key).isin(set(values) - {None})
    )


def salted_left_join(
    left_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    key: str,
    samples: Sequence[DataFrame],
) -> DataFrame:
    """Left-join each of `right_dfs` to `left_df` on `key`, shuffling each DataFrame at most once.

    Adaptive query execution cannot handle skew on the right side of a left join or in a chain of joins.
    Each hot key is instead salted on the side where it is most frequent, with a salt count based on its size,
    and its rows on the other sides are replicated for every salt. The result is the same as for unsalted joins.

    `samples` holds the `sample_for_skew` output for `left_df`, then for `right_dfs` up to the last with duplicate keys.
    """
    hot_keys = find_hot_keys(samples, key)
    if not hot_keys:
        return reduce(
            lambda acc, right_df: acc.join(right_df, key, "left"), right_dfs, left_df
        )
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    salt_counts = {
        value: min(n_partitions, 2 + hot_key.rows // _SAMPLED_ROWS_PER_SALT)
        for value, hot_key in hot_keys.items()
    }
    salt_count_cases = [
        when(_null_safe_isin(key, [v for v in salt_counts if salt_counts[v] == n]), n)
        for n in set(salt_counts.values())
    ]
    n_salts = coalesce(*salt_count_cases)

    def is_skewed_on(side: int) -> Column:
        return _null_safe_isin(
            key, [value for value, hot_key in hot_keys.items() if hot_key.side == side]
        )

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        # Exact duplicates differ only by partition ID. Unlike a random salt, a hash of the partition ID
        # and row content is deterministic across task retries.
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        row_salt = pmod(F.hash(spark_partition_id(), *hashable_cols), n_salts)
        salt_values = (
            when(is_skewed_on(side), array(row_salt))
            .when(_null_safe_isin(key, hot_keys), sequence(lit(0), n_salts - 1))
            .otherwise(array(lit(0)))
        )
        return df.withColumn("_salt", salt_values).withColumn(
            "_salt", explode_outer("_salt")
        )

    joined_df = add_salt(left_df, 0)
    if any(hot_key.side for hot_key in hot_keys.values()):
        # Spread replicated left rows across partitions even if Spark broadcasts the side that causes the fan-out.
        joined_df = joined_df.repartition(n_partitions, key, "_salt")
    for side, right_df in enumerate(right_dfs, start=1):
        # A key skewed on this side is known to have matches, so an unmatched replica is only a salting artifact.
        is_unmatched_replica = col("_matched").isNull() & is_skewed_on(side)
        salted_right_df = add_salt(right_df, side).withColumn("_matched", lit(True))
        joined_df = (
            joined_df.join(salted_right_df, [key, "_salt"], "left")
            .filter(~is_unmatched_replica)
            .drop("_matched")
        )
    return joined_df.drop("_salt")


def join_lookup(
    occurrences: DataFrame, lookup_df: DataFrame, key: str, is_small: bool
) -> DataFrame:
    """Left-join a lookup table to word occurrences, broadcasting it if `is_small` and salting hot keys otherwise."""
    if is_small:
        return occurrences.join(broadcast(lookup_df), key, "left")
    return salted_left_join(
        occurrences, [lookup_df], key, [sample_for_skew(occurrences)]
    )


def partial_merge_key(df: DataFrame) -> Column:
    """Return a grouping key for the first stage of a two-stage aggregation.

    Use it to merge per-task results such as top-k lists and sketches. The final stage then receives at most
    one partial result per shuffle partition, regardless of the number of input splits.
    """
    return spark_partition_id() % get_shuffle_partitions(df.sparkSession)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, adding a zero-based `copy` index.

    The first few thousand copies are generated in the row's current partition. The rest are split into chunks
    that are shuffled before exploding, so no single task generates all of a very large group.
    """
    last_index = col(count_col) - 1
    chunk_size = lit(_COPIES_PER_CHUNK)
    first_chunks = df.filter(last_index >= 0).withColumn("_first", lit(0))
    extra_chunks = df.filter(last_index >= chunk_size).withColumn(
        "_first", explode(sequence(chunk_size, last_index, chunk_size))
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions, which are small before the explode.
    shuffled_chunks = extra_chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *extra_chunks.columns
    )
    copy_indices = sequence("_first", least(col("_first") + chunk_size - 1, last_index))
    return (
        first_chunks.union(shuffled_chunks)
        .withColumn("copy", explode(copy_indices))
        .drop("_first", count_col)
    )


def with_row_key(df: DataFrame, output_col: str = "row_key") -> DataFrame:
    """Add a 64-bit surrogate key that is independent of row order and partitioning.

    The key hashes the row's content and its index among exact duplicates, so duplicates get different keys.
    """
    numbered_df = repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), "_copies"
    )
    key = xxhash64(*df.columns, *map(isnull, df.columns), "copy")
    return numbered_df.select(*df.columns, key.alias(output_col))
