"""Test that skew-aware operators match their standard equivalents and spread a hot key holding a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, spark_partition_id

from flagstone.operators.ordering import RangeBounds, with_running_totals
from flagstone.operators.selection import ValueRange, find_values_at_ranks
from flagstone.operators.skew import (
    find_hot_keys,
    join_lookup,
    repeat_rows,
    salted_left_join,
    sample_for_skew,
    with_row_key,
)
from tests.support import assert_same_rows


def max_partition_share(df, *columns) -> float:
    sizes = [row["count"] for row in df.groupBy(*columns).count().collect()]
    return max(sizes) / sum(sizes)


def make_keyed_df(spark, num_rows, key_expr, value_col):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"string({key_expr}) as key", f"id % 5 as {value_col}"
    )


def test_salted_join_matches_unsalted_join(spark, as_if_large):
    left_df = make_keyed_df(
        spark,
        900,
        "if(id % 3 = 0, -1, if(id < 160, -3, if(id < 400, null, id - 402)))",
        "a",
    )
    right_df = make_keyed_df(
        spark,
        900,
        "if(id % 3 = 0, -2, if(id < 190, -3, if(id < 400, null, id * 2 - 801)))",
        "b",
    )
    third_df = make_keyed_df(
        spark, 300, "case when id < 100 then -4 else id - 102 end", "c"
    )
    hot_key_sides = {
        key: hot_key.side
        for key, hot_key in find_hot_keys([left_df, right_df, third_df], "key").items()
    }
    assert hot_key_sides == {"-1": 0, None: 0, "-2": 1, "-3": 1, "-4": 2}
    expected_df = left_df.join(right_df, "key", "left").join(third_df, "key", "left")
    assert_same_rows(
        salted_left_join(
            left_df, [right_df, third_df], "key", [left_df, right_df, third_df]
        ),
        expected_df,
    )


def test_salted_join_spreads_right_side_duplicates_across_partitions(
    spark, as_if_large
):
    right_df = make_keyed_df(spark, 60_000, "if(id % 3 = 0, 0, id)", "b").withColumn(
        "b", expr("map(1, 1)")
    )
    left_df = make_keyed_df(spark, 60_000, "id", "a")
    joined_df = salted_left_join(
        left_df,
        [right_df],
        "key",
        [sample_for_skew(left_df), sample_for_skew(right_df)],
    )
    assert (
        max_partition_share(joined_df.withColumn("task", spark_partition_id()), "task")
        < 0.25
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    words_df = make_keyed_df(spark, 60_000, "if(id % 3 = 0, 0, id)", "a")
    lookup_df = make_keyed_df(spark, 30_000, "id", "b")
    joined_df = join_lookup(words_df, lookup_df, "key", is_small=False)
    assert (
        max_partition_share(joined_df.withColumn("task", spark_partition_id()), "task")
        < 0.25
    )
    assert joined_df.agg(count("*"), count("b")).first() == (60_000, 40_000)


def test_repeated_rows_are_numbered_and_spread_across_partitions(spark, as_if_large):
    repeated_df = repeat_rows(
        spark.range(4).selectExpr("id", "array(0L, 1L, 2L, 200000L)[int(id)] as times"),
        "times",
    )
    actual = (
        repeated_df.groupBy("id")
        .agg(count("*"), count_distinct("copy"), F.max("copy"))
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, 0),
        (2, 2, 2, 1),
        (3, 200_000, 200_000, 199_999),
    ]
    assert (
        max_partition_share(
            repeated_df.withColumn("task", spark_partition_id()), "task"
        )
        < 0.3
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 'same', null) as a", "if(id % 3 = 1, 'same', null) as b"
    )
    keyed_df = with_row_key(df)
    assert keyed_df.select("row_key").distinct().count() == 300
    assert_same_rows(keyed_df, with_row_key(df.repartition(5)))


def test_running_totals_match_window_sum_and_split_ties_across_ranges(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 2 = 0, null, id % 7) as client",
        "if(id % 3 = 0, double(hash(id) % 50), if(id % 5 = 0, -0D, 0D)) as p",
    )
    ranges = RangeBounds.of(df, ["p", "id"])
    window = Window.partitionBy("client")
    expected_df = df.withColumns(
        {
            "total_n": F.sum("id").over(window),
            "n": F.sum("id").over(window.orderBy("p", "id")),
        }
    )
    assert_same_rows(
        with_running_totals(df, ["client"], ranges, {"n": col("id")}), expected_df
    )
    assert max_partition_share(ranges.assign(df), "client", "range") < 0.05


@pytest.mark.parametrize(
    "value",
    ["pmod(hash(id), 1000003) / 1000003", "id % 3 / 2", "pow(0.5, id % 40)", "0.25D"],
)
def test_values_at_ranks_match_full_sort(spark, value):
    df = spark.range(2_000).selectExpr("id % 2 as group", f"{value} as value")
    ranks = [1, 2, 333, 500, 501, 1_000]
    value_ranges = [ValueRange(group, 0.0, 1.0) for group in (0, 1, 2)]
    sizes, actual = find_values_at_ranks(
        df, value_ranges, lambda _: {0: ranks, 1: ranks}, bins=16
    )
    sorted_values = {
        group: sorted(row.value for row in df.collect() if row.group == group)
        for group in (0, 1)
    }
    assert sizes == {0: 1_000, 1: 1_000, 2: 0}
    assert actual == {
        (group, rank): sorted_values[group][rank - 1]
        for group in (0, 1)
        for rank in ranks
    }
