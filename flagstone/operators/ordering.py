"""Running totals over groups of any size.

A plain window sorts each group in a single task. Here rows are first partitioned into ranges of roughly equal
size. Windows run within each range, and a second window over the few range totals computes the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    when,
)

from flagstone.operators.skew import partial_merge_key
from flagstone.session import get_shuffle_partitions
from flagstone.sources.storage import checkpointed

SAMPLE_FRACTION = 0.05

_RANGES_PER_TASK = 4
_MAX_RANGES = 8_192
_MAX_BROADCAST_OFFSETS = 100_000
_PARTIAL_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class RangeBounds:
    """Quantile boundaries for ascending numeric sort columns. They affect partition balance, never results."""

    edges: dict[str, list[float]]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], fraction: float = SAMPLE_FRACTION
    ) -> RangeBounds:
        n_ranges = min(
            _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
        )
        sample = df.select(*order_by).sample(fraction, seed=0)
        quantiles = sample.approxQuantile(
            list(order_by), [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
        )
        return cls(
            {
                name: sorted({0.0, *filter(math.isfinite, values)})
                for name, values in zip(order_by, quantiles)
            }
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `range` ID that is non-decreasing in the sort order.

        A very frequent value will be a boundary, so its rows are split further by the next sort column.
        """
        df = df.withColumn("range", lit(0).cast("bigint"))
        on_boundary = lit(True)
        for position, (name, edges) in enumerate(self.edges.items(), start=1):
            bucketizer = Bucketizer(
                splits=[-math.inf, *edges, math.inf],
                inputCol="_value",
                outputCol="_bucket",
            )
            bucket = when(on_boundary, col("_bucket").cast("bigint")).otherwise(
                len(edges) + 1
            )
            # Add 0.0 to normalize -0.0 to 0.0, since sorting treats them as equal.
            df = bucketizer.transform(df.withColumn("_value", col(name) + 0.0))
            df = df.withColumn("range", col("range") * (len(edges) + 2) + bucket).drop(
                "_value", "_bucket"
            )
            if position < len(self.edges):
                on_boundary = on_boundary & (col(name) + 0.0).isin(edges)
        return df


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    bounds: RangeBounds,
    measures: Mapping[str, Column],
    range_filter: Column | None = None,
) -> DataFrame:
    """Add a running total of each measure per group, including the current row, in the sort order of `bounds`.

    Each running total is named after its measure, and the group total is added as `total_<name>`. The
    sort key must be unique within a group. Null group keys are treated like any other value.

    Ranges that fail `range_filter` still contribute to all totals, but their rows are neither sorted nor returned.
    The filter is evaluated on one row per group and range, with the `groups`, `total_<name>`, the sum before
    the range as `<name>` and the sum within it as `own_<name>`. It may use window functions over those rows.
    """
    bucketed = (
        bounds.assign(df).withColumn("_cell", struct(*groups, "range")).drop("range")
    )
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in groups))
    preceding_window = group_window.orderBy("_cell.range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy("_cell")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_cell",
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in measures
            ),
            *(col(name).alias(f"own_{name}") for name in measures),
        )
    )
    if range_filter is not None:
        flagged_offsets = offsets.select("*", "_cell.*").withColumn(
            "_keep", range_filter
        )
        filtered_offsets = checkpointed(
            flagged_offsets.filter("_keep").select(*offsets.columns)
        )
        # Only a broadcast join drops the rows of excluded ranges before the shuffle.
        offsets = (
            broadcast(filtered_offsets)
            if filtered_offsets.count() <= _MAX_BROADCAST_OFFSETS
            else filtered_offsets
        )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*bounds.edges)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        bucketed.join(offsets, "_cell")
        .withColumns(totals)
        .drop("_cell", *(f"own_{name}" for name in measures))
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Only each task's local top rows reach the final ranking.

    Spark applies this optimization itself for small `n`. For larger `n`, or when there are no groups and all partial
    results would go to a single task, rows are first ranked within sub-partitions of each group.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= n)

    if not groups or n > int(df.sparkSession.conf.get(_PARTIAL_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_part", partial_merge_key(df)), *groups, "_part"
        ).drop("_part", "rank")
    return rank_and_limit(df, *groups)
