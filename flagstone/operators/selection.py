"""Compute exact order statistics without sorting, using iterative histogram refinement.

Each pass is one aggregation with a bounded result size and narrows the search range about 500-fold.
A million rows take three passes and a trillion take five, regardless of ties.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr, lit

from flagstone.sources.tables import create_small_df

BINS_PER_RANGE = 512


class ValueRange(NamedTuple):
    """An inclusive range from `low` to `high` within one group, with row counts once computed."""

    group: Hashable
    low: float
    high: float
    rows: int = 0
    marked: int = 0


def split_into_bins(
    df: DataFrame,
    ranges: Sequence[ValueRange],
    condition: Column | None = None,
    bins: int = BINS_PER_RANGE,
) -> dict[ValueRange, list[ValueRange]]:
    """Split disjoint ranges into non-empty histogram bins. `df` must have `group` and `value` columns.

    Bins are returned in ascending order, narrowed to their observed minimum and maximum. Each has a total
    count (`rows`) and a count of rows matching `condition` (`marked`). Only one row per range is broadcast.
    """
    dtypes = dict(df.dtypes)
    bounds_df = create_small_df(
        df.sparkSession,
        [
            {"span": index, **value_range._asdict()}
            for index, value_range in enumerate(ranges)
        ],
        f"span int, group {dtypes['group']}, low {dtypes['value']}, high {dtypes['value']}",
    )
    histogram_rows = (
        df.join(broadcast(bounds_df), "group")
        .filter("value >= low AND value <= high")
        .groupBy("span", expr(f"floor((value - low) / (high - low) * {bins})"))
        .agg(
            F.min("value"),
            F.max("value"),
            count("*"),
            lit(0) if condition is None else count_if(condition),
        )
        .collect()
    )
    bins_by_range = {value_range: [] for value_range in ranges}
    for index, _, *stats in sorted(histogram_rows):
        bins_by_range[ranges[index]].append(ValueRange(ranges[index].group, *stats))
    return bins_by_range


def _find_bin_for_rank(
    histogram: Sequence[ValueRange], rank: int
) -> tuple[ValueRange, int]:
    """Return the bin containing the value at `rank`, and that value's rank within the bin."""
    for bin_range in histogram:
        if rank <= bin_range.rows:
            return bin_range, rank
        rank -= bin_range.rows
    raise ValueError("A rank lies beyond the rows of its group")


def find_values_at_ranks(
    df: DataFrame,
    ranges: Sequence[ValueRange],
    choose_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Iterable[int]]],
    bins: int = BINS_PER_RANGE,
) -> tuple[dict[Hashable, int], dict[tuple[Hashable, int], float]]:
    """Find the k-th smallest `value` (1-based) in each `group` of a DataFrame.

    `ranges` defines the groups and their value bounds. `choose_ranks` receives the group sizes and
    returns the ranks to find. Returns the group sizes and the values keyed by (group, rank).
    """
    histograms = {
        value_range.group: histogram
        for value_range, histogram in split_into_bins(df, ranges, bins=bins).items()
    }
    sizes = {
        group: sum(bin_range.rows for bin_range in histogram)
        for group, histogram in histograms.items()
    }
    searches = {
        (group, rank): _find_bin_for_rank(histograms[group], rank)
        for group, ranks in choose_ranks(sizes).items()
        for rank in ranks
    }
    while True:
        unresolved = {
            target: (bin_range, rank)
            for target, (bin_range, rank) in searches.items()
            if bin_range.low < bin_range.high and 1 < rank < bin_range.rows
        }
        if not unresolved:
            return sizes, {
                target: bin_range.low if rank == 1 else bin_range.high
                for target, (bin_range, rank) in searches.items()
            }
        refined_bins = split_into_bins(
            df, list({bin_range for bin_range, _ in unresolved.values()}), bins=bins
        )
        searches.update(
            {
                target: _find_bin_for_rank(refined_bins[bin_range], rank)
                for target, (bin_range, rank) in unresolved.items()
            }
        )
