"""Reproducible samples, splits and folds with exact sizes.

Each row's sampling key is a hash of its unique key, the seed and the sampling method. Per-class split
boundaries are found with histograms (see `selection`), then each row is assigned by comparing its hash
to them. Rows are never shuffled or sorted, and the result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from flagstone.functions.labels import CLASSES
from flagstone.operators.selection import ValueRange, find_values_at_ranks
from flagstone.session import cached

SEED = 42

ClassSizes = dict[int, int]

_MAX_SAMPLING_KEY = 2**63 - 1


class Split(NamedTuple):
    """Rows with a split assignment column, plus the per-class row counts of each split."""

    rows: DataFrame
    sizes: dict[str | int, ClassSizes]


def _assign_splits(
    df: DataFrame,
    key: str,
    stratum: Column,
    seed: str,
    compute_quotas: Callable[[ClassSizes], Sequence[ClassSizes]],
) -> tuple[Column, list[ClassSizes]]:
    """Randomly assign rows to splits sized by `compute_quotas`; the remaining rows form a final split.

    Returns the split index expression and the per-class sizes of all splits.
    """
    sampling_key = shiftrightunsigned(xxhash64(lit(seed), col(key)), 1)

    def get_boundary_ranks(sizes: ClassSizes, label: int) -> list[int]:
        return list(accumulate(quota[label] for quota in compute_quotas(sizes)))

    with cached(
        df.select(stratum.alias("group"), sampling_key.alias("value"))
    ) as sampling_keys_df:
        sizes, thresholds = find_values_at_ranks(
            sampling_keys_df,
            [ValueRange(label, 0, _MAX_SAMPLING_KEY) for label in CLASSES],
            lambda counts: {
                label: [rank for rank in get_boundary_ranks(counts, label) if rank]
                for label in CLASSES
            },
        )

    def build_split_index(label: int) -> Column:
        return sum(
            (
                (sampling_key > thresholds.get((label, rank), -1)).cast("int")
                for rank in get_boundary_ranks(sizes, label)
            ),
            lit(0),
        )

    quotas = list(compute_quotas(sizes))
    remainder = {
        label: sizes[label] - sum(quota[label] for quota in quotas) for label in CLASSES
    }
    return coalesce(
        *(when(stratum == label, build_split_index(label)) for label in CLASSES)
    ), [*quotas, remainder]


def _allocate_class_quotas(fraction: Fraction, sizes: ClassSizes) -> ClassSizes:
    """Allocate `fraction` of the rows, rounded up, across classes using the largest remainder method."""
    total = sum(sizes.values())
    target_size = math.ceil(fraction * total)
    exact_quotas = {
        label: Fraction(target_size * size, total or 1) for label, size in sizes.items()
    }
    counts = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(sizes, key=lambda label: counts[label] - exact_quotas[label])
    for label in by_remainder[: target_size - sum(counts.values())]:
        counts[label] += 1
    return counts


def _sample(
    df: DataFrame,
    key: str,
    stratum: Column,
    seed: str,
    compute_quota: Callable[[int, ClassSizes], int],
) -> DataFrame:
    split_index, _ = _assign_splits(
        df,
        key,
        stratum,
        seed,
        lambda sizes: [{label: compute_quota(n, sizes) for label, n in sizes.items()}],
    )
    return df.filter(split_index == 0)


def _validate_sample_size(size: int) -> None:
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows")


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows uniformly at random, or return all rows if there are fewer."""
    _validate_sample_size(size)
    return _sample(
        df, key, lit(0), f"uniform:{seed}", lambda n_rows, _: min(size, n_rows)
    )


def proportional_sample(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `size` rows stratified by `label`, rounding quotas down. Keep all rows if there are at most `size`."""
    _validate_sample_size(size)

    def compute_quota(n_rows: int, sizes: ClassSizes) -> int:
        total = sum(sizes.values())
        return n_rows if total <= size else size * n_rows // total

    return _sample(df, key, col("label"), f"proportional:{seed}", compute_quota)


def capped_sample(df: DataFrame, key: str, cap: int, seed: int = SEED) -> DataFrame:
    """Sample at most `cap` rows from each `label` class."""
    _validate_sample_size(cap)
    return _sample(
        df, key, col("label"), f"capped:{seed}", lambda n_rows, _: min(cap, n_rows)
    )


def balanced_sample(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Keep the minority `label` class and undersample the majority class to the same size."""
    return _sample(
        df, key, col("label"), f"balanced:{seed}", lambda _, sizes: min(sizes.values())
    )


def _split(
    df: DataFrame,
    key: str,
    seed: int,
    output_col: str,
    split_names: list,
    compute_quotas: Callable[[ClassSizes], Sequence[ClassSizes]],
) -> Split:
    split_index, sizes = _assign_splits(
        df, key, col("label"), f"{output_col}:{seed}", compute_quotas
    )
    return Split(
        df.withColumn(output_col, get(lit(split_names), split_index)),
        dict(zip(split_names, sizes)),
    )


def two_way_split(
    df: DataFrame,
    key: str,
    fraction: Fraction = Fraction(1, 5),
    holdout_name: str = "test",
    seed: int = SEED,
) -> Split:
    """Add a stratified `split` column: `holdout_name` for `fraction` of each class, 'train' for the rest."""
    return _split(
        df,
        key,
        seed,
        "split",
        [holdout_name, "train"],
        lambda sizes: [_allocate_class_quotas(fraction, sizes)],
    )


def three_way_split(
    df: DataFrame, key: str, fraction: Fraction = Fraction(3, 10), seed: int = SEED
) -> Split:
    """Add a stratified `split` column: 'test' and 'validation' each get half of `fraction`, 'train' gets the rest."""

    def compute_quotas(sizes: ClassSizes) -> list[ClassSizes]:
        holdout_sizes = _allocate_class_quotas(fraction, sizes)
        test_sizes = _allocate_class_quotas(Fraction(1, 2), holdout_sizes)
        return [
            test_sizes,
            {label: holdout_sizes[label] - test_sizes[label] for label in sizes},
        ]

    return _split(
        df, key, seed, "split", ["test", "validation", "train"], compute_quotas
    )


def k_fold_split(df: DataFrame, key: str, n_folds: int = 3, seed: int = SEED) -> Split:
    """Add a zero-based `fold` column. Within a class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def compute_quotas(sizes: ClassSizes) -> list[ClassSizes]:
        return [
            {label: (size + fold) // n_folds for label, size in sizes.items()}
            for fold in range(n_folds - 1)
        ]

    return _split(df, key, seed, "fold", list(range(n_folds)), compute_quotas)
