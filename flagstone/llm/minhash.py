"""Word shingling, MinHash signatures, LSH band keys, and pairwise Jaccard checks between two bounded groups of sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from flagstone.llm.arrays import (
    find,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    hash_spans,
    window_start_mask,
)
from flagstone.llm.texts import TextBuffer, count_per_segment

Sizes = TypeVar("Sizes", np.ndarray, Column)

_SIGNATURE_MISS_PROBABILITY = 1e-9
_SHINGLES_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. Signatures hold `hashes` values, split into the longest bands whose false negative rate at
    the threshold is at most `max_miss`. The rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 192
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.hashes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingle words and hashes must be positive"
            )

    @cached_property
    def band_rows(self) -> int:
        sizes = range(1, self.hashes + 1)
        valid_sizes = (
            rows
            for rows in sizes
            if (1 - self.threshold**rows) ** (self.hashes // rows) <= self.max_miss
        )
        return max(valid_sizes, default=1)

    @property
    def bands(self) -> int:
        return self.hashes // self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """Required number of matching signature values, with a false negative rate of at most 1e-9 at the threshold."""
        p, n = self.threshold, self.hashes
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(tail <= _SIGNATURE_MISS_PROBABILITY for tail in accumulate(pmf))

    def shingle_sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
        words = texts.lower().words()
        hashes = words.hashes()
        counts = words.counts()
        width = self.shingle_words
        is_short = (counts > 0) & (counts < width)
        sizes = np.maximum(counts - width + 1, is_short)
        offsets = lengths_to_offsets(sizes)
        is_whole_text = np.repeat(is_short, sizes)
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[~is_whole_text] = mix64(
            hash_ngrams(hashes, width)[
                np.flatnonzero(window_start_mask(words.offsets, width))
            ]
        )
        shingles[is_whole_text] = hash_spans(
            hashes, words.offsets[:-1][is_short], counts[is_short]
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(
            count_per_segment(is_first[:-1], offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using universal multiply-add hashing. Empty sets get all zeros."""
        multipliers, addends = (
            mix64(np.arange(1, 2 * self.hashes + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, -1)
        )
        values = shingles.astype(np.uint32)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        hashed = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        for i, (multiplier, addend) in enumerate(zip(multipliers | 1, addends)):
            np.add(np.multiply(values, multiplier, out=hashed), addend, out=hashed)
            min_hashes[nonempty_rows, i] = np.minimum.reduceat(hashed, starts)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH key per signature and band. Positions are hashed too, so keys differ across bands."""
        n_used = self.bands * self.band_rows
        indexed_values = (
            signatures[:, :n_used] | np.arange(n_used, dtype=np.uint64) << 32
        )
        return (
            mix64(indexed_values)
            .reshape(len(signatures), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def verify(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs similar enough to need an exact Jaccard check."""
        return (
            np.array(
                [
                    (right == signature).sum(axis=1, dtype=np.uint16)
                    for signature in left
                ]
            )
            >= self.min_agreement
        )

    def confirm(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the shingle set pairs whose exact Jaccard similarity meets the threshold."""
        intersection_sizes = _intersection_sizes(left, right)
        union_sizes = (
            np.add.outer([len(s) for s in left], [len(s) for s in right])
            - intersection_sizes
        )
        return self.reaches(intersection_sizes, union_sizes)

    def reaches(self, intersection_sizes: Sizes, union_sizes: Sizes) -> Sizes:
        """Check whether intersection over union meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over batches of common shingles."""
    sides = []
    for sets in (left, right):
        shingles, rows = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), [len(s) for s in sets]
        )
        order = np.argsort(shingles)
        sides.append((shingles[order], rows[order], len(sets)))
    left_shingles = sides[0][0]
    right_shingles = sides[1][0]
    distinct = left_shingles[np.append(True, left_shingles[1:] != left_shingles[:-1])]
    common = distinct[find(right_shingles, distinct) >= 0]
    sizes = np.zeros((len(left), len(right)), np.int64)

    def build_incidence(
        columns: np.ndarray, shingles: np.ndarray, rows: np.ndarray, n_sets: int
    ) -> np.ndarray:
        in_range = slice(
            np.searchsorted(shingles, columns[0]),
            np.searchsorted(shingles, columns[-1], "right"),
        )
        matrix = np.zeros((n_sets, len(columns) + 1), np.float32)
        matrix[rows[in_range], find(columns, shingles[in_range])] = 1
        return matrix[:, :-1]

    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        columns = common[start : start + _SHINGLES_PER_PRODUCT]
        sizes += (
            build_incidence(columns, *sides[0]) @ build_incidence(columns, *sides[1]).T
        ).astype(np.int64)
    return sizes
