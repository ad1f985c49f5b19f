"""Hashing and span arithmetic on flat numpy arrays, for use inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
_BASE, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_LONG_SPAN_BYTES = 256
_WINDOWS_IN_CACHE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, span after span."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The piece that each position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(changes)
    return bounds[:-1], np.diff(bounds)


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    slots = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[slots] == wanted, slots, -1)


def min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The smallest value of each group, where groups are numbered from 0."""
    least = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values)
    return least


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in one of some sorted, disjoint spans."""
    stretches = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(stretches)) % 2 == 1, stretches)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch, but not across the borders between pieces."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > reach[:-1]
    apart[np.searchsorted(starts, offsets)] = True
    return starts[apart[:-1]], reach[apart[1:]]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """A 64-bit hash of the content of each span."""
    data = symbols.view(np.uint8)
    starts = starts * symbols.itemsize
    lengths = np.broadcast_to(lengths, starts.shape) * symbols.itemsize
    loads = sliding_uint64(data)

    def absorb(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            state ^ (loads[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
        )

    hashes = absorb(lengths.astype(np.uint64) * _BASE, starts, lengths)
    unfinished = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    done = 8
    while len(unfinished):
        remaining = lengths[unfinished] - done
        hashes[unfinished] = absorb(
            hashes[unfinished], starts[unfinished] + done, remaining
        )
        unfinished = unfinished[remaining > 8]
        done = done + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every `width` consecutive symbols, found by doubling the width."""
    singles = symbols.astype(np.uint64, copy=False)
    if len(singles) < width:
        return singles[:0]
    hashes, reached = singles, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-reached] * np.uint64(pow(int(_BASE), reached, 1 << 64))
            + hashes[reached:]
        )
        reached *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + singles[reached:]
            reached += 1
    return (hashes + np.uint64(width)) * _MIX_1


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Which positions start `window` symbols that lie within one piece."""
    return spans_to_mask(
        offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1]), offsets[-1]
    )


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that chose the same anchor: the first window, their number, the anchor."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def select(self, which: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(field[which] for field in self))


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int, choices: int
) -> AnchorRuns:
    """Anchor every window at the leftmost smallest hash among its first `choices` grams.

    The choice depends only on a window's content, so equal windows choose equal anchors wherever they stand
    (Schleimer, Wilkerson and Aiken, 2003). About two in `choices + 1` positions become anchors.
    """
    is_window = window_start_mask(offsets, window)
    total = len(symbols) - window + 1
    places = np.arange(min(len(symbols), _WINDOWS_IN_CACHE + choices), dtype=np.uint64)
    found = [np.empty((3, 0), np.int64)]
    for start in range(0, total, _WINDOWS_IN_CACHE):
        end = min(start + _WINDOWS_IN_CACHE, total)
        hashes = hash_ngrams(symbols[start : end + choices + gram - 2], gram)
        least = hashes & ~_LOW_32_BITS_MASK | places[: len(hashes)]
        reached = 1
        while reached < choices:
            step = min(reached, choices - reached)
            least = np.minimum(least[:-step], least[step:])
            reached = reached + step
        anchors = np.where(is_window[start:end], least.astype(np.int32), -1)
        first, lengths = find_runs(anchors)
        found.append(
            np.stack([first + start, lengths, anchors[first] + np.int64(start)])[
                :, anchors[first] >= 0
            ]
        )
    return AnchorRuns(*np.concatenate(found, axis=1))
