"""Python reference implementations of the exact operators. Each returns one result per (doc_id, text) row, in order."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(f"[^{WHITESPACE}]+", text or ""))


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def windows(tokens: Sequence, width: int) -> list:
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def coverage_mask(size: int, starts, width: int) -> bytearray:
    mask = bytearray(size)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def mask_to_spans(mask: Sequence[int]) -> list[tuple[int, int]]:
    spans, position = [], 0
    for is_set, run in groupby(mask):
        start = position
        position = position + len(list(run))
        if is_set:
            spans.append((start, position))
    return spans


def deduplicate_lines(docs: list[tuple]) -> list[tuple]:
    """Return (deduplicated text, original line count, dropped line count) for each document."""
    ranked = [
        (-math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in docs
    ]
    ranks_by_line = defaultdict(set)
    for rank, lines in ranked:
        for line in lines:
            ranks_by_line[lower(line).strip(WHITESPACE)].add(rank)
    max_ranks = {
        key: max(ranks)
        for key, ranks in ranks_by_line.items()
        if len(key) >= 20 and len(ranks) >= 3
    }
    deduped = [
        [
            line
            for line in lines
            if max_ranks.get(lower(line).strip(WHITESPACE), rank) == rank
        ]
        for rank, lines in ranked
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for retained, (_, lines) in zip(deduped, ranked)
    ]


def remove_repeated_spans(docs: list[tuple], tokenize, width: int) -> list[tuple]:
    """Return (original token count, removed spans, remaining tokens) for each document."""
    ranked = [
        (math.inf if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in docs
    ]
    min_ranks = {}
    for rank, tokens in sorted(ranked, reverse=True):
        min_ranks.update(dict.fromkeys(windows(tokens, width), rank))
    results = []
    for rank, tokens in ranked:
        starts = [
            start
            for start, window in enumerate(windows(tokens, width))
            if min_ranks[window] < rank
        ]
        mask = coverage_mask(len(tokens), starts, width)
        results.append(
            (
                len(tokens),
                mask_to_spans(mask),
                [token for token, removed in zip(tokens, mask) if not removed],
            )
        )
    return results


def quality_metrics(text: str | None) -> tuple:
    """Return the counts of (words, characters in words, symbols, repeated lines, words in repeated 8-grams)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeated = coverage_mask(
        len(tokens),
        [
            start
            for start, ngram in enumerate(windows(tokens, 8))
            if ngram_counts[ngram] > 1
        ],
        8,
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def benchmark_overlap(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (word count, matched spans, matched benchmark item ids) for each document."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(10, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for _, text in docs:
        tokens, matched_ids = tokenize(text), set()
        mask = bytearray(len(tokens))
        for width in widths:
            for start, ngram in enumerate(windows(tokens, width)):
                if ngram in item_ids_by_ngram:
                    mask[start : start + width] = b"\1" * width
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append((len(tokens), mask_to_spans(mask), sorted(matched_ids - {None})))
    return results


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in list(parent)}


def near_duplicate_groups(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    """Return (shingle count, component id) per document, using the Jaccard similarity of all pairs sharing a shingle."""
    sets = [
        frozenset(
            windows(tokens, min(5, len(tokens)))
            if (tokens := words(lower(text)))
            else ()
        )
        for _, text in docs
    ]
    rows_by_shingle = defaultdict(list)
    for row, ((doc_id, _), shingles) in enumerate(zip(docs, sets)):
        for shingle in shingles if doc_id is not None else ():
            rows_by_shingle[shingle].append(row)
    overlaps = Counter()
    for rows, count in Counter(map(tuple, rows_by_shingle.values())).items():
        overlaps.update(dict.fromkeys(combinations(rows, 2), count))
    edges = [
        (a, b)
        for (a, b), size in overlaps.items()
        if 100 * size >= threshold_pct * (len(sets[a]) + len(sets[b]) - size)
    ]
    roots = components((docs[a][0], docs[b][0]) for a, b in edges)
    return [
        (len(shingles), roots.get(doc_id, doc_id))
        for (doc_id, _), shingles in zip(docs, sets)
    ]
