"""Exact top-k search over sparse vectors using a block-max inverted index (based on Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flagstone.llm.arrays import expand_spans, find_runs

BLOCK_ROWS = 64


class BlockMaxIndex(NamedTuple):
    """Posting lists split into one cell per term and block of consecutive rows, each storing its maximum weight."""

    term_offsets: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray
    cell_starts: np.ndarray
    cell_sizes: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
    ) -> BlockMaxIndex:
        """Build an index from the positive entries of a sparse matrix."""
        order = np.lexsort((rows, terms))
        rows = rows[order]
        terms = terms[order].astype(np.int64)
        weights = weights[order]
        starts, sizes = find_runs(terms << 32 | rows // BLOCK_ROWS)
        term_offsets = np.searchsorted(terms[starts], np.arange(vocabulary_size + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            term_offsets,
            rows[starts] // BLOCK_ROWS,
            maxima,
            starts,
            sizes,
            rows,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` rows with the highest positive dot products, and their scores. Ties go to the earlier row.

        Cell maxima give an upper bound on the scores in each block. Blocks are scored in batches of doubling size,
        in descending order of upper bound, and pruned once they cannot outrank the current k-th best row.
        """
        cell_counts = self.term_offsets[terms + 1] - self.term_offsets[terms]
        cells = expand_spans(self.term_offsets[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        blocks = self.cell_blocks[cells]
        upper_bounds = np.bincount(blocks, query_weights * self.cell_maxima[cells])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = k
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            rows, scores = self._score(
                cells[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_rows = np.concatenate([top_rows, rows])
            top_scores = np.concatenate([top_scores, scores])
            order = np.lexsort((top_rows, -top_scores))[:k]
            top_rows = top_rows[order]
            top_scores = top_scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_rows) == k:
                can_win_tie = (upper_bounds[pending] == top_scores[-1]) & (
                    pending * BLOCK_ROWS < top_rows[-1]
                )
                pending = pending[
                    (upper_bounds[pending] > top_scores[-1]) | can_win_tie
                ]
        return top_rows, top_scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.cell_sizes[cells]
        postings = expand_spans(self.cell_starts[cells], sizes)
        rows, inverse = np.unique(self.rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self.weights[postings]
        )
