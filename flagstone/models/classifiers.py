"""Fitted classifiers that map each row of a feature matrix to the log-odds of hate speech."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flagstone.models.features import Features, Matrix

_ROWS_PER_CHUNK = 512


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A logistic regression classifier."""

    coefficients: np.ndarray
    intercept: float

    def margins(self, matrix: Matrix) -> np.ndarray:
        # Sum each row independently, in column order, so identical texts get bitwise-identical margins.
        if isinstance(matrix, np.ndarray):
            return self.intercept + np.einsum("rd,d->r", matrix, self.coefficients)
        return self.intercept + matrix.row_sums(
            matrix.values * self.coefficients[matrix.columns]
        )


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Boosted trees stored as flat node arrays. Each tree's nodes are contiguous, starting with its root.

    A row goes to child `below` if its `feature` is less than the threshold `cut`, otherwise to `above`.
    Leaves point to themselves. Feature index -1 denotes a feature that is 0 in every row.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def first(self, n_trees: int) -> BoostedTrees:
        """Return a model with only the first `n_trees` trees."""
        end = self.roots[n_trees] if n_trees < len(self.roots) else len(self.leaf)
        node_arrays = self.feature, self.cut, self.below, self.above, self.leaf
        return BoostedTrees(
            self.roots[:n_trees], *(values[:end] for values in node_arrays)
        )

    def leaves(self, matrix: Matrix) -> np.ndarray:
        """Return the leaf index for each row in each tree."""
        split_features, node_columns = np.unique(self.feature, return_inverse=True)
        children = np.column_stack([self.above, self.below]).ravel()
        leaf_indices = np.empty((matrix.shape[0], len(self.roots)), dtype=np.intp)
        depth = self.depth()
        for start, values in _iter_dense_chunks(matrix, split_features):
            row_starts = np.arange(len(values))[:, None] * len(split_features)
            nodes = np.tile(self.roots, (len(values), 1))
            for _ in range(depth):
                is_below = values.take(
                    row_starts + node_columns.take(nodes)
                ) < self.cut.take(nodes)
                nodes = children.take(2 * nodes + is_below)
            leaf_indices[start : start + len(values)] = nodes
        return leaf_indices

    def contributions(self, matrix: Matrix) -> np.ndarray:
        """Return each tree's contribution to the log-odds of each row."""
        return self.leaf.take(self.leaves(matrix))

    def margins(self, matrix: Matrix) -> np.ndarray:
        return self.contributions(matrix).sum(axis=1)

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path. Raise ValueError if there is a cycle."""
        nodes = self.roots
        for depth in range(len(self.leaf) + 1):
            nodes = nodes[self.below[nodes] != nodes]
            if not len(nodes):
                return depth
            nodes = np.union1d(self.below[nodes], self.above[nodes])
        raise ValueError("The trees hold a cycle")


def _iter_dense_chunks(
    matrix: Matrix, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start row, dense chunk of rows) for the selected columns. Column -1 is all zeros."""
    n_rows, width = matrix.shape
    column_map = np.full(width + 1, -1)
    column_map[columns] = np.arange(len(columns))
    offsets = None if isinstance(matrix, np.ndarray) else matrix.offsets()
    for start in range(0, n_rows, _ROWS_PER_CHUNK):
        stop = min(start + _ROWS_PER_CHUNK, n_rows)
        if offsets is None:
            chunk = matrix[start:stop].take(columns, axis=1)
            chunk[:, columns < 0] = 0
        else:
            indices = offsets[start] + np.flatnonzero(
                column_map.take(matrix.columns[offsets[start] : offsets[stop]]) >= 0
            )
            chunk = np.zeros((stop - start, len(columns)), matrix.values.dtype)
            chunk[matrix.rows[indices] - start, column_map[matrix.columns[indices]]] = (
                matrix.values[indices]
            )
        yield start, chunk


@dataclass(frozen=True, eq=False)
class TextModel:
    """A feature extractor and a classifier that together score raw text."""

    features: Features
    classifier: LinearClassifier | BoostedTrees
