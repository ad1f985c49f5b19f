"""A small NumPy convolutional classifier for fixed-length byte windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flagstone.llm.arrays import lengths_to_offsets, expand_spans
from flagstone.llm.texts import TextBuffer

WINDOW = 128

_EMBEDDING_DIM = 8
_FILTER_WIDTHS = np.repeat([1, 2, 3, 4], [6, 10, 16, 16])
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
# Zero-pad narrow filters to the maximum width so that all filters can be applied in one matrix multiplication.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
    < _FILTER_WIDTHS * _EMBEDDING_DIM
)
_PAD_BYTE = np.uint8(0xFF)
_WINDOWS_IN_CACHE = 24
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.02


def extract_windows(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of `WINDOW` bytes per span, padded with a byte that never occurs in UTF-8."""
    windows = sliding_window_view(
        np.concatenate([texts.data, np.full(WINDOW, _PAD_BYTE)]), WINDOW
    )[starts]
    short_rows = np.flatnonzero(lengths < WINDOW)
    windows[short_rows] = np.where(
        np.arange(WINDOW) < lengths[short_rows, None], windows[short_rows], _PAD_BYTE
    )
    return windows


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork(NamedTuple):
    """Byte-level CNN: embeddings, filters of widths 1 to 4, global max pooling, ReLU, and a softmax layer."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(len(_FILTER_WIDTHS)),
            rng.normal(0, 0.1, (len(_FILTER_WIDTHS), num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def train(
        cls, texts: TextBuffer, labels: np.ndarray, steps: int, seed: int
    ) -> ByteNetwork:
        """Minimise cross-entropy with Adam on class-balanced samples of random windows, some of them truncated."""
        rng = np.random.default_rng(seed)
        text_lengths = np.diff(texts.offsets)
        class_counts = np.bincount(labels)
        network = cls.random(len(class_counts), rng)
        moments = [np.zeros((2, *param.shape), np.float32) for param in network]
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        for step, rows in enumerate(
            rng.choice(len(labels), (steps, _WINDOWS_PER_STEP), p=sample_probs), start=1
        ):
            lengths = np.minimum(
                text_lengths[rows],
                rng.integers(8, 2 * WINDOW, len(rows)).clip(max=WINDOW),
            )
            starts = texts.offsets[rows] + rng.integers(
                0, text_lengths[rows] - lengths + 1
            )
            gradients = network.gradients(
                extract_windows(texts, starts, lengths), labels[rows]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte patches and the feature maps, both indexed by position and window."""
        patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        feature_maps = (
            self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
            @ self.filters
        )
        return patches, feature_maps.reshape(len(patches), len(windows), -1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOWS_IN_CACHE, len(windows), _WINDOWS_IN_CACHE)
        )
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradients of the mean cross-entropy. Only each filter's argmax patch contributes to them."""
        patches, feature_maps = self._convolve(windows)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        targets = np.eye(len(self.output_bias))[labels]
        d_logits = (softmax(hidden @ self.output + self.output_bias) - targets) / len(
            labels
        )
        d_pooled = d_logits @ self.output.T * (hidden > 0)
        max_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        d_filters = (
            np.einsum(
                "wfk,wf->kf",
                self.embedding[max_patches].reshape(*d_pooled.shape, -1),
                d_pooled,
            )
            * _FILTER_MASK
        )
        flat_indices = max_patches[..., None].astype(
            np.int64
        ) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        d_embedding = np.bincount(
            flat_indices.ravel(),
            (d_pooled[..., None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return ByteNetwork(
            d_embedding.reshape(256, -1),
            d_filters,
            d_pooled.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        )

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted average over its overlapping windows."""
        stride = WINDOW - _MAX_FILTER_WIDTH + 1
        window_counts = np.maximum(-(-np.diff(texts.offsets) // stride), 1)
        starts = np.repeat(texts.offsets[:-1], window_counts) + stride * expand_spans(
            0, window_counts
        )
        lengths = np.minimum(
            np.repeat(texts.offsets[1:], window_counts) - starts, WINDOW
        )
        weights = np.maximum(lengths, 1)[:, None]
        window_offsets = lengths_to_offsets(window_counts)[:-1]
        totals = np.add.reduceat(
            softmax(self.logits(extract_windows(texts, starts, lengths))) * weights,
            window_offsets,
        )
        return totals / totals.sum(axis=1, keepdims=True)
