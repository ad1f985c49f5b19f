"""Fitted feature extractors that convert a batch of tokenized texts into a feature matrix."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagstone.functions.text import tokens

# Reserved term that identifies the intercept row in a table of terms and coefficients.
INTERCEPT = "(intercept)"

_CELLS_PER_CHUNK = 512


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then by column."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return CSR-style row offsets: the start of each row, followed by the end of the last row."""
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, minlength=self.shape[0])


Matrix = np.ndarray | SparseRows


class Features(Protocol):
    """The feature extractor interface used for training and scoring. Implement it to plug in another encoder."""

    source: str
    width: int

    def prepare(self, df: DataFrame) -> DataFrame:
        """Derive the column named by `source` from `text`, as the input to `matrix`."""

    def matrix(self, batch: pa.Array) -> Matrix:
        """Return one row of `width` features for each value in a batch of the source column."""


def with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", tokens(col("text")))


def _flatten_tokens(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's flattened tokens and the row index of each token."""
    lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
    return batch.flatten().cast(pa.string()), np.repeat(np.arange(len(batch)), lengths)


def _count_known_terms(
    terms: pa.Array, rows: np.ndarray, n_rows: int, vocabulary: pa.Array
) -> SparseRows:
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        (rows * len(vocabulary) + columns)[columns >= 0], return_counts=True
    )
    return SparseRows(
        (n_rows, len(vocabulary)),
        *np.divmod(flat_indices, len(vocabulary)),
        counts.astype(np.float64),
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("rd,rd->r", vectors, vectors))
    vectors /= np.where(norms > 0, norms, 1.0)[:, None]
    return vectors


def matrix_to_list_array(vectors: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
    )


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    if (pc.list_value_length(list_array).fill_null(-1).to_numpy() != width).any():
        raise ValueError(f"Vectors must all have one length, {width}")
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


@dataclass(frozen=True, eq=False)
class StoredVectors:
    """Precomputed vectors in `embedding`. A model trained on them is saved with the `encoder` that produced them."""

    source: ClassVar[str] = "embedding"

    width: int
    encoder: Features | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        raise ValueError(
            "This model was fitted on stored vectors, and scores only rows that have an `embedding`"
        )

    def matrix(self, batch: pa.Array) -> np.ndarray:
        return list_array_to_matrix(batch, self.width).astype(np.float64, copy=False)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """L2-normalized TF-IDF features: (1 + ln(tf)) * idf for each unigram or bigram in the vocabulary."""

    source: ClassVar[str] = "tokens"

    terms: pa.Array
    idf: np.ndarray

    @property
    def width(self) -> int:
        return len(self.terms)

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_tokens(df)

    def matrix(self, batch: pa.Array) -> SparseRows:
        terms, rows = _flatten_tokens(batch)
        if pc.any(pc.match_substring(self.terms.cast(pa.string()), " ")).as_py():
            is_same_row = rows[1:] == rows[:-1]
            bigrams = pc.binary_join_element_wise(terms[:-1], terms[1:], " ").filter(
                is_same_row
            )
            terms = pa.concat_arrays([terms, bigrams])
            rows = np.concatenate([rows, rows[1:][is_same_row]])
        counts = _count_known_terms(terms, rows, len(batch), self.terms)
        weights = (1.0 + np.log(counts.values)) * self.idf[counts.columns]
        return counts._replace(
            values=weights / np.sqrt(counts.row_sums(weights * weights))[counts.rows]
        )


@dataclass(frozen=True, eq=False)
class TokenEncoder:
    """Text embeddings: the L2-normalized sum of the pretrained vectors of a text's in-vocabulary tokens."""

    source: ClassVar[str] = "tokens"

    tokens: pa.Array
    vectors: np.ndarray

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_tokens(df)

    def count(self, batch: pa.Array) -> SparseRows:
        """Count the occurrences of each in-vocabulary token in each text."""
        return _count_known_terms(*_flatten_tokens(batch), len(batch), self.tokens)

    def pool(self, counts: SparseRows) -> np.ndarray:
        """Pool token vectors into text embeddings. Texts are grouped by distinct token count and summed in chunks."""
        offsets = counts.offsets()
        lengths = np.diff(offsets)
        sums = np.zeros((len(lengths), self.width))
        for length in np.unique(lengths[lengths > 0]):
            group_rows = np.flatnonzero(lengths == length)
            chunk_size = max(1, _CELLS_PER_CHUNK // length)
            for start in range(0, len(group_rows), chunk_size):
                rows = group_rows[start : start + chunk_size]
                indices = offsets[rows, None] + np.arange(length)
                vectors = self.vectors[counts.columns[indices]].astype(np.float64)
                sums[rows] = np.einsum("rk,rkd->rd", counts.values[indices], vectors)
        return normalize_rows(sums)

    def matrix(self, batch: pa.Array) -> np.ndarray:
        return self.pool(self.count(batch))
