"""Models whose tables are too large to copy to every task. Supports batch DataFrames and micro-batches, not streams."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    sha2,
    sort_array,
    sqrt,
    struct,
    transform,
)

from flagstone.functions.numbers import euclidean_norm, normalize_vector
from flagstone.models.features import (
    Matrix,
    SparseRows,
    list_array_to_matrix,
    with_tokens,
)
from flagstone.operators.skew import salted_left_join, sample_for_skew
from flagstone.operators.terms import count_terms


def _compute_per_distinct_text(
    texts: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `compute` to each distinct `digest` and its `tokens`, then join the result back, salting skewed keys."""
    hashed_texts = texts.withColumn("digest", sha2("text", 256))
    computed = compute(with_tokens(hashed_texts.select("digest", "text").distinct()))
    return salted_left_join(
        hashed_texts, [computed], "digest", [sample_for_skew(hashed_texts)]
    )


@dataclass(frozen=True, eq=False)
class JoinedEncoder:
    """Computes the same embeddings as `TokenEncoder` using a salted join of tokens to the embedding table."""

    source: ClassVar[str] = "embedding"

    table: DataFrame
    width: int

    def __getstate__(self) -> dict:
        """Exclude the table from pickling, since tasks only reshape precomputed embeddings."""
        return {"width": self.width}

    def _sums(self, distinct_texts: DataFrame) -> DataFrame:
        occurrences = distinct_texts.select("digest", explode("tokens").alias("token"))
        embedding_sum = vector_to_array(
            Summarizer.sum(array_to_vector(col("embedding")))
        )
        return (
            salted_left_join(
                occurrences, [self.table], "token", [sample_for_skew(occurrences)]
            )
            .filter(col("embedding").isNotNull())
            .groupBy("digest")
            .agg(count("*").cast("int").alias("n_known"), embedding_sum.alias("total"))
            .withColumn("norm", euclidean_norm(col("total")))
        )

    def encode(self, texts: DataFrame) -> DataFrame:
        """Add the `n_known` and `embedding` columns."""
        zeros = array_repeat(lit(0.0), self.width)
        return _compute_per_distinct_text(texts, self._sums).select(
            *texts.columns,
            coalesce("n_known", lit(0)).alias("n_known"),
            coalesce(normalize_vector(col("total"), col("norm")), zeros).alias(
                "embedding"
            ),
        )

    def prepare(self, texts: DataFrame) -> DataFrame:
        return self.encode(texts).drop("n_known")

    def matrix(self, batch: pa.Array) -> np.ndarray:
        return list_array_to_matrix(batch, self.width)


@dataclass(frozen=True, eq=False)
class JoinedVocabulary:
    """Computes the same TF-IDF weights as `Vocabulary` using a salted join to a table of `term` and `idf`.

    The features are the weights of `terms`, such as the terms a tree model splits on. Without `terms`, the only
    feature is the dot product of the weights and the table's `coef`, which is sufficient for a linear model.
    """

    table: DataFrame
    terms: pa.Array | None = None
    source: str = field(default_factory=lambda: f"weights_{uuid.uuid4().hex}")

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "source": self.source}

    @property
    def width(self) -> int:
        return 1 if self.terms is None else len(self.terms)

    def _weights(self, distinct_texts: DataFrame) -> DataFrame:
        term_counts = count_terms(distinct_texts, "digest")
        tf_idf = (1 + log("tf")) * col("idf")
        coef = col("coef") if "coef" in self.table.columns else lit(0.0)
        entries = sort_array(
            collect_list(struct("term", tf_idf.alias("weight"), coef.alias("coef")))
        )
        normalized = transform(
            "entries",
            lambda entry: entry.withField("weight", entry.weight / col("norm")),
        )
        return (
            salted_left_join(
                term_counts, [self.table], "term", [sample_for_skew(term_counts)]
            )
            .filter(col("idf").isNotNull())
            .groupBy("digest")
            .agg(entries.alias("entries"), sqrt(F.sum(tf_idf * tf_idf)).alias("norm"))
            .select("digest", normalized.alias(self.source))
        )

    def prepare(self, texts: DataFrame) -> DataFrame:
        return _compute_per_distinct_text(texts, self._weights).select(
            *texts.columns, self.source
        )

    def matrix(self, batch: pa.Array) -> Matrix:
        terms, weights, coefficients = batch.flatten().flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch).fill_null(0).to_numpy()
        )
        if self.terms is None:
            return np.bincount(
                rows, pc.multiply(weights, coefficients).to_numpy(), len(batch)
            )[:, None]
        columns = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        is_known = columns >= 0
        return SparseRows(
            (len(batch), self.width),
            rows[is_known],
            columns[is_known],
            weights.to_numpy()[is_known],
        )


@dataclass(frozen=True, eq=False)
class StoredBoostedTrees:
    """Boosted trees backed by a node table, loaded and applied in chunks of bounded size."""

    nodes: DataFrame
