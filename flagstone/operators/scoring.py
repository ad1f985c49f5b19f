"""Score texts with fitted models, without a shuffle.

Texts are tokenized in the JVM. A single Arrow UDF then builds each feature matrix once and shares it across
the models that use it, so only tokens are sent to Python and only scores are returned. Only models that
do not fit in task memory (see `models.joined`) require joins or additional passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    inline,
    inline_outer,
    lit,
    try_element_at,
)

from flagstone.functions.numbers import sigmoid
from flagstone.models.classifiers import TextModel
from flagstone.models.ensemble import Ensemble
from flagstone.models.features import (
    Features,
    TokenEncoder,
    Vocabulary,
    matrix_to_list_array,
)
from flagstone.models.joined import JoinedEncoder, JoinedVocabulary, StoredBoostedTrees
from flagstone.models.store import iter_tree_chunks
from flagstone.sources.storage import checkpointed


def with_feature_inputs(df: DataFrame, feature_sets: Iterable[Features]) -> DataFrame:
    """Add any missing input columns required by the feature sets."""
    missing = {
        features.source: features
        for features in feature_sets
        if features.source not in df.columns
    }
    return reduce(lambda acc, features: features.prepare(acc), missing.values(), df)


def with_margins(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Add each model's log-odds for the hate class in a column named after the model."""
    stored_models = {
        name: model
        for name, model in models.items()
        if isinstance(model.classifier, StoredBoostedTrees)
    }
    scored_df = with_feature_inputs(
        df, [model.features for model in stored_models.values()]
    )
    for name, model in stored_models.items():
        scored_df = scored_df.withColumn(name, lit(0.0))
        for chunk in iter_tree_chunks(model):
            summed_df = _with_in_memory_margins(scored_df, {"_part": chunk}).withColumn(
                name, col(name) + col("_part")
            )
            scored_df = checkpointed(summed_df.drop("_part"))
    if in_memory_models := {
        name: model for name, model in models.items() if name not in stored_models
    }:
        scored_df = _with_in_memory_margins(scored_df, in_memory_models)
    return scored_df.select(*df.columns, *models)


def _with_in_memory_margins(
    df: DataFrame, models: Mapping[str, TextModel]
) -> DataFrame:
    feature_sets = list(dict.fromkeys(model.features for model in models.values()))
    input_cols = sorted({features.source for features in feature_sets})

    @arrow_udf(", ".join(f"{name} double" for name in models))
    def compute_margins(*batches: pa.Array) -> pa.Array:
        matrices = {
            features: features.matrix(batches[input_cols.index(features.source)])
            for features in feature_sets
        }
        scores = [
            model.classifier.margins(matrices[model.features])
            for model in models.values()
        ]
        return pa.StructArray.from_arrays(scores, list(models))

    scored_df = with_feature_inputs(df, feature_sets).withColumn(
        "_margins", compute_margins(*input_cols)
    )
    return scored_df.select(*df.columns, "_margins.*")


def with_probabilities(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Add each model's probability for the hate class in a column named after the model."""
    return with_margins(df, models).withColumns(
        {name: sigmoid(col(name)) for name in models}
    )


def classify(texts: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Score `text`, adding each ensemble member's probability and the columns derived from their vote."""
    return ensemble.vote.decide(with_probabilities(texts, ensemble.models))


def with_staged_margins(df: DataFrame, model: TextModel) -> DataFrame:
    """Add `stages`, an array of the model's cumulative margin after each tree."""

    def append_stages(input_df: DataFrame, chunk: TextModel) -> DataFrame:
        @arrow_udf("array<double>")
        def compute_stages(batch: pa.Array, base_margins: pa.Array) -> pa.Array:
            cumulative_margins = chunk.classifier.contributions(
                chunk.features.matrix(batch)
            ).cumsum(axis=1)
            return matrix_to_list_array(
                base_margins.fill_null(0.0).to_numpy()[:, None] + cumulative_margins
            )

        new_stages = compute_stages(
            chunk.features.source, try_element_at("stages", lit(-1))
        )
        return input_df.withColumn("stages", concat("stages", new_stages))

    staged_df = with_feature_inputs(df, [model.features]).withColumn(
        "stages", array().cast("array<double>")
    )
    if isinstance(model.classifier, StoredBoostedTrees):
        return reduce(
            lambda acc, chunk: checkpointed(append_stages(acc, chunk)),
            iter_tree_chunks(model),
            staged_df,
        )
    return append_stages(staged_df, model)


def compute_term_weights(
    df: DataFrame, key: str, vocabulary: Vocabulary | JoinedVocabulary
) -> DataFrame:
    """Return one row per `key` and in-vocabulary `term`, with the term's L2-normalized `weight`."""
    prepared_df = with_feature_inputs(df, [vocabulary])
    if isinstance(vocabulary, JoinedVocabulary):
        return prepared_df.select(key, inline(vocabulary.source)).drop("coef")

    @arrow_udf("array<struct<term: string, weight: double>>")
    def compute_weights(batch: pa.Array) -> pa.Array:
        matrix = vocabulary.matrix(batch)
        entries = pa.StructArray.from_arrays(
            [vocabulary.terms.take(matrix.columns), matrix.values], ["term", "weight"]
        )
        return pa.ListArray.from_arrays(matrix.offsets(), entries)

    # With a non-outer generator, Spark would add a filter for empty arrays and evaluate the UDF twice.
    return prepared_df.select(
        key, inline_outer(compute_weights(vocabulary.source))
    ).filter(col("term").isNotNull())


def replace_text_with_embedding(df: DataFrame, encoder: Features) -> DataFrame:
    """Replace `text` with its `embedding`, using any type of encoder."""
    if isinstance(encoder, TokenEncoder):
        return with_embeddings(df, encoder).drop("text", "n_known")
    return encoder.prepare(df).drop("text")


def with_embeddings(df: DataFrame, encoder: TokenEncoder | JoinedEncoder) -> DataFrame:
    """Add each text's in-vocabulary token count (`n_known`) and its `embedding`."""
    if isinstance(encoder, JoinedEncoder):
        return encoder.encode(df)

    @arrow_udf("n_known int, embedding array<double>")
    def encode(batch: pa.Array) -> pa.Array:
        counts = encoder.count(batch)
        n_known = counts.row_sums(counts.values).astype(np.int32)
        return pa.StructArray.from_arrays(
            [n_known, matrix_to_list_array(encoder.pool(counts))],
            ["n_known", "embedding"],
        )

    encoded_df = with_feature_inputs(df, [encoder]).withColumn(
        "_encoded", encode(encoder.source)
    )
    return encoded_df.select(*df.columns, "_encoded.*")
