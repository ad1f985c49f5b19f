"""Jobs that convert posts into tokens, TF-IDF weights and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flagstone.functions import numbers, text
from flagstone.models import store
from flagstone.models.features import with_tokens
from flagstone.models.transformer import TransformerEncoder
from flagstone.operators import scoring, terms
from flagstone.operators.terms import VocabularySettings
from flagstone.plans import inputs
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import read_table, write_table


def normalize_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lowercased, accent-stripped text, the tokens used by all models, and its original length."""
    posts = inputs.load_all_texts(spark, data_dir).withColumn(
        "normalized", text.normalize(col("text"))
    )
    return posts.select(
        "post_id",
        "normalized",
        text.extract_words(col("normalized")).alias("tokens"),
        length("text").alias("n_chars"),
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse document-term matrix of unigram and bigram counts per post."""
    return terms.count_terms(
        with_tokens(inputs.load_all_texts(spark, data_dir)), "post_id"
    )


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Fit and save the pruned vocabulary of the clean posts, with document frequencies and IDF."""
    n_posts = inputs.load_labelled_texts(spark, data_dir).count()
    posts = with_tokens(inputs.load_labelled_texts(spark, data_dir, spread=True))
    vocabulary = terms.fit_vocabulary(posts, n_posts, settings)
    return write_table(
        vocabulary,
        f"{resolve_output_dir(spark, output_dir, 'tfidf')}/vocabulary.parquet",
    )


def _fit_transform_tfidf(
    posts: DataFrame,
    data_dir: str,
    output_dir: str | None,
    settings: VocabularySettings,
) -> DataFrame:
    vocabulary_df = tfidf_vocabulary(
        posts.sparkSession, data_dir, output_dir, settings
    ).select("term", "idf")
    vocabulary = store.build_vocabulary(
        store.collect_if_small(vocabulary_df, store.MAX_ROWS["vocabulary"])
    )
    return scoring.compute_term_weights(posts, "post_id", vocabulary)


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Compute each clean post's L2-normalized TF-IDF vector, as one row per post and term."""
    return _fit_transform_tfidf(
        inputs.load_labelled_texts(spark, data_dir, spread=True),
        data_dir,
        output_dir,
        settings,
    )


def tfidf_transform_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: VocabularySettings = VocabularySettings(max_terms=50_000),
) -> DataFrame:
    """Compute TF-IDF weights for the holdout set, fitting the vocabulary on the training data to avoid leakage."""
    holdout = read_table(spark, data_dir, "holdout_posts", spread=True).filter(
        col("text").isNotNull()
    )
    return _fit_transform_tfidf(holdout, data_dir, output_dir, settings)


def _write_embeddings(vectors: DataFrame, output_dir: str | None) -> DataFrame:
    output_path = resolve_output_dir(vectors.sparkSession, output_dir, "encode")
    return write_table(vectors.drop("text"), f"{output_path}/vectors", dictionary=False)


def encode_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each post's L2-normalized embedding, built from pretrained token vectors, for reuse in training."""
    vectors = scoring.with_embeddings(
        inputs.load_all_texts(spark, data_dir),
        inputs.load_token_encoder(spark, data_dir),
    )
    return _write_embeddings(vectors, output_dir)


def encode_with_transformer(
    spark: SparkSession,
    data_dir: str,
    encoder: TransformerEncoder,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each post's sentence transformer embedding, computed in batches and on GPUs if available."""
    vectors = scoring.with_feature_inputs(
        inputs.load_all_texts(spark, data_dir), [encoder]
    )
    return _write_embeddings(vectors, output_dir)


def normalize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize precomputed embeddings so that training and scoring use the same normalization."""
    vector = col("embedding")
    with_norm = read_table(spark, data_dir, "embeddings").withColumn(
        "norm", numbers.euclidean_norm(vector)
    )
    return with_norm.select(
        "vec_id",
        "norm",
        numbers.normalize_vector(vector, col("norm")).alias("unit_vector"),
    )
