"""DuckDB reference queries for the feature jobs. The subquery helpers operate on distinct texts."""

from flagstone.plans.inputs_sql import ALL_POSTS, CLEAN_POSTS, NORMALIZED, TOKENS


def term_counts_sql(source: str) -> str:
    """Build a subquery of unigram and bigram counts with columns `text`, `term` and `tf`."""
    return f"""(
WITH tokenized AS MATERIALIZED (SELECT text, {TOKENS} AS t FROM (SELECT DISTINCT text FROM {source}))
SELECT text, term, count(*) AS tf
FROM (SELECT text, unnest(t || [t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) AS term FROM tokenized)
GROUP BY ALL)"""


def term_weights_sql(source: str, vocabulary: str) -> str:
    """Build a subquery of L2-normalized TF-IDF weights with columns `text`, `term` and `weight`."""
    return f"""(
SELECT text, term, raw / sqrt(sum(raw * raw ORDER BY term) OVER (PARTITION BY text)) AS weight
FROM (SELECT text, term, (1 + ln(tf)) * idf AS raw FROM {term_counts_sql(source)} JOIN {vocabulary} USING (term)))"""


def embeddings_sql(source: str) -> str:
    """Build a subquery of L2-normalized embeddings with columns `text`, `n_known` and `embedding`."""
    return f"""(
WITH texts AS MATERIALIZED (SELECT text, row_number() OVER () AS id FROM (SELECT DISTINCT text FROM {source})),
sums AS MATERIALIZED (
    SELECT id, count(*) AS n,
           list_reduce(list(embedding::DOUBLE[] ORDER BY token),
                       lambda a, b: [x[1] + x[2] FOR x IN list_zip(a, b)]) AS total
    FROM (SELECT id, unnest({TOKENS}) AS token FROM texts) JOIN token_vectors USING (token) GROUP BY id),
measured AS MATERIALIZED (SELECT *, sqrt(list_dot_product(total, total)) AS norm FROM sums)
SELECT text, coalesce(n, 0)::INT AS n_known,
       CASE WHEN norm > 0 THEN [x / norm FOR x IN total]
            ELSE (SELECT [0e0 FOR x IN any_value(embedding)] FROM token_vectors) END AS embedding
FROM texts LEFT JOIN measured USING (id))"""


def _vocabulary_sql(max_terms: int) -> str:
    return f"""
WITH posts AS {CLEAN_POSTS},
kept AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS total FROM posts JOIN {term_counts_sql("posts")} USING (text)
    GROUP BY term HAVING df BETWEEN 3 AND 0.95 * (SELECT count(*) FROM posts)
    ORDER BY total DESC, term LIMIT {max_terms})
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, total,
       ln((1 + (SELECT count(*) FROM posts)) / (1 + df)) + 1 AS idf
FROM kept
"""


NORMALIZE_AND_TOKENIZE = f"""
SELECT post_id, {NORMALIZED} AS normalized, {TOKENS} AS tokens, length(text)::INT AS n_chars FROM {ALL_POSTS}
"""

TERM_COUNTS = f"SELECT post_id, term, tf FROM {ALL_POSTS} JOIN {term_counts_sql(ALL_POSTS)} USING (text)"

TFIDF_VOCABULARY = _vocabulary_sql(40_000)

TFIDF_WEIGHTS = f"""
WITH vocabulary AS ({TFIDF_VOCABULARY})
SELECT post_id, term, weight FROM {CLEAN_POSTS} JOIN {term_weights_sql(CLEAN_POSTS, "vocabulary")} USING (text)
"""

TFIDF_TRANSFORM_HOLDOUT = f"""
WITH vocabulary AS ({_vocabulary_sql(50_000)})
SELECT post_id, term, weight FROM holdout_posts JOIN {term_weights_sql("holdout_posts", "vocabulary")} USING (text)
"""

ENCODE_TEXTS = f"SELECT post_id, n_known, embedding FROM {ALL_POSTS} JOIN {embeddings_sql(ALL_POSTS)} USING (text)"

NORMALIZE_EMBEDDINGS = """
WITH measured AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector,
           CASE WHEN len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
                THEN sqrt(coalesce(list_sum([x::DOUBLE * x::DOUBLE FOR x IN embedding]), 0)) END AS norm
    FROM embeddings)
SELECT vec_id, norm, CASE WHEN norm = 0 THEN vector WHEN norm > 0 THEN [x / norm FOR x IN vector] END AS unit_vector
FROM measured
"""
