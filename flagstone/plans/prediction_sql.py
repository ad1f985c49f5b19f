"""DuckDB SQL equivalents of the scoring and prediction jobs. The scoring subqueries operate on distinct texts."""

from flagstone.plans.features_sql import embeddings_sql, term_weights_sql
from flagstone.plans.inputs_sql import ALL_POSTS
from flagstone.plans.voting_sql import FLAG_COLUMNS, label_sql, with_levels, with_trace


def linear_scores_sql(source: str) -> str:
    """Build a subquery that returns `text`, `n_terms` and the logistic regression probability `p_lr`."""
    return f"""(
SELECT text, count(term)::INT AS n_terms,
       1 / (1 + exp(-coalesce((SELECT coef FROM linear_terms WHERE term = '(intercept)'), 0)
                    - coalesce(sum(weight * coef ORDER BY term), 0))) AS p_lr
FROM (SELECT DISTINCT text FROM {source})
LEFT JOIN {term_weights_sql(source, "linear_terms")} USING (text) LEFT JOIN linear_terms USING (term) GROUP BY text)"""


def _tree_leaves_sql(
    source: str, model: str, feature_col: str, features_query: str
) -> str:
    return f"""(
WITH RECURSIVE ids AS MATERIALIZED (SELECT text, row_number() OVER () AS id FROM (SELECT DISTINCT text FROM {source})),
features AS MATERIALIZED ({features_query}),
walk(id, node_id) AS (
    SELECT id, node_id FROM ids, tree_nodes WHERE model = '{model}' AND is_root
    UNION ALL
    SELECT w.id, if(coalesce(f.value, 0) < n.cut, n.below_id, n.above_id)
    FROM walk w JOIN tree_nodes n ON n.node_id = w.node_id AND NOT n.is_leaf
    LEFT JOIN features f ON f.id = w.id AND f.{feature_col} = n.{feature_col})
SELECT text, leaves FROM ids JOIN (
    SELECT id, list(leaf ORDER BY tree_no) AS leaves FROM walk JOIN tree_nodes USING (node_id) WHERE is_leaf GROUP BY id
) USING (id))"""


def tfidf_leaves_sql(source: str) -> str:
    """Build a subquery that returns each `text` and its leaf values (`leaves`) from the TF-IDF tree model."""
    weights_query = f"SELECT id, term, weight AS value FROM ids JOIN {term_weights_sql(source, 'linear_terms')} USING (text)"
    return _tree_leaves_sql(source, "boost_tfidf", "term", weights_query)


def semantic_leaves_sql(source: str) -> str:
    """Build a subquery that returns each `text` and its leaf values (`leaves`) from the embedding tree model."""
    components_query = f"""
SELECT id, unnest(range(len(embedding))) AS dim, unnest(embedding) AS value
FROM ids JOIN {embeddings_sql(source)} USING (text)"""
    return _tree_leaves_sql(source, "boost_semantic", "dim", components_query)


def with_two_model_scores(source: str) -> str:
    return f"""(
SELECT * EXCLUDE (leaves), 1 / (1 + exp(-list_sum(leaves))) AS p_boost_semantic
FROM {source} JOIN {linear_scores_sql(source)} USING (text) JOIN {semantic_leaves_sql(source)} USING (text))"""


def with_three_model_scores(source: str) -> str:
    return f"""(
SELECT * EXCLUDE (leaves), 1 / (1 + exp(-list_sum(leaves))) AS p_boost_tfidf
FROM {with_two_model_scores(source)} JOIN {tfidf_leaves_sql(source)} USING (text))"""


def _request_texts_cte(service: str) -> str:
    return f"""
WITH asked AS MATERIALIZED (
    SELECT request_id, unnest(range(len(texts)))::INT AS text_index, unnest(texts) AS text
    FROM (SELECT DISTINCT request_id, texts FROM predict_requests) JOIN ({VALIDATE_REQUESTS}) USING (request_id)
    WHERE {service}_status = 'ok')"""


VALIDATE_REQUESTS = """
SELECT DISTINCT request_id, coalesce(len(texts), 0)::INT AS n_texts,
       coalesce(fault, if(len(texts) > 1000, 'too_many', 'ok')) AS standard_status,
       coalesce(fault, if(len(texts) > 500, 'too_many', 'ok')) AS debug_status,
       coalesce(fault, if(batch_size < 1 OR batch_size > 1000, 'bad_batch_size', 'ok')) AS bulk_status
FROM (
    SELECT *, CASE WHEN texts IS NULL OR list_count(texts) < len(texts) THEN 'malformed'
                   WHEN len(texts) = 0 THEN 'no_texts' END AS fault
    FROM predict_requests)
"""

SCORE_SAVED_LINEAR = f"""
SELECT post_id, n_terms, p_lr AS p FROM {ALL_POSTS} JOIN {linear_scores_sql(ALL_POSTS)} USING (text)
"""

SCORE_SAVED_TFIDF_TREES = f"""
SELECT post_id, list_sum(leaves) AS margin, 1 / (1 + exp(-margin)) AS p
FROM {ALL_POSTS} JOIN {tfidf_leaves_sql(ALL_POSTS)} USING (text)
"""

SCORE_SAVED_SEMANTIC_TREES = f"""
SELECT post_id, list_sum(leaves) AS margin, 1 / (1 + exp(-margin)) AS p
FROM {ALL_POSTS} JOIN {semantic_leaves_sql(ALL_POSTS)} USING (text)
"""

PREDICT_TWO_MODELS = f"""
{_request_texts_cte("standard")},
votes AS (SELECT *, 0.3e0 * p_lr + 0.7e0 * p_boost_semantic AS p FROM {with_two_model_scores("asked")})
SELECT request_id, text_index, served_label AS label, confidence FROM {with_levels("votes")}
"""

REQUEST_TRACES = with_trace(with_three_model_scores("asked"))

PREDICT_THREE_MODELS = f"""
{_request_texts_cte("standard")}
SELECT request_id, text_index, {label_sql("calibrated_prob")} AS label, calibrated_prob AS confidence FROM {REQUEST_TRACES}
"""

PREDICT_IN_CHUNKS = f"""
{_request_texts_cte("bulk")}
SELECT request_id, text_index, {label_sql("final_prob")} AS label, final_prob AS confidence FROM {REQUEST_TRACES}
"""

PREDICT_DEBUG_RECORDS = f"""
{_request_texts_cte("debug")}
SELECT request_id, text_index, text, p_lr, p_boost_tfidf, p_boost_semantic, {FLAG_COLUMNS}, multiplier,
       raw_prob AS raw_ensemble_prob, final_prob, calibrated_prob
FROM {REQUEST_TRACES}
"""

CLASSIFY_POSTS = f"""
WITH asked AS MATERIALIZED {ALL_POSTS}
SELECT post_id, {label_sql("calibrated_prob")} AS label, calibrated_prob AS confidence FROM {REQUEST_TRACES}
"""
