"""DuckDB SQL equivalents of the monitoring jobs."""

from flagstone.plans.inputs_sql import FULLY_SCORED_LOG, TOKENS, VOTED_LOG, WORDS

REVIEW_QUEUE = f"""
SELECT score_id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY p DESC, score_id) AS queue_position,
       p, text
FROM {VOTED_LOG} WHERE flagged IS NULL AND text <> '' AND p > 0.4e0 AND p <= 0.6e0
"""

MEMBER_DISAGREEMENT = f"""
SELECT (row_number() OVER (ORDER BY spread DESC, score_id))::INT AS rank, * FROM (
    SELECT score_id,
           greatest(p_lr, p_boost_tfidf, p_boost_semantic) - least(p_lr, p_boost_tfidf, p_boost_semantic) AS spread,
           p_lr, p_boost_tfidf, p_boost_semantic, text[:120] AS preview
    FROM {FULLY_SCORED_LOG} WHERE flagged IS NULL AND text <> '')
QUALIFY rank <= 500
"""

FALSE_POSITIVE_WORDS = f"""
WITH harmless AS (SELECT text, (p > 0.5)::INT AS wrong FROM {VOTED_LOG} WHERE NOT flagged)
SELECT word, count(*) AS n_texts, sum(wrong)::BIGINT AS n_false_positives, avg(wrong) AS rate,
       avg(wrong) / (SELECT nullif(avg(wrong), 0) FROM harmless) AS lift
FROM (SELECT wrong, unnest(list_distinct({WORDS})) AS word FROM harmless) ANTI JOIN stop_words USING (word)
GROUP BY word HAVING count(*) >= 5
"""

VOCABULARY_COVERAGE_BY_DAY = f"""
WITH traffic AS (
    SELECT score_id, (scored_at AT TIME ZONE 'UTC')::DATE AS day, text FROM score_log WHERE text IS NOT NULL),
tokens AS (
    SELECT score_id, token, term
    FROM (SELECT score_id, unnest({TOKENS}) AS token FROM traffic) LEFT JOIN linear_terms ON term = token)
SELECT day, count(DISTINCT score_id) AS n_texts, count(token) AS n_tokens, count(term) AS n_known,
       count(term) / nullif(count(token), 0) AS coverage,
       count(DISTINCT score_id) - count(DISTINCT score_id) FILTER (term IS NOT NULL) AS n_blind
FROM traffic LEFT JOIN tokens USING (score_id) GROUP BY day
"""
