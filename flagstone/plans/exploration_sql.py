"""DuckDB reference queries for the exploration jobs."""

from flagstone.plans.inputs_sql import NUMERIC_POSTS, WORDS

WORD_COUNTS = f"""(
SELECT label, word, count(*) AS total, count(DISTINCT post_id) AS df
FROM (SELECT post_id, label, unnest({WORDS}) AS word FROM {NUMERIC_POSTS}) ANTI JOIN stop_words USING (word)
GROUP BY ALL)"""

CLASS_SIZES = f"(SELECT label, count(*) AS n_posts FROM {NUMERIC_POSTS} GROUP BY label)"

LENGTH_HISTOGRAM = f"""
WITH lengths AS (SELECT label, length(text) AS n FROM {NUMERIC_POSTS}),
limits AS (
    SELECT label, min(n) - if(min(n) = max(n), 0.5e0, 0) AS lo, max(n) + if(min(n) = max(n), 0.5e0, 0) AS hi
    FROM lengths GROUP BY label),
placed AS (SELECT label, n, least(49, floor(50 * (n - lo) / (hi - lo))) AS bin FROM lengths JOIN limits USING (label))
SELECT label, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(n) AS n_posts
FROM (SELECT *, unnest(range(50)) AS bin FROM limits) LEFT JOIN placed USING (label, bin) GROUP BY ALL
"""

HATE_RATIO_BY_LENGTH = f"""
SELECT bin_low, bin_high, count(*) AS n_posts, sum(label)::BIGINT AS n_hate, avg(label) AS hate_ratio
FROM {NUMERIC_POSTS} JOIN (VALUES (0, 50), (50, 100), (100, 200), (200, 500), (500, 2000)) bands(bin_low, bin_high)
ON length(text) > bin_low AND length(text) <= bin_high GROUP BY ALL
"""

TOP_WORDS_BY_CLASS = f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY total DESC, word))::INT AS rank, word, total, df
FROM {WORD_COUNTS} JOIN {CLASS_SIZES} USING (label) WHERE df BETWEEN 5 AND 0.8 * n_posts QUALIFY rank <= 20
"""

WORD_CLOUD_TERMS = f"""
SELECT label, word, total, total / max(total) OVER (PARTITION BY label) AS weight
FROM {WORD_COUNTS} QUALIFY row_number() OVER (PARTITION BY label ORDER BY total DESC, word) <= 100
"""

EXPLORE_CORPUS = f"""
SELECT chart, coalesce(['clean', 'hate'][label + 1], 'all') AS series, item, value FROM (
    SELECT 'class_count' AS chart, label, 'posts' AS item, n_posts::DOUBLE AS value FROM {CLASS_SIZES}
    UNION ALL SELECT 'length_histogram', label, bin::VARCHAR, n_posts FROM ({LENGTH_HISTOGRAM})
    UNION ALL SELECT 'top_words_by_class', label, word, total FROM ({TOP_WORDS_BY_CLASS})
    UNION ALL SELECT 'word_cloud_terms', label, word, weight FROM ({WORD_CLOUD_TERMS})
    UNION ALL SELECT 'hate_ratio_by_length', NULL, bin_high::VARCHAR, hate_ratio FROM ({HATE_RATIO_BY_LENGTH}))
"""
