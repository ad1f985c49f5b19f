"""DuckDB SQL fragments shared by the queries of multiple jobs."""

CLEAN_LABEL = r"replace(regexp_replace(label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '.0', '')"
STRICT_LABEL = f"CASE {CLEAN_LABEL} WHEN '0' THEN 0 WHEN '1' THEN 1 END"

NUMERIC_LABEL = r"""
CASE trunc(try_cast(
    regexp_extract(label, '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE))
WHEN 0 THEN 0 WHEN 1 THEN 1 END"""

YES_NO_LABEL = r"""
CASE lower(regexp_replace(moderation_detected, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
WHEN 'true' THEN 1 WHEN 'yes' THEN 1 WHEN '1' THEN 1 WHEN 'false' THEN 0 WHEN 'no' THEN 0 WHEN '0' THEN 0 END"""


def _clean_posts_sql(table: str, text_col: str, label_expr: str) -> str:
    return f"""(
SELECT * FROM (SELECT post_id, {text_col} AS text, {label_expr} AS label FROM {table} WHERE {text_col} <> '')
WHERE label IS NOT NULL)"""


CLEAN_POSTS = _clean_posts_sql("labelled_posts", "content", STRICT_LABEL)
NUMERIC_POSTS = _clean_posts_sql("labelled_posts", "content", NUMERIC_LABEL)
HOLDOUT_POSTS = _clean_posts_sql("holdout_posts", "text", STRICT_LABEL)
LEGACY_POSTS = _clean_posts_sql("legacy_posts", "text", YES_NO_LABEL)
ALL_POSTS = (
    "(SELECT post_id, content AS text FROM labelled_posts WHERE content IS NOT NULL)"
)

# DuckDB has no NFKD normalization. Approximate it by stripping accents and mapping common compatibility
# characters: full-width forms, the no-break space, superscripts, the ellipsis and two ligatures.
_FULL_WIDTH_CHARS = (
    "array_to_string([chr(code::INT) FOR code IN range(65281, 65375)], '')"
)
_ASCII_CHARS = "array_to_string([chr(code::INT) FOR code IN range(33, 127)], '')"
NORMALIZED = f"""
replace(replace(replace(
    translate(strip_accents(lower(text)), {_FULL_WIDTH_CHARS} || chr(160) || '¹²³', {_ASCII_CHARS} || ' 123'),
    '…', '...'), 'ﬁ', 'fi'), 'ﬂ', 'fl')"""
TOKENS = rf"regexp_extract_all({NORMALIZED}, '[\pL\pN_]{{2,}}')"
WORDS = r"regexp_extract_all(lower(text), '[\pL\pN_]{2,}')"

VOTED_LOG = """(
SELECT *, 0.3e0 * p_lr + 0.7e0 * p_boost_semantic AS p, flagged::INT AS label
FROM score_log WHERE p_lr BETWEEN 0 AND 1 AND p_boost_semantic BETWEEN 0 AND 1)"""
REVIEWED_LOG = f"(SELECT * FROM {VOTED_LOG} WHERE label IS NOT NULL)"
FULLY_SCORED_LOG = """(
SELECT * FROM score_log
WHERE p_lr BETWEEN 0 AND 1 AND p_boost_tfidf BETWEEN 0 AND 1 AND p_boost_semantic BETWEEN 0 AND 1)"""
