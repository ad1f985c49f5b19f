"""DuckDB SQL equivalents of selected corpus reports."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_REPORT = rf"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS text
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

ARCHIVE_REPORT = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original FROM pages)
"""

REPEATED_PASSAGES_REPORT = r"""
WITH words AS MATERIALIZED (
    SELECT doc_id, generate_subscripts(found, 1) AS place, unnest(found) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS found FROM documents)),
passages AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_REPORT = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
tested AS MATERIALIZED (
    SELECT item_id, width, unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark) WHERE width > 0),
trained AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
           unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM tested)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM trained JOIN tested USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
