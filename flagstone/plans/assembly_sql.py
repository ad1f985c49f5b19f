"""DuckDB reference queries for the assembly jobs."""


def _json_records_sql(table: str) -> str:
    return f"""(
SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record
FROM {table})"""


RESULTS = f"""(
SELECT line_id, finished_at, record IS NOT NULL AS readable, record ->> '$.custom_id' AS custom_id,
       record -> '$.response.body.results[0]' AS entry,
       (record ->> '$.response.body.results[0].flagged')::BOOLEAN AS flagged,
       coalesce(json_array_length(record, '$.response.body.results'), 0) AS n_entries
FROM {_json_records_sql("result_lines")})"""

ERRORS = f"(SELECT record ->> '$.custom_id' AS custom_id FROM {_json_records_sql('error_lines')})"

RESULTS_WITH_ERROR_FLAG = f"""(
SELECT *, EXISTS (SELECT 1 FROM {ERRORS} e WHERE e.custom_id = r.custom_id) AS has_error
FROM {RESULTS} r WHERE readable)"""

MERGED_ROWS = f"""
SELECT custom_id, nullif(text, '') AS text, has_error, flagged FROM text_map LEFT JOIN {RESULTS_WITH_ERROR_FLAG} USING (custom_id)
"""

MAP_ENTRIES = f"""(
SELECT line_id, custom_id, map_name, item.key AS category, item.value ->> '$' AS value
FROM {RESULTS}, (VALUES ('categories'), ('category_scores')) maps(map_name), json_each(entry -> map_name) item
WHERE json_type(entry -> map_name) = 'OBJECT')"""

PARSE_RESULT_LINES = f"""
SELECT line_id, CASE WHEN NOT readable THEN 'unreadable' WHEN n_entries = 0 THEN 'no_result' ELSE 'ok' END AS status,
       custom_id, flagged
FROM {RESULTS}
"""

MARK_FAILED_RESULTS = (
    f"SELECT line_id, custom_id, has_error FROM {RESULTS_WITH_ERROR_FLAG}"
)

CATEGORY_SCORES_LONG = f"""
SELECT line_id, category, custom_id,
       (max(value) FILTER (map_name = 'categories'))::BOOLEAN AS marked,
       (max(value) FILTER (map_name = 'category_scores'))::DOUBLE AS score
FROM {MAP_ENTRIES} GROUP BY ALL
"""

CATEGORY_PROFILE = f"""
SELECT category, count(marked) AS n_judged, count(*) FILTER (marked) AS n_marked, avg(marked::INT) AS marked_rate,
       avg(score) AS mean_score, max(score) AS max_score
FROM ({CATEGORY_SCORES_LONG}) GROUP BY category
"""

EXPORT_CATEGORY_COLUMNS = f"""
SELECT if(map_name = 'categories', 'category_', 'category_score_') || category AS column_name,
       count(value) FILTER (m.custom_id IS NOT NULL) AS n_filled,
       coalesce(sum(CASE value WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE value::DOUBLE END)
                FILTER (m.custom_id IS NOT NULL), 0) AS total
FROM {MAP_ENTRIES} e LEFT JOIN text_map m ON m.custom_id = e.custom_id GROUP BY ALL
"""

MERGED_DATASET_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (NOT flagged) AS n_not_flagged,
       count(*) FILTER (flagged IS NULL) AS n_no_verdict, count(*) FILTER (has_error) AS n_errors,
       count(*) FILTER (text IS NULL) AS n_no_text
FROM ({MERGED_ROWS})
"""

USABLE_TRAINING_ROWS = f"""
SELECT custom_id, text, flagged::INT AS label FROM ({MERGED_ROWS})
WHERE text IS NOT NULL AND flagged IS NOT NULL AND NOT has_error
"""

TEXTS_TO_RESUBMIT = f"""
WITH results AS {RESULTS}, errors AS {ERRORS},
counted AS (
    SELECT *, (SELECT count(*) FROM results r WHERE r.custom_id = m.custom_id) AS n_results,
           (SELECT count(flagged) FROM results r WHERE r.custom_id = m.custom_id) AS n_verdicts,
           (SELECT count(*) FROM errors e WHERE e.custom_id = m.custom_id) AS n_errors
    FROM (SELECT DISTINCT custom_id, text FROM text_map WHERE text <> '') m)
SELECT custom_id, text,
       CASE WHEN n_errors > 0 THEN 'error' WHEN n_results = 0 THEN 'unanswered' ELSE 'no_verdict' END AS reason,
       n_results, n_errors
FROM counted WHERE n_errors > 0 OR n_verdicts = 0
"""
