"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from flagstone.plans.assembly_sql import MERGED_ROWS, RESULTS
from flagstone.plans.inputs_sql import VOTED_LOG
from flagstone.plans.prediction_sql import PREDICT_THREE_MODELS
from flagstone.plans.quality_sql import F1, confusion_counts_sql
from flagstone.plans.voting_sql import with_levels

STREAM_PREDICT_REQUESTS = PREDICT_THREE_MODELS

STREAM_MERGE_RESULTS = MERGED_ROWS

STREAM_UPSERT_VERDICTS = f"""
SELECT custom_id, flagged, finished_at, line_id, count(*) OVER (PARTITION BY custom_id) AS n_verdicts
FROM {RESULTS} WHERE custom_id IS NOT NULL AND flagged IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY custom_id ORDER BY finished_at DESC, line_id DESC) = 1
"""

STREAM_HOURLY_DECISIONS = f"""
SELECT to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start, level_name AS label,
       count(*) AS n_texts, avg(p) AS mean_p
FROM {with_levels(VOTED_LOG)} GROUP BY ALL
"""

STREAM_CLIENT_CONFUSION = f"""
SELECT *, {F1} FROM (
    SELECT client_id, count(*) FILTER (flagged IS NULL) AS n_unreviewed, {confusion_counts_sql("p > 0.5")}
    FROM {VOTED_LOG} GROUP BY client_id)
"""
