"""DuckDB SQL equivalents of the model quality jobs."""

from flagstone.plans.inputs_sql import REVIEWED_LOG, VOTED_LOG


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(prediction_expr: str) -> str:
    """Build the confusion matrix aggregates for a boolean prediction expression."""
    return f"""
count(*) FILTER (label = 0 AND NOT ({prediction_expr})) AS tn, count(*) FILTER (label = 0 AND {prediction_expr}) AS fp,
count(*) FILTER (label = 1 AND NOT ({prediction_expr})) AS fn, count(*) FILTER (label = 1 AND {prediction_expr}) AS tp"""


F1 = f"{safe_divide_sql('2 * tp', '2 * tp + fp + fn')} AS f1"
CLASS_METRICS = f"""{safe_divide_sql("tp", "tp + fp")} AS "precision", {safe_divide_sql("tp", "tp + fn")} AS recall, {F1}"""
OVERALL_METRICS = (
    f"{safe_divide_sql('tn + tp', 'tn + fp + fn + tp')} AS accuracy, {CLASS_METRICS}"
)
PROBABILITY_STATS = "min(p) AS p_min, max(p) AS p_max, avg(p) AS p_mean, median(p) AS p_median, stddev_pop(p) AS p_std"

# Rank-sum formula for ROC-AUC, aggregated over the output of `with_mid_ranks`.
AUC_EXPR = """
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc"""


def with_mid_ranks(source: str, partition_by: str = "true") -> str:
    return f"""(
SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY p) + (count(*) OVER (PARTITION BY {partition_by}, p) - 1) / 2 AS mid_rank
FROM {source})"""


def threshold_sweep_sql(source: str) -> str:
    return f"""
SELECT *, {OVERALL_METRICS} FROM (
    SELECT threshold, {confusion_counts_sql("p >= threshold")}
    FROM (SELECT unnest([0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0]) AS threshold) LEFT JOIN {source} ON true GROUP BY ALL)
"""


MODELS = (
    "(SELECT unnest(['p_lr', 'p_boost_tfidf', 'p_boost_semantic', 'vote']) AS model)"
)
SCORES = f"""(
SELECT * FROM (
    SELECT model, p, flagged::INT AS label
    FROM score_log UNPIVOT (p FOR model IN (p_lr, p_boost_tfidf, p_boost_semantic))
    UNION ALL SELECT 'vote', p, label FROM {VOTED_LOG})
WHERE p BETWEEN 0 AND 1)"""
REVIEWED_SCORES = f"(SELECT * FROM {SCORES} WHERE label IS NOT NULL)"
CUMULATIVE_COUNTS = f"""(
SELECT *, (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
       (sum(label) OVER (PARTITION BY model) - sum(label) OVER above)::BIGINT AS fn
FROM {REVIEWED_SCORES} WINDOW above AS (PARTITION BY model ORDER BY p DESC))"""

CONFUSION_MATRIX = f"""
SELECT *, fp + fn AS n_wrong, {safe_divide_sql("100 * (fp + fn)", "tn + fp + fn + tp")} AS wrong_percent, {OVERALL_METRICS}
FROM (SELECT {confusion_counts_sql("p > 0.5")} FROM {REVIEWED_LOG})
"""

CLASSIFICATION_REPORT = f"""
WITH matrix AS (SELECT {confusion_counts_sql("p > 0.5")} FROM {REVIEWED_LOG}),
classes AS (
    SELECT entry, {CLASS_METRICS}, tp + fn AS support
    FROM (SELECT 'HATE' AS entry, tp, fp, fn FROM matrix UNION ALL SELECT 'SAFE', tn, fn, fp FROM matrix))
SELECT * FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, {safe_divide_sql("tn + tp", "tn + fp + fn + tp")}, tn + fp + fn + tp FROM matrix
UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {safe_divide_sql('sum("precision" * support)', "sum(support)")},
    {safe_divide_sql("sum(recall * support)", "sum(support)")}, {safe_divide_sql("sum(f1 * support)", "sum(support)")}, sum(support)::BIGINT
FROM classes
"""

THRESHOLD_SWEEP = threshold_sweep_sql(REVIEWED_LOG)

WORST_ERRORS = f"""
SELECT if(label = 0, 'false_positive', 'false_negative') AS kind,
       (row_number() OVER (PARTITION BY label ORDER BY if(label = 0, -p, p), score_id))::INT AS rank,
       score_id, p, text[:100] AS preview
FROM {REVIEWED_LOG} WHERE (p > 0.5) <> flagged QUALIFY rank <= 5
"""

PREVIEW_PREDICTIONS = f"""
SELECT score_id, p, if(p > 0.5, 'HATE', 'SAFE') AS predicted, if(flagged, 'HATE', 'SAFE') AS actual,
       predicted = actual AS is_match, text[:70] AS preview
FROM {REVIEWED_LOG} ORDER BY score_id LIMIT 15
"""

METRICS_BY_CLIENT = f"""
SELECT client_id, tn, fp, fn, tp, {CLASS_METRICS}, roc_auc
FROM (SELECT client_id, {confusion_counts_sql("p > 0.5")}, {AUC_EXPR} FROM {with_mid_ranks(REVIEWED_LOG, "client_id")} GROUP BY client_id)
"""

ROC_AUC = f"""
SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, {AUC_EXPR}
FROM {MODELS} LEFT JOIN {with_mid_ranks(REVIEWED_SCORES, "model")} USING (model) GROUP BY model
"""

AVERAGE_PRECISION = f"""
SELECT model, count(p) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
FROM {MODELS} LEFT JOIN {CUMULATIVE_COUNTS} USING (model) GROUP BY model
"""

BEST_F1_THRESHOLD = f"""
WITH points AS (SELECT model, p AS threshold, tp, fp, fn, {CLASS_METRICS} FROM {CUMULATIVE_COUNTS} WHERE tp + fn > 0),
best AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1)
SELECT * FROM {MODELS} LEFT JOIN best USING (model)
"""

PROBABILITY_PROFILE = f"""
SELECT model, count(p) AS n_rows, {PROBABILITY_STATS} FROM {MODELS} LEFT JOIN {SCORES} USING (model) GROUP BY model
"""
