"""DuckDB reference queries for the auditing jobs."""

from flagstone.plans.assembly_sql import CATEGORY_SCORES_LONG, RESULTS_WITH_ERROR_FLAG
from flagstone.plans.inputs_sql import CLEAN_POSTS, HOLDOUT_POSTS
from flagstone.plans.prediction_sql import REQUEST_TRACES, with_two_model_scores
from flagstone.plans.quality_sql import AUC_EXPR, confusion_counts_sql, with_mid_ranks
from flagstone.plans.voting_sql import APPLY_CALIBRATOR, label_sql

_VOTE = "lexical_weight * p_lr + semantic_weight * p_boost_semantic"
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

TUNE_AND_EVALUATE_ENSEMBLE = f"""
WITH labelled AS MATERIALIZED {CLEAN_POSTS}, holdout AS MATERIALIZED {HOLDOUT_POSTS},
votes(config, semantic_weight, lexical_weight, high_threshold) AS (
    VALUES (1, 0.7e0, 0.3e0, 0.5e0), (2, 0.6e0, 0.4e0, 0.6e0), (3, 0.5e0, 0.5e0, 0.65e0), (4, 0.4e0, 0.6e0, 0.75e0),
           (5, 0.3e0, 0.7e0, 0.8e0), (6, 1e0, 0e0, 0.85e0), (7, 0e0, 1e0, 0.7e0)),
tuned AS MATERIALIZED (
    SELECT * EXCLUDE (tn, fp, fn, tp), {_F1} AS tuning_f1 FROM (
        SELECT votes.*, {confusion_counts_sql(f"{_VOTE} > high_threshold")}
        FROM votes LEFT JOIN {with_two_model_scores("labelled")} ON true GROUP BY ALL)),
settings AS MATERIALIZED (
    SELECT 'default' AS setting, * FROM tuned WHERE config = 1
    UNION ALL (SELECT 'tuned', * FROM tuned ORDER BY tuning_f1 DESC, config LIMIT 1)),
scored AS (SELECT settings.*, label, {_VOTE} AS p FROM settings LEFT JOIN {with_two_model_scores("holdout")} ON true)
SELECT * EXCLUDE (roc_auc), {_F1} AS f1, roc_auc FROM (
    SELECT setting, semantic_weight, lexical_weight, 0.4e0 AS low_threshold, high_threshold, tuning_f1,
           {confusion_counts_sql("p > high_threshold")}, count(*) FILTER (p > 0.4e0 AND p <= high_threshold) AS n_uncertain, {AUC_EXPR}
    FROM {with_mid_ranks("scored", "setting")} GROUP BY ALL)
"""

RESCORE_LOGGED_TRAFFIC = f"""
WITH asked AS MATERIALIZED (SELECT score_id, text, flagged FROM score_log WHERE text IS NOT NULL)
SELECT coalesce(label_after, 'UNSCORED') AS old_label, {label_sql("calibrated_prob")} AS new_label, count(*) AS n_texts,
       count(flagged) AS n_reviewed, count(*) FILTER (flagged) AS n_flagged, avg(calibrated_prob) AS mean_confidence
FROM {REQUEST_TRACES} LEFT JOIN (SELECT score_id, label_after FROM ({APPLY_CALIBRATOR})) USING (score_id) GROUP BY ALL
"""

MISSED_CATEGORIES = f"""
WITH asked AS MATERIALIZED (
    SELECT text, category FROM text_map JOIN {RESULTS_WITH_ERROR_FLAG} USING (custom_id) JOIN ({CATEGORY_SCORES_LONG}) USING (line_id)
    WHERE text <> '' AND flagged IS NOT NULL AND NOT has_error AND marked),
decided AS (SELECT category, calibrated_prob, {label_sql("calibrated_prob")} AS label FROM {REQUEST_TRACES})
SELECT category, count(*) AS n_marked, count(*) FILTER (label = 'HATE') AS n_hate,
       count(*) FILTER (label = 'MAYBE_HATE') AS n_maybe, count(*) FILTER (label = 'SAFE') AS n_safe,
       n_hate / n_marked AS recall, avg(calibrated_prob) AS mean_confidence
FROM decided GROUP BY category
"""
