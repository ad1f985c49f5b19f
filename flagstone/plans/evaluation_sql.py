"""DuckDB reference queries for the evaluation jobs."""

from flagstone.plans.inputs_sql import CLEAN_POSTS, HOLDOUT_POSTS
from flagstone.plans.prediction_sql import (
    linear_scores_sql,
    semantic_leaves_sql,
    with_three_model_scores,
    with_two_model_scores,
)
from flagstone.plans.quality_sql import (
    AUC_EXPR,
    OVERALL_METRICS,
    PROBABILITY_STATS,
    confusion_counts_sql,
    threshold_sweep_sql,
    with_mid_ranks,
)
from flagstone.plans.voting_sql import with_trace

EVALUATE_ENSEMBLE = f"""
WITH posts AS MATERIALIZED {HOLDOUT_POSTS},
scored AS (SELECT label, 0.4e0 * p_lr + 0.6e0 * p_boost_semantic AS p FROM {with_two_model_scores("posts")})
SELECT tn, fp, fn, tp, {OVERALL_METRICS}, roc_auc, p_min, p_max, p_mean, p_median, p_std
FROM (SELECT {confusion_counts_sql("p > 0.5")}, {AUC_EXPR}, {PROBABILITY_STATS} FROM {with_mid_ranks("scored")})
"""

EVALUATE_LEXICAL_ONLY = f"""
WITH posts AS MATERIALIZED {CLEAN_POSTS},
scored AS MATERIALIZED (SELECT label, p_lr AS p FROM posts JOIN {linear_scores_sql("posts")} USING (text))
SELECT *, (SELECT {AUC_EXPR} FROM {with_mid_ranks("scored")}) AS roc_auc FROM ({threshold_sweep_sql("scored")})
"""

EVALUATE_ENSEMBLE_STAGES = f"""
WITH posts AS MATERIALIZED {HOLDOUT_POSTS},
scores AS (
    SELECT label, stage, p FROM {with_trace(with_three_model_scores("posts"))}
    UNPIVOT (p FOR stage IN (p_lr, p_boost_tfidf, p_boost_semantic, raw_prob, final_prob, calibrated_prob)))
SELECT stage, roc_auc, brier, {OVERALL_METRICS} FROM (
    SELECT stage, {AUC_EXPR}, avg(pow(p - label, 2)) AS brier, {confusion_counts_sql("p >= 0.55e0")}
    FROM {with_mid_ranks("scores", "stage")} GROUP BY stage)
"""

EARLY_STOPPING_CURVE = f"""
WITH posts AS MATERIALIZED {HOLDOUT_POSTS},
staged AS (
    SELECT label, unnest(range(1, len(leaves) + 1))::INT AS n_trees,
           unnest([list_sum(leaves[:n]) FOR n IN range(1, len(leaves) + 1)]) AS p
    FROM posts JOIN {semantic_leaves_sql("posts")} USING (text)),
curve AS MATERIALIZED (SELECT n_trees, {AUC_EXPR} FROM {with_mid_ranks("staged", "n_trees")} GROUP BY n_trees),
tracked AS (
    SELECT *, (SELECT n_trees FROM curve e WHERE e.n_trees <= c.n_trees ORDER BY roc_auc DESC, n_trees LIMIT 1) AS best
    FROM curve c WHERE roc_auc IS NOT NULL),
ending AS (
    SELECT n_trees AS last_tree, best AS winner FROM tracked
    WHERE n_trees - best >= 50 OR n_trees = (SELECT max(n_trees) FROM curve) ORDER BY n_trees LIMIT 1)
SELECT n_trees, roc_auc, n_trees = winner AS is_best FROM tracked JOIN ending ON n_trees <= last_tree
"""
