"""DuckDB SQL equivalents of the rule and voting jobs."""

from flagstone.plans.inputs_sql import FULLY_SCORED_LOG, REVIEWED_LOG, VOTED_LOG
from flagstone.plans.quality_sql import OVERALL_METRICS, confusion_counts_sql

FLAG_COLUMNS = "in_quotes, has_reporting_verb, has_condemn_verb, has_disclaimer, has_dogwhistle, has_negation"


def _whole_word_match_sql(pattern: str) -> str:
    return rf"regexp_matches(lowered, '(^|[^\pL\pN_])({pattern})($|[^\pL\pN_])')"


_DISCLAIMERS = "i''m not racist|not racist but|not to be racist|i''m not saying|just asking|honest question"
_DOGWHISTLES = (
    "they (don''t|dont) belong|(our|my) country was better"
    "|(keep|preserve) (our|the) (culture|country|heritage|purity)|replace them|go back to where they came"
)


def with_rules(source: str) -> str:
    """Return a subquery that adds the rule flags and `multiplier`, derived from `text`, to `source`."""
    return f"""(
SELECT *, greatest(0.4e0, least(1.6e0,
    if(in_quotes AND has_reporting_verb, 0.5e0, 1) * if(has_condemn_verb AND has_reporting_verb, 0.6e0, 1)
    * if(has_disclaimer, 1.15e0, 1) * if(has_dogwhistle, 1.25e0, 1) * if(has_negation AND NOT has_dogwhistle, 0.8e0, 1)
)) AS multiplier
FROM (
    SELECT *, regexp_matches(lowered, '["''“”].*["''“”]') AS in_quotes,
           {_whole_word_match_sql("said|stated|reported|claimed|wrote|tweeted|noted|added|commented|explained|replied")}
               AS has_reporting_verb,
           {_whole_word_match_sql("condemn|condemned|denounced|criticized|criticise")} AS has_condemn_verb,
           regexp_matches(lowered, '{_DISCLAIMERS}') AS has_disclaimer,
           {_whole_word_match_sql(_DOGWHISTLES)} AS has_dogwhistle,
           {_whole_word_match_sql("no|not|never|n''t")} AS has_negation
    FROM (SELECT *, lower(coalesce(text, '')) AS lowered FROM {source})))"""


def with_trace(source: str) -> str:
    """Return a subquery that adds the raw, rule-adjusted and calibrated probabilities of the three-model vote."""
    return f"""(
SELECT *, 0.3e0 * p_lr + 0.3e0 * p_boost_tfidf + 0.4e0 * p_boost_semantic AS raw_prob,
       greatest(0, least(1, raw_prob * multiplier)) AS final_prob,
       1 / (1 + exp(4 - 7 * final_prob)) AS calibrated_prob
FROM {with_rules(source)})"""


def with_levels(source: str) -> str:
    """Return a subquery that derives `level`, `confidence` and both labels from the two-model probability `p`."""
    return f"""(
SELECT *, CASE WHEN p <= 0.4e0 THEN 0 WHEN p <= 0.5e0 THEN 1 ELSE 2 END AS level,
       ['SAFE', 'MAYBE_HATE', 'HATE'][level + 1] AS level_name,
       round([1 - p, 0.5e0, p][level + 1], 4) AS confidence,
       if(level = 2 AND confidence < 0.6e0, 'MAYBE_HATE', level_name) AS served_label
FROM {source})"""


def label_sql(probability: str) -> str:
    return f"if({probability} >= 0.55e0, 'HATE', if({probability} >= 0.4e0, 'MAYBE_HATE', 'SAFE'))"


TRACED_LOG = with_trace(FULLY_SCORED_LOG)

RULE_FLAGS = f"SELECT score_id, {FLAG_COLUMNS} FROM {with_rules('score_log')}"

RULE_MULTIPLIER = f"SELECT score_id, multiplier FROM {with_rules('score_log')}"

VOTE_TWO_MODELS = f"""
SELECT score_id, p, level, level_name AS label, confidence, served_label FROM {with_levels(VOTED_LOG)}
"""

SERVED_LABEL_OUTCOMES = f"""
SELECT served_label, count(*) AS n_texts, count(label) AS n_reviewed, count(*) FILTER (label = 1) AS n_hate,
       avg(label) AS hate_rate
FROM {with_levels(VOTED_LOG)} GROUP BY served_label
"""

VOTE_THREE_MODELS = f"""
SELECT score_id, raw_prob, multiplier, final_prob, {label_sql("final_prob")} AS label FROM {TRACED_LOG}
"""

APPLY_CALIBRATOR = f"""
SELECT score_id, final_prob, calibrated_prob,
       {label_sql("final_prob")} AS label_before, {label_sql("calibrated_prob")} AS label_after
FROM {TRACED_LOG}
"""

RULE_IMPACT = f"""
WITH judged AS (
    SELECT {FLAG_COLUMNS}, flagged, (raw_prob >= 0.55e0) = flagged AS was_right, (final_prob >= 0.55e0) = flagged AS is_right
    FROM {TRACED_LOG} WHERE flagged IS NOT NULL),
raised AS (SELECT * FROM judged UNPIVOT (is_raised FOR flag IN ({FLAG_COLUMNS})) WHERE is_raised)
SELECT flag, count(flagged) AS n_texts, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (is_right AND NOT was_right) AS n_mended,
       count(*) FILTER (was_right AND NOT is_right) AS n_spoiled
FROM (SELECT unnest(split('{FLAG_COLUMNS}', ', ')) AS flag) LEFT JOIN raised USING (flag) GROUP BY flag
"""

ENSEMBLE_CONFIG_SEARCH = f"""
WITH counted AS (
    SELECT config, semantic_weight, lexical_weight, threshold,
           {confusion_counts_sql("lexical_weight * p_lr + semantic_weight * p_boost_semantic > threshold")}
    FROM (VALUES (1, 0.7e0, 0.3e0, 0.5e0), (2, 0.6, 0.4, 0.6), (3, 0.5, 0.5, 0.65), (4, 0.4, 0.6, 0.75),
                 (5, 0.3, 0.7, 0.8), (6, 1, 0, 0.85), (7, 0, 1, 0.7)
         ) settings(config, semantic_weight, lexical_weight, threshold)
    LEFT JOIN {REVIEWED_LOG} ON true GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY f1 DESC, config) = 1 AS is_best
FROM (SELECT config, semantic_weight, lexical_weight, threshold, {OVERALL_METRICS} FROM counted)
"""
