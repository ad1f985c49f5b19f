"""DuckDB SQL equivalents of the labelling jobs."""

from flagstone.plans.inputs_sql import (
    CLEAN_POSTS,
    HOLDOUT_POSTS,
    LEGACY_POSTS,
    NUMERIC_LABEL,
    NUMERIC_POSTS,
    STRICT_LABEL,
)

CLEAN_LABELS_STRICT = f"SELECT post_id, text AS content, label FROM {CLEAN_POSTS}"

CLEAN_LABELS_NUMERIC = f"SELECT post_id, text AS content, label FROM {NUMERIC_POSTS}"

CLEAN_LABELS_YES_NO = f"SELECT * FROM {LEGACY_POSTS}"

UNIFY_LABELLED_SOURCES = f"""
SELECT 'labelled_posts' AS source, post_id, text AS content, label FROM {CLEAN_POSTS}
UNION ALL SELECT 'holdout_posts', * FROM {HOLDOUT_POSTS}
UNION ALL SELECT 'legacy_posts', * FROM {LEGACY_POSTS}
"""

RAW_LABEL_DISTRIBUTION = f"""
SELECT label AS raw_label, count(*) AS n_posts, count(*) / sum(count(*)) OVER () AS share,
       {STRICT_LABEL} AS strict_label, {NUMERIC_LABEL} AS numeric_label
FROM labelled_posts GROUP BY label
"""

CLASS_WEIGHTS = f"""
WITH posts AS {CLEAN_POSTS}
SELECT label, count(*) AS n_posts, count(*) / (SELECT count(*) FROM posts) AS share,
       (SELECT count(*) FROM posts) / (2 * count(*)) AS balanced_weight,
       (SELECT count(*) FROM posts WHERE label = 0) / count(*) AS boost_weight
FROM posts GROUP BY label
"""
