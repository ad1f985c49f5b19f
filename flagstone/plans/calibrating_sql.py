"""DuckDB reference queries for the calibration jobs."""

from flagstone.plans.voting_sql import TRACED_LOG

REVIEWED_TRACES = (
    f"(SELECT *, flagged::INT AS y FROM {TRACED_LOG} WHERE flagged IS NOT NULL)"
)

# Fit the slope and intercept with Newton's method, starting from zero.
FIT_CALIBRATOR = f"""
WITH RECURSIVE points AS MATERIALIZED (SELECT final_prob AS x, y FROM {REVIEWED_TRACES}),
newton(step, a, b) AS (
    SELECT 0, 0e0, 0e0 WHERE (SELECT count(DISTINCT y) FROM points) = 2
    UNION ALL
    SELECT step + 1, a - (hbb * ga - hab * gb) / (haa * hbb - hab * hab),
           b - (haa * gb - hab * ga) / (haa * hbb - hab * hab)
    FROM (
        SELECT step, a, b, a + sum((q - y) * x) AS ga, sum(q - y) AS gb,
               1 + sum(q * (1 - q) * x * x) AS haa, sum(q * (1 - q) * x) AS hab, sum(q * (1 - q)) AS hbb
        FROM (SELECT *, 1 / (1 + exp(-(a * x + b))) AS q FROM newton, points WHERE step < 25) GROUP BY step, a, b))
SELECT count(*) AS n_rows, any_value(a) AS slope, any_value(b) AS intercept,
       avg(pow(x - y, 2)) FILTER (a IS NOT NULL) AS brier_before,
       avg(pow(1 / (1 + exp(-(a * x + b))) - y, 2)) AS brier_after
FROM points LEFT JOIN newton ON step = 25
"""

RELIABILITY_BINS = f"""
WITH reviewed AS {REVIEWED_TRACES}
SELECT stage, least(9, floor(10 * q))::INT AS bin, count(*) AS n_rows, avg(q) AS mean_prob, avg(y) AS hate_rate,
       avg(pow(q - y, 2)) AS brier
FROM (SELECT 'before' AS stage, final_prob AS q, y FROM reviewed
      UNION ALL SELECT 'after', calibrated_prob, y FROM reviewed)
GROUP BY ALL
"""
