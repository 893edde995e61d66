"""DuckDB reference queries for :mod:`clicksieve.plans.monitoring`."""

from clicksieve.operators.drift import MONITORED_COLUMNS
from clicksieve.plans.inputs_sql import FEATURES, CLICKS_WITH_SPLIT


def _drift_distances_sql(reference_sql: str, current_sql: str) -> str:
    """Build CTEs that compute drift metrics between reference rows (name, x) and current rows (name, period, x)."""
    return f"""
reference_side AS ({reference_sql}),
current_side AS ({current_sql}),
counts AS (
    SELECT name, period, x, sum(a) AS a, sum(b) AS b
    FROM (
        SELECT name, period, x, 1 AS a, 0 AS b
        FROM reference_side JOIN (SELECT DISTINCT name, period FROM current_side) USING (name)
        UNION ALL SELECT name, period, x, 0, 1 FROM current_side
    )
    GROUP BY ALL
),
steps AS (
    SELECT *, (sum(a) OVER whole)::BIGINT AS n, (sum(b) OVER whole)::BIGINT AS m, a / n AS p, b / m AS q,
        sum(a * x) OVER whole / n AS mean, abs(sum(a) OVER upto / n - sum(b) OVER upto / m) AS gap,
        lead(x) OVER upto - x AS width, (a + b) * n / (n + m) AS expected_a, (a + b) * m / (n + m) AS expected_b
    FROM counts
    WINDOW whole AS (PARTITION BY name, period), upto AS (PARTITION BY name, period ORDER BY x)
),
distances AS (
    SELECT name, period, n, m, count(*) AS categories, count(*) FILTER (a = 0) AS new_categories, max(gap) AS statistic,
        coalesce(sum(gap * width), 0) / greatest(sqrt(sum(p * (x - mean) ** 2)), 0.001) AS wasserstein,
        sqrt(greatest(0, sum(p * ln(if(a > 0, 2 * p / (p + q), 1)) + q * ln(if(b > 0, 2 * q / (p + q), 1))) / 2))
            AS js_distance,
        sum((a - expected_a) ** 2 / expected_a + (b - expected_b) ** 2 / expected_b) AS chi_square,
        if(categories - new_categories > 5, 'wasserstein', 'jensen_shannon') AS method,
        if(method = 'wasserstein', wasserstein, js_distance) AS score, score >= 0.1 AS drifted
    FROM steps WHERE n > 0 GROUP BY name, period, n, m
)"""


_MONITORED = f"{FEATURES}, cells AS (UNPIVOT features ON {', '.join(MONITORED_COLUMNS)} INTO NAME name VALUE x)"
_TRAIN = "SELECT name, x FROM cells WHERE split = 'train'"
_TRAIN_VS_TEST = _drift_distances_sql(
    _TRAIN, "SELECT name, split AS period, x FROM cells WHERE split = 'test'"
)

DAILY_DISTANCES = f"{_MONITORED}, " + _drift_distances_sql(
    _TRAIN, "SELECT name, event_timestamp::DATE AS period, x FROM cells"
)

DRIFT_REPORT = f"""
WITH {_MONITORED}, {_TRAIN_VS_TEST}
SELECT name AS column_name, method, score, drifted, (count(*) FILTER (drifted) OVER ())::INT AS drifted_columns,
    drifted_columns / 16 AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM distances
"""

KS_TESTS = f"""
WITH {_MONITORED}, {_TRAIN_VS_TEST},
series AS (
    SELECT *, statistic * sqrt(n * m / (n + m)) AS scaled,
        2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * statistic ** 2 * n * m / (n + m)) FOR k IN range(1, 21)])
        AS tail
    FROM distances WHERE name != 'is_attributed'
)
SELECT name AS column_name, n AS reference_rows, m AS current_rows, statistic,
    CASE WHEN scaled < 0.2 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE least(tail, 1) END AS p_value,
    p_value < 0.05 AS drifted
FROM series
"""

CATEGORY_TESTS = f"""
WITH {CLICKS_WITH_SPLIT},
cells AS (UNPIVOT placed ON app, device, os, channel, is_attributed INTO NAME name VALUE x), {_TRAIN_VS_TEST}
SELECT name AS column_name, categories, new_categories, js_distance, chi_square, js_distance >= 0.1 AS drifted
FROM distances
"""

DAILY_DRIFT = f"""
WITH {DAILY_DISTANCES}
SELECT period AS click_date, name AS column_name, m AS clicks, method, score, drifted FROM distances
"""

_STATUS_COLOR = (
    "CASE WHEN {0} >= {2} THEN 'red' WHEN {0} >= {1} THEN 'yellow' ELSE 'green' END"
)

DAILY_STATUS = f"""
WITH {DAILY_DISTANCES}
SELECT period AS click_date, (count(*) FILTER (drifted))::INT AS drifted_columns,
    100 * drifted_columns / 16 AS drift_share_pct, if(drift_share_pct >= 50, 'INPUT DRIFT', 'NORMAL') AS status,
    max(score) AS max_score, {_STATUS_COLOR.format("drifted_columns", 1, 5)} AS count_light,
    {_STATUS_COLOR.format("drift_share_pct", 20, 50)} AS share_light, {_STATUS_COLOR.format("max_score", 0.1, 0.5)} AS score_light
FROM distances GROUP BY period
"""

_SERVING_VS_VALIDATION = _drift_distances_sql(
    "SELECT model_version AS name, score AS x FROM holdout_scores WHERE eval_set = 'val' AND isfinite(score)",
    """SELECT DISTINCT ON (call_id) model_version AS name, served_at::DATE AS period, raw_score AS x
    FROM inference_log WHERE isfinite(raw_score)""",
)

SCORE_DRIFT = f"""
WITH {_SERVING_VS_VALIDATION}
SELECT name AS model_version, period AS served_date, n AS reference_rows, m AS current_rows,
    wasserstein AS drift_score, if(wasserstein >= 0.1, 'TARGET DRIFT', 'STABLE') AS status
FROM distances
"""
