"""DuckDB reference queries for :mod:`clicksieve.plans.preprocessing`."""

from clicksieve.columns import ID_COLUMNS, LOG_FEATURES
from clicksieve.operators.features import CLICK_COUNTS, DISTINCT_COUNTS
from clicksieve.plans.inputs_sql import CLICKS, FEATURES

GLOBAL_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

POINT_IN_TIME_FEATURES = f"WITH {FEATURES} SELECT * FROM running_features"

# Column -> (rule name, violation condition). Each column is also checked against not_null.
_VALUE_RULES = {
    **{name: ("non_negative", f"{name} < 0") for name in (*ID_COLUMNS, *LOG_FEATURES)},
    **{
        name: ("at_least_one", f"{name} < 1")
        for name in (*CLICK_COUNTS, *DISTINCT_COUNTS)
    },
    "is_attributed": ("zero_or_one", "is_attributed NOT IN (0, 1)"),
    "hour": ("in_range", "hour NOT BETWEEN 0 AND 23"),
    "day": ("in_range", "day NOT BETWEEN 1 AND 31"),
}

FEATURE_RULE_VIOLATIONS = f"WITH {FEATURES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{rule}' AS rule, count(*) FILTER ({violation_condition}) AS violations,
        count(*) AS rows_checked, violations = 0 AS passed FROM features"""
    for name, value_rule in _VALUE_RULES.items()
    for rule, violation_condition in (("not_null", f"{name} IS NULL"), value_rule)
)

CALENDAR_SPLIT = f"""
WITH {CLICKS}
SELECT click_id, event_timestamp::DATE AS click_date,
    (dense_rank() OVER (ORDER BY event_timestamp::DATE))::INT AS date_no,
    CASE dense_rank() OVER (ORDER BY event_timestamp::DATE DESC) WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END
    AS split
FROM clicks
"""

FEATURE_LEAKAGE = f"WITH {FEATURES} " + " UNION ALL ".join(
    f"""SELECT g.split, '{name}' AS feature, count(*) AS clicks,
        count(*) FILTER (g.{name} != p.{name}) AS leaked_clicks,
        avg(g.{name}) AS mean_global, avg(p.{name}) AS mean_point_in_time, max(g.{name} - p.{name}) AS max_gap
    FROM features g JOIN running_features p USING (click_id) GROUP BY g.split"""
    for name in (*CLICK_COUNTS, *DISTINCT_COUNTS)
)
