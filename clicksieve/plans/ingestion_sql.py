"""DuckDB reference queries for :mod:`clicksieve.plans.ingestion`."""

from clicksieve.columns import ID_COLUMNS
from clicksieve.plans.inputs_sql import CSV_CLICKS, STRICT_TIMESTAMP

ACCEPTED_CSV_CLICKS = f"WITH {CSV_CLICKS} SELECT * FROM csv_clicks"

# Column -> (rule name, violation predicate) for the value check that follows not_null.
_VALUE_RULES = {
    **{name: ("non_negative", f"{name} < 0") for name in ID_COLUMNS},
    "click_time": (
        "valid_time",
        f"click_time IS NOT NULL AND {STRICT_TIMESTAMP.format('click_time')} IS NULL",
    ),
    "is_attributed": ("zero_or_one", "is_attributed NOT IN (0, 1)"),
}
_RULES = [
    (name, *rule)
    for name, value_rule in _VALUE_RULES.items()
    for rule in (("not_null", f"{name} IS NULL"), value_rule)
]

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{rule}' AS rule, count(*) FILTER ({violation}) AS violations,
        count(*) AS rows_checked, violations = 0 AS passed FROM ad_clicks"""
    for name, rule, violation in _RULES
)

REJECTED_CLICKS = f"""
SELECT click_id, ip, app, device, os, channel, click_time, is_attributed,
    concat_ws(',', {", ".join(f"CASE WHEN {violation} THEN '{name}:{rule}' END" for name, rule, violation in _RULES)})
    AS reasons
FROM ad_clicks WHERE reasons != ''
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        null_rows / nullif(total_rows, 0) AS null_share, count(DISTINCT {name}) AS distinct_values FROM ad_clicks"""
    for name in (
        "click_id",
        *ID_COLUMNS,
        "click_time",
        "attributed_time",
        "is_attributed",
    )
)

BUCKET_SIZES = """
SELECT origin, (CASE WHEN ip >= 0 THEN ip % 20 ELSE -1 END)::INT AS bucket, count(*) AS row_count,
    count(DISTINCT ip) AS ips
FROM (SELECT 'labeled' AS origin, ip FROM ad_clicks UNION ALL SELECT 'unlabeled', ip FROM unlabeled_clicks)
GROUP BY ALL
"""
