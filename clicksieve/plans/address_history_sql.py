"""DuckDB reference SQL for :mod:`clicksieve.plans.address_history`."""

from clicksieve.plans.inputs_sql import CLICKS, NEW_CLICKS

ADDRESS_HISTORIES = f"""
WITH {CLICKS}, {NEW_CLICKS}
SELECT click_id, ip, event_timestamp, history.*
FROM new_clicks, LATERAL (
    SELECT count(*) AS history_clicks, count(*) FILTER (is_attributed = 1) AS history_conversions,
        count(DISTINCT app) AS history_apps, count(DISTINCT channel) AS history_channels,
        min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM clicks WHERE clicks.ip = new_clicks.ip
) AS history
"""
