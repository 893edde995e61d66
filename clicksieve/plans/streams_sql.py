"""DuckDB reference queries for :mod:`clicksieve.plans.streams`, computed in a single batch over the full input."""

from clicksieve.plans.feature_store_sql import UPSERTED_STORE
from clicksieve.plans.inputs_sql import CLICKS, FEATURES, CLICKS_WITH_SPLIT
from clicksieve.plans.monitoring_sql import DAILY_DISTANCES

ARRIVAL_FEATURES = f"""
WITH {CLICKS_WITH_SPLIT}
SELECT click_id, hour, day,
    count(*) OVER (PARTITION BY ip ORDER BY click_id) AS ip_click_count,
    count(DISTINCT app) OVER (PARTITION BY ip ORDER BY click_id) AS ip_unique_apps,
    count(*) OVER (PARTITION BY app ORDER BY click_id) AS app_freq,
    count(*) OVER (PARTITION BY channel ORDER BY click_id) AS channel_freq,
    count(*) OVER (PARTITION BY device ORDER BY click_id) AS device_freq,
    ln(1 + least(86400, greatest(0, coalesce(date_diff('second',
        lag(event_timestamp) OVER (PARTITION BY ip, channel ORDER BY click_id), event_timestamp), 3600))))
        AS prev_click_delta,
    ln(row_number() OVER (PARTITION BY ip, device, os ORDER BY click_id)) AS ip_device_os_cumcount,
    ln(row_number() OVER (PARTITION BY ip, app ORDER BY click_id)) AS ip_app_cumcount,
    count(*) OVER (PARTITION BY ip, hour, app ORDER BY click_id) AS ip_hh_app_count,
    count(*) OVER (PARTITION BY ip, hour, device ORDER BY click_id) AS ip_hh_device_count,
    count(*) OVER (PARTITION BY app, channel ORDER BY click_id) AS app_channel_count,
    count(DISTINCT channel) OVER (PARTITION BY ip ORDER BY click_id) AS ip_unique_channels
FROM placed
"""

ARRIVAL_EDGES = f"""
WITH {CLICKS},
links AS (
    SELECT click_id AS src, unnest(last_seen) AS dst,
        unnest(['ip', 'app_channel', 'ip_channel', 'fingerprint']) AS relation
    FROM (
        SELECT click_id, [
            lag(click_id) OVER (PARTITION BY ip ORDER BY click_id),
            lag(click_id) OVER (PARTITION BY app, channel ORDER BY click_id),
            lag(click_id) OVER (PARTITION BY ip, channel ORDER BY click_id),
            lag(click_id) OVER (PARTITION BY ip, app, device, os ORDER BY click_id)
        ] AS last_seen
        FROM clicks
    )
)
SELECT * FROM links WHERE dst IS NOT NULL
UNION ALL SELECT dst, src, relation FROM links WHERE dst IS NOT NULL
UNION ALL SELECT click_id, click_id, 'self' FROM clicks
"""

HOURLY_COUNTS = f"""
WITH {CLICKS}
SELECT date_trunc('hour', event_timestamp) AS window_start, count(*) AS clicks,
    count(*) FILTER (is_attributed = 1) AS conversions
FROM clicks GROUP BY 1
"""

VELOCITY_ALERTS = f"""
WITH {CLICKS}
SELECT ip, window_start, count(*) AS clicks, count(*) >= 60 AS over_block_limit
FROM (
    SELECT ip, time_bucket(INTERVAL 10 MINUTE, event_timestamp) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM clicks
)
GROUP BY ip, window_start HAVING count(*) >= 15
"""

IP_SESSIONS = f"""
WITH {CLICKS},
gaps AS (
    SELECT *, date_diff('second', lag(event_timestamp) OVER (PARTITION BY ip ORDER BY event_timestamp), event_timestamp)
        AS gap
    FROM clicks
)
SELECT ip, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS clicks,
    count(*) FILTER (is_attributed = 1) AS conversions
FROM (SELECT *, count(*) FILTER (gap > 21600) OVER (PARTITION BY ip ORDER BY event_timestamp) AS session_no FROM gaps)
GROUP BY ip, session_no
"""

LATE_CLICKS = f"""
WITH {CLICKS}
SELECT date_trunc('hour', event_timestamp) AS window_start, count(*) FILTER (lateness <= 3600) AS on_time_clicks,
    count(*) FILTER (lateness > 3600) AS late_clicks
FROM (
    SELECT *, date_diff('second', event_timestamp, max(event_timestamp) OVER (ORDER BY click_id)) AS lateness
    FROM clicks
)
GROUP BY 1
"""

STREAMED_STORE = f"WITH {FEATURES} " + UPSERTED_STORE.format(condition="true")

LATEST_DRIFT_REPORTS = f"""
WITH {DAILY_DISTANCES}
SELECT period AS click_date, name AS column_name, m AS clicks, score, drifted,
    count(*) FILTER (drifted) OVER (PARTITION BY period) >= 8 AS dataset_drift
FROM distances
"""
