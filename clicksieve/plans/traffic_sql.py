"""DuckDB reference queries for :mod:`clicksieve.plans.traffic`."""

from clicksieve.plans.inputs_sql import CLICKS, CSV_CLICKS

_VOLUME = "count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS conversions"

OVERVIEW = f"""
WITH {CLICKS}
SELECT {_VOLUME}, 100 * avg(is_attributed) AS conversion_pct,
    min(event_timestamp) AS first_click, max(event_timestamp) AS last_click,
    date_diff('second', first_click, last_click) / 3600 AS span_hours,
    date_diff('second', first_click, last_click) // 86400 + 1 AS span_days,
    count(DISTINCT ip) AS ips, count(DISTINCT app) AS apps, count(DISTINCT device) AS devices,
    count(DISTINCT os) AS systems, count(DISTINCT channel) AS channels
FROM clicks
"""

DAILY_VOLUMES = f"""
WITH {CLICKS}
SELECT event_timestamp::DATE AS click_date, {_VOLUME}, 100 * avg(is_attributed) AS conversion_pct
FROM clicks GROUP BY 1
"""

HOURLY_VOLUMES = f"""
WITH {CLICKS}
SELECT hour(event_timestamp)::INT AS hour, {_VOLUME}, avg(is_attributed) AS conversion_rate FROM clicks GROUP BY 1
"""

TOP_IPS = f"""
WITH {CLICKS}
SELECT ip, (row_number() OVER (ORDER BY count(*) DESC, ip))::INT AS hub_rank, count(*) AS clicks,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clicks GROUP BY ip QUALIFY hub_rank <= 15
"""

CLASS_BALANCE = f"""
WITH {CLICKS}, classes AS (SELECT is_attributed, count(*) AS n FROM clicks GROUP BY 1)
SELECT is_attributed, n AS clicks, 100 * n / sum(n) OVER () AS share_pct,
    max(n) FILTER (is_attributed = 0) OVER () / max(n) FILTER (is_attributed = 1) OVER () AS imbalance_ratio,
    CASE WHEN imbalance_ratio > 1.5 OR imbalance_ratio < 0.66 THEN max(n) OVER () / n ELSE 1 END AS weight
FROM classes
"""

SAMPLE_SHARES = f"""
WITH {CLICKS}, {CSV_CLICKS},
leaders AS (
    SELECT app, (row_number() OVER (ORDER BY count(*) DESC, app))::INT AS app_rank, count(*) AS sample_clicks
    FROM csv_clicks GROUP BY app QUALIFY app_rank <= 10
),
paired AS (SELECT *, (SELECT count(*) FROM clicks WHERE clicks.app = leaders.app) AS population_clicks FROM leaders)
SELECT *, 100 * sample_clicks / sum(sample_clicks) OVER () AS sample_share_pct,
    100 * population_clicks / nullif(sum(population_clicks) OVER (), 0) AS population_share_pct,
    (SELECT 100 * avg(is_attributed) FROM csv_clicks) AS sample_conversion_pct,
    (SELECT 100 * avg(is_attributed) FROM clicks) AS population_conversion_pct
FROM paired
"""
