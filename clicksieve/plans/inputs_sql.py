"""DuckDB common table expressions (CTEs) for the input tables shared by many queries."""

# SQL template that parses {0} as a timestamp. Returns null unless the format is exactly yyyy-MM-dd HH:mm:ss.
STRICT_TIMESTAMP = (
    r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND {0} >= '0001'"
    " THEN try_cast({0} AS TIMESTAMP) END"
)

CLICKS = f"""
clicks AS (
    SELECT click_id, ip, app, device, os, channel, is_attributed, {STRICT_TIMESTAMP.format("click_time")} AS event_timestamp
    FROM ad_clicks
    WHERE ip >= 0 AND app >= 0 AND device >= 0 AND os >= 0 AND channel >= 0 AND is_attributed IN (0, 1)
        AND event_timestamp IS NOT NULL
)"""

NEW_CLICKS = f"""
new_clicks AS (
    SELECT click_id, ip, app, device, os, channel, {STRICT_TIMESTAMP.format("click_time")} AS event_timestamp
    FROM unlabeled_clicks
    WHERE ip >= 0 AND app >= 0 AND device >= 0 AND os >= 0 AND channel >= 0 AND event_timestamp IS NOT NULL
)"""

CLICKS_WITH_SPLIT = f"""{CLICKS},
placed AS (
    SELECT *, hour(event_timestamp)::INT AS hour, day(event_timestamp)::INT AS day,
        row_number() OVER (ORDER BY event_timestamp, click_id) - 1 AS node_index,
        CASE WHEN node_index < count(*) OVER () * 70 // 100 THEN 'train'
             WHEN node_index < count(*) OVER () * 85 // 100 THEN 'val' ELSE 'test' END AS split
    FROM clicks
)"""

# Feature query over the `placed` CTE. {seen} is an ORDER BY clause for running counts, or empty for global counts.
_FEATURES = """
    SELECT click_id, ip, app, device, os, channel, is_attributed, event_timestamp, hour, day,
        count(*) OVER (PARTITION BY ip {seen}) AS ip_click_count,
        count(DISTINCT app) OVER (PARTITION BY ip {seen}) AS ip_unique_apps,
        count(*) OVER (PARTITION BY app {seen}) AS app_freq,
        count(*) OVER (PARTITION BY channel {seen}) AS channel_freq,
        count(*) OVER (PARTITION BY device {seen}) AS device_freq,
        ln(1 + least(86400, coalesce(date_diff('second', event_timestamp,
            lead(event_timestamp) OVER (PARTITION BY ip, app, device, os ORDER BY node_index)), 3600)))
            AS next_click_delta,
        ln(1 + least(86400, coalesce(date_diff('second',
            lag(event_timestamp) OVER (PARTITION BY ip, channel ORDER BY node_index), event_timestamp), 3600)))
            AS prev_click_delta,
        ln(row_number() OVER (PARTITION BY ip, device, os ORDER BY node_index)) AS ip_device_os_cumcount,
        ln(row_number() OVER (PARTITION BY ip, app ORDER BY node_index)) AS ip_app_cumcount,
        count(*) OVER (PARTITION BY ip, hour, app {seen}) AS ip_hh_app_count,
        count(*) OVER (PARTITION BY ip, hour, device {seen}) AS ip_hh_device_count,
        count(*) OVER (PARTITION BY app, channel {seen}) AS app_channel_count,
        count(DISTINCT channel) OVER (PARTITION BY ip {seen}) AS ip_unique_channels,
        split
    FROM placed
"""

FEATURES = f"""{CLICKS_WITH_SPLIT},
features AS ({_FEATURES.format(seen="")}),
running_features AS ({_FEATURES.format(seen="ORDER BY node_index")})"""

_CSV_FIELD = r' *("(?:[^"]|"")*"|[^,]*) *'
_CSV_NUMBER = (
    r"try_cast(regexp_extract(field[{0}], '^(\d{{1,18}})(\.0)?$', 1) AS BIGINT)"
)

CSV_CLICKS = f"""
csv_fields AS (
    SELECT [trim(regexp_replace(trim(text, ' '), '^"(.*)"$', '\\1'), ' ')
        FOR text IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] AS field
    FROM sample_csv_lines
),
csv_clicks AS (
    SELECT {_CSV_NUMBER.format(1)} AS ip, {_CSV_NUMBER.format(2)} AS app, {_CSV_NUMBER.format(3)} AS device,
        {_CSV_NUMBER.format(4)} AS os, {_CSV_NUMBER.format(5)} AS channel,
        {STRICT_TIMESTAMP.format("field[6]")} AS click_time, {STRICT_TIMESTAMP.format("field[7]")} AS attributed_time,
        try_cast({_CSV_NUMBER.format(8)} AS INT) AS is_attributed
    FROM csv_fields
    WHERE ip + app + device + os + channel IS NOT NULL AND click_time IS NOT NULL AND is_attributed IN (0, 1)
)"""
