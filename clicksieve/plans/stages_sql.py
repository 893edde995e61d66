"""DuckDB reference queries for :mod:`clicksieve.plans.stages`."""

from clicksieve.plans.graphs_sql import CAPPED_EDGES
from clicksieve.plans.inputs_sql import CSV_CLICKS, CLICKS_WITH_SPLIT
from clicksieve.plans.monitoring_sql import DRIFT_REPORT
from clicksieve.plans.preprocessing_sql import GLOBAL_FEATURES

ARTIFACT_SIZES = f"""
WITH {CLICKS_WITH_SPLIT}, train AS (FROM placed WHERE split = 'train')
SELECT 'train' AS artifact, 'preprocess' AS stage, count(*) AS row_count FROM train
UNION ALL SELECT 'val', 'preprocess', count(*) FROM placed WHERE split = 'val'
UNION ALL SELECT unnest(['test', 'drift_feed']), 'preprocess', count(*) FROM placed WHERE split = 'test'
UNION ALL SELECT 'nodes', 'preprocess', count(*) FROM placed
UNION ALL SELECT 'edges', 'preprocess', count(*) FROM ({CAPPED_EDGES})
UNION ALL SELECT 'training_metrics', 'train', 1
UNION ALL SELECT 'ip_view', 'materialize', count(DISTINCT ip) FROM train
UNION ALL SELECT 'app_view', 'materialize', count(DISTINCT app) FROM train
UNION ALL SELECT 'channel_view', 'materialize', count(DISTINCT channel) FROM train
UNION ALL SELECT 'device_view', 'materialize', count(DISTINCT device) FROM train
UNION ALL SELECT 'drift_report', 'drift', if(count(*) > 0, 16, 0) FROM train
"""

# Click trace for the CSV input, with every column except the model score.
UNSCORED_CSV_TRACE = f"""
WITH {CSV_CLICKS},
ad_clicks AS (
    SELECT row_number() OVER (ORDER BY c.click_time, ip, app, device, os, channel, is_attributed) - 1 AS click_id,
        * REPLACE (strftime(c.click_time, '%Y-%m-%d %H:%M:%S') AS click_time)
    FROM csv_clicks c
),
traced AS MATERIALIZED ({GLOBAL_FEATURES})
SELECT traced.*, degree, stored_ip_time, (SELECT max(drifted_columns) FROM ({DRIFT_REPORT})) AS drifted_columns
FROM traced
JOIN (SELECT src AS click_id, count(*) AS degree FROM ({CAPPED_EDGES}) GROUP BY src) USING (click_id)
LEFT JOIN (SELECT ip, max(event_timestamp) AS stored_ip_time FROM traced WHERE split = 'train' GROUP BY ip) USING (ip)
"""
