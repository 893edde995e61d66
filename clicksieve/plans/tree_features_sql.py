"""DuckDB reference queries for :mod:`clicksieve.plans.tree_features`."""

from clicksieve.plans.inputs_sql import CLICKS, STRICT_TIMESTAMP, CLICKS_WITH_SPLIT
from clicksieve.plans.tree_features import HEAVY_TAILED_FEATURES

_INTERVAL_GROUPS = ("ip_os_device_app", "ip_channel", "ip_app_channel")


def _mean_imputation_sql(prefix: str, window: str) -> str:
    columns = [f"{prefix}_itvl_by_{group}" for group in _INTERVAL_GROUPS]
    return ", ".join(
        f"coalesce({name}, avg({name}) OVER ({window})) AS {name}" for name in columns
    )


def _tree_features_sql(partition_expr: str) -> str:
    """Build CTEs that compute the tree model's features independently for each value of ``partition_expr``."""
    return f"""{CLICKS},
pool AS (
    SELECT *, {partition_expr} AS part, day(event_timestamp) AS dd, hour(event_timestamp)::INT AS hh,
        epoch(event_timestamp) AS second, row_number() OVER (ORDER BY event_timestamp, origin, click_id) AS place
    FROM (
        SELECT 'labeled' AS origin, * FROM clicks
        UNION ALL
        SELECT 'unlabeled', click_id, ip, app, device, os, channel, NULL, {STRICT_TIMESTAMP.format("click_time")} AS time
        FROM unlabeled_clicks
        WHERE ip >= 0 AND app >= 0 AND device >= 0 AND os >= 0 AND channel >= 0 AND time IS NOT NULL
    )
),
unfilled AS (
    SELECT part, origin, click_id, is_attributed, hh,
        lead(second) OVER (PARTITION BY part, ip, os, device, app ORDER BY place) - second
            AS nxt_itvl_by_ip_os_device_app,
        count(*) OVER (PARTITION BY part, dd, hh, app, channel) AS cnt_grp_by_dd_hh_app_channel,
        row_number() OVER (PARTITION BY part, ip, device, os ORDER BY place) - 1
            AS cumcount_on_app_grp_by_ip_device_os,
        count(*) OVER (PARTITION BY part, ip, device) AS cnt_grp_by_ip_device,
        count(DISTINCT channel) OVER (PARTITION BY part, ip) AS nunique_on_channel_grp_by_ip,
        count(DISTINCT app) OVER (PARTITION BY part, ip) AS nunique_on_app_grp_by_ip,
        lead(second) OVER (PARTITION BY part, ip, channel ORDER BY place) - second AS nxt_itvl_by_ip_channel,
        count(*) OVER (PARTITION BY part, ip, hh, device) AS cnt_grp_by_ip_hh_device,
        lead(second) OVER (PARTITION BY part, ip, app, channel ORDER BY place) - second AS nxt_itvl_by_ip_app_channel,
        count(*) OVER (PARTITION BY part, app, channel) AS cnt_grp_by_app_channel,
        count(*) OVER (PARTITION BY part, ip, app) AS cnt_grp_by_ip_app,
        count(DISTINCT app) OVER (PARTITION BY part, ip, hh) AS nunique_on_app_grp_by_ip_hh,
        count(*) OVER (PARTITION BY part, ip, hh, app) AS cnt_grp_by_ip_hh_app,
        count(DISTINCT channel) OVER (PARTITION BY part, app) AS nunique_on_channel_grp_by_app,
        count(DISTINCT channel) OVER (PARTITION BY part, hh, app) AS nunique_on_channel_grp_by_hh_app
    FROM pool
),
tree_features AS (SELECT * EXCLUDE (part) REPLACE ({_mean_imputation_sql("nxt", "PARTITION BY part")}) FROM unfilled)"""


TREE_FEATURES = _tree_features_sql("0")

POOLED_FEATURES = f"WITH {TREE_FEATURES} SELECT * FROM tree_features"

# Covers every column of the bucketed sets except `kept`, which depends on random sampling.
BUCKETED_FEATURES = f"""
WITH {_tree_features_sql("ip % 20")},
subsets AS (
    SELECT origin, click_id, part::INT AS bucket,
        CASE WHEN origin = 'unlabeled' THEN 'test'
             WHEN row_number() OVER (PARTITION BY part, origin ORDER BY place DESC)
                <= least(250000, count(*) OVER (PARTITION BY part, origin) // 5) THEN 'val' ELSE 'train' END AS subset
    FROM pool
)
SELECT * EXCLUDE (hh) FROM subsets JOIN tree_features USING (origin, click_id)
"""

GROUP_STATISTICS = f"""
WITH {CLICKS_WITH_SPLIT}
SELECT click_id,
    coalesce(var_samp(hour) OVER (PARTITION BY ip, app, channel), 0) AS var_on_hh_grp_by_ip_app_channel,
    count(channel) OVER (PARTITION BY ip, day, hour) AS count_on_channel_grp_by_ip_dd_hh,
    count(DISTINCT os) OVER (PARTITION BY ip, device) AS nunique_on_os_grp_by_ip_device,
    row_number() OVER (PARTITION BY app ORDER BY node_index) - 1 AS cumcount_on_channel_grp_by_app
FROM placed
"""

_PREVIOUS_GAPS = ", ".join(
    f"""epoch(event_timestamp) - lag(epoch(event_timestamp))
        OVER (PARTITION BY {group.replace("_", ", ")} ORDER BY node_index) AS pre_itvl_by_{group}"""
    for group in _INTERVAL_GROUPS
)

PREVIOUS_INTERVALS = f"""
WITH {CLICKS_WITH_SPLIT}
SELECT * REPLACE ({_mean_imputation_sql("pre", "")}) FROM (SELECT click_id, {_PREVIOUS_GAPS} FROM placed)
"""

BOXCOX_VALUES = f"""
WITH {TREE_FEATURES}
SELECT origin, click_id, 'cnt_grp_by_app_channel' AS feature,
    (pow(1 + cnt_grp_by_app_channel, 0.25) - 1) / 0.25 AS transformed, cnt_grp_by_app_channel::DOUBLE AS restored
FROM tree_features
UNION ALL
SELECT origin, click_id, 'cumcount_on_app_grp_by_ip_device_os',
    ln(1 + greatest(cumcount_on_app_grp_by_ip_device_os, 1e-6)), greatest(cumcount_on_app_grp_by_ip_device_os, 1e-6)
FROM tree_features
"""

_QUANTILE = (
    "(SELECT quantile_cont({0}, {1}) FROM tree_features WHERE origin = 'labeled')"
)
_SCALED = ", ".join(
    f"""({name} - {_QUANTILE.format(name, 0.5)})
        / coalesce(nullif({_QUANTILE.format(name, 0.75)} - {_QUANTILE.format(name, 0.25)}, 0), 1) AS {name}"""
    for name in HEAVY_TAILED_FEATURES
)

ROBUST_SCALED_FEATURES = (
    f"WITH {TREE_FEATURES} SELECT origin, click_id, {_SCALED} FROM tree_features"
)
