"""DuckDB reference queries for :mod:`clicksieve.plans.feature_store`.

DuckDB's JSON functions keep the first value of a duplicate key, so the request queries have no SQL equivalent here.
Their tests compare against a per-request reference implementation instead.
"""

from clicksieve.operators.feature_views import CLICK_VIEWS
from clicksieve.operators.serving import (
    COUNTED_ON_MISS,
    DEFAULTS,
    HOURLY_LIMITS,
    SERVING_MOMENTS,
)
from clicksieve.plans.inputs_sql import CSV_CLICKS, FEATURES

# The online tables after upserting the point-in-time feature rows that match {condition}.
UPSERTED_STORE = " UNION ALL ".join(f"""
    SELECT '{view.entity}' AS entity, {view.entity} AS entity_id, unnest({list(view.features)}) AS feature,
        unnest([{", ".join(view.features)}]) AS feature_value, event_timestamp
    FROM (
        SELECT DISTINCT ON ({view.entity}) * FROM (
            SELECT {view.entity}, event_timestamp, COLUMNS({list(view.features)})::DOUBLE FROM online_{view.entity}
            UNION ALL BY NAME SELECT * FROM running_features WHERE {{condition}}
        )
        ORDER BY event_timestamp DESC, click_id DESC NULLS FIRST
    )""" for view in CLICK_VIEWS)

PUBLISHED_STORE = f"WITH {FEATURES} " + UPSERTED_STORE.format(
    condition="split = 'train'"
)

_FRESH_VALUES = ", ".join(
    f"""if(e.click_time <= by_{view.entity}.event_timestamp + INTERVAL 7 DAY, by_{view.entity}.{name}, NULL)
        AS {name}"""
    for view in CLICK_VIEWS
    for name in view.features
)
_AS_OF_JOINS = " ".join(
    f"""ASOF LEFT JOIN (
        SELECT DISTINCT ON ({entity}, event_timestamp) * FROM running_features WHERE split = 'train'
        ORDER BY click_id DESC
    ) by_{entity} ON e.{entity} = by_{entity}.{entity} AND e.click_time >= by_{entity}.event_timestamp"""
    for entity in (view.entity for view in CLICK_VIEWS)
)

HISTORICAL_FEATURES = f"""
WITH {FEATURES}, {CSV_CLICKS}
SELECT e.* EXCLUDE (attributed_time), {_FRESH_VALUES} FROM csv_clicks e {_AS_OF_JOINS}
"""

_FRESH_TRAIN_JOINS = " ".join(
    f"""LEFT JOIN (
        SELECT DISTINCT ON ({view.entity}) {view.entity} AS id, event_timestamp AS stored_at,
            {", ".join(f"{name} AS stored_{name}" for name in view.features)}
        FROM features WHERE split = 'train' ORDER BY event_timestamp DESC, click_id DESC
    ) by_{view.entity}
    ON {view.entity} = by_{view.entity}.id AND event_timestamp <= by_{view.entity}.stored_at + INTERVAL 7 DAY"""
    for view in CLICK_VIEWS
)
_FALLBACK_COUNT_VALUES = {
    name: f"""coalesce(stored_{name},
        1 + row_number() OVER (PARTITION BY {entity}, stored_{name} IS NULL ORDER BY event_timestamp, click_id))"""
    for name, entity in COUNTED_ON_MISS.items()
}
_SERVING_VALUES = {
    "hour": "hour(event_timestamp)",
    "day": "day(event_timestamp)",
    **_FALLBACK_COUNT_VALUES,
    **{
        name: f"coalesce(stored_{name}::DOUBLE, {default})"
        for name, default in DEFAULTS.items()
    },
    **{
        name: f"least({_FALLBACK_COUNT_VALUES['ip_click_count']}, {limit})"
        for name, limit in HOURLY_LIMITS.items()
    },
}

SERVING_SKEW = f"""
WITH {FEATURES},
replayed AS (
    SELECT features.*, {", ".join(f"{value}::DOUBLE AS served_{name}" for name, value in _SERVING_VALUES.items())}
    FROM features {_FRESH_TRAIN_JOINS} WHERE split = 'test'
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS clicks,
        count(*) FILTER (abs({name} - served_{name}) > 1e-6) AS differing_clicks,
        avg({name}) AS mean_training, avg(served_{name}) AS mean_serving, avg(abs({name} - served_{name})) AS mean_gap,
        avg(abs(
            ({name} - (SELECT avg({name}) FROM features))
                / (SELECT if(stddev_pop({name}) < 1e-6, 1, stddev_pop({name})) FROM features)
            - (served_{name} - {mean}) / ({stddev} + 1e-6)
        )) AS mean_scaled_gap
    FROM replayed HAVING count(*) > 0"""
    for name, (mean, stddev) in SERVING_MOMENTS.items()
)
