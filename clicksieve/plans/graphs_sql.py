"""DuckDB reference queries for :mod:`clicksieve.plans.graphs`."""

from clicksieve.columns import BEHAVIOR_FEATURES, FREQUENCY_FEATURES
from clicksieve.plans.inputs_sql import FEATURES


def _per_feature_sql(template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in BEHAVIOR_FEATURES)


def _links_sql(relation: str, partition_keys: str, condition: str = "true") -> str:
    return f"""
    SELECT click_id AS src, lag(click_id) OVER chain AS dst, '{relation}' AS relation FROM placed
    WINDOW whole AS (PARTITION BY {partition_keys}), chain AS (PARTITION BY {partition_keys} ORDER BY node_index)
    QUALIFY dst IS NOT NULL AND {condition}"""


def _graph_cte(name: str, columns: str, *edge_queries: str) -> str:
    return f"""
{name}_links AS ({" UNION ALL ".join(f"({query})" for query in edge_queries)}),
{name} AS (
    SELECT DISTINCT {columns} FROM (
        FROM {name}_links UNION ALL SELECT dst, src, relation FROM {name}_links
        UNION ALL SELECT click_id, click_id, 'self' FROM placed
    )
)"""


_CAPPED_CTE = _graph_cte(
    "capped",
    "src, dst",
    _links_sql("ip", "ip", "row_number() OVER chain <= 30"),
    _links_sql("app_channel", "app, channel", "row_number() OVER chain <= 20"),
    _links_sql("ip_channel", "ip, channel", "row_number() OVER chain <= 20"),
    _links_sql("fingerprint", "ip, device, os", "row_number() OVER chain <= 20"),
)
_CHAINED_CTE = _graph_cte(
    "chained",
    "src, dst, relation",
    _links_sql("ip", "ip"),
    _links_sql("app_channel", "app, channel"),
    _links_sql("ip_channel", "ip, channel"),
    _links_sql("fingerprint", "ip, app, device, os"),
)
_STUDY_CTE = _graph_cte(
    "study",
    "src, dst",
    _links_sql("ip", "ip"),
    _links_sql("app_channel", "app, channel", "count(*) OVER whole <= 25"),
)

_STANDARDIZE_TEMPLATE = "({0} - avg({0}) OVER ()) / if(stddev_pop({0}) OVER () < 1e-6, 1, stddev_pop({0}) OVER ())"

_GRAPHS_CTE = f"""{FEATURES}, {_CAPPED_CTE}, {_CHAINED_CTE}, {_STUDY_CTE},
nodes AS (
    SELECT click_id, row_number() OVER (ORDER BY event_timestamp, click_id) - 1 AS node_index,
        {_per_feature_sql(_STANDARDIZE_TEMPLATE)},
        least(app, 1023)::INT AS app_code, least(channel, 511)::INT AS channel_code,
        least(device, 4095)::INT AS device_code, least(os, 1023)::INT AS os_code, features.hour AS hour_code,
        is_attributed, split
    FROM features
),
pairs AS (
    SELECT ip || '_' || device AS src_id, app || '_' || channel AS dst_id, count(*) AS clicks,
        min(event_timestamp) AS first_click, max(event_timestamp) AS last_click
    FROM clicks GROUP BY 1, 2
)"""

NODES = f"WITH {_GRAPHS_CTE} SELECT * FROM nodes"
CAPPED_EDGES = f"WITH {_GRAPHS_CTE} SELECT * FROM capped"
CHAIN_EDGES = f"WITH {_GRAPHS_CTE} SELECT * FROM chained"
STUDY_EDGES = f"WITH {_GRAPHS_CTE} SELECT * FROM study"

_SMOOTHED_Z_SCORES = ", ".join(
    f"({name} - avg({name}) OVER ()) / (stddev_pop({name}) OVER () + 1e-6) AS {name}"
    for name in FREQUENCY_FEATURES
)

GRAPH_NODES = f"WITH {FEATURES} SELECT click_id, {_SMOOTHED_Z_SCORES}, is_attributed, split FROM features"

BIPARTITE_EDGES = f"""
WITH {_GRAPHS_CTE}
SELECT *, count(*) OVER (PARTITION BY src_id) AS src_degree, count(*) OVER (PARTITION BY dst_id) AS dst_degree
FROM pairs
"""

GRAPH_SIZES = f"""
WITH {_GRAPHS_CTE},
sizes AS (
    SELECT 'capped' AS graph, 'all' AS relation, count(*) AS edges FROM capped
    UNION ALL SELECT 'chain', 'all', count(*) FROM chained
    UNION ALL SELECT 'study', 'all', count(*) FROM study
    UNION ALL SELECT 'chain', relation, count(src)
    FROM (SELECT unnest(['ip', 'app_channel', 'ip_channel', 'fingerprint', 'self']) AS relation)
        LEFT JOIN chained USING (relation)
    GROUP BY relation
)
SELECT graph, relation, (SELECT count(*) FROM clicks) AS nodes, edges,
    edges / (SELECT nullif(count(*), 0) FROM clicks) AS average_degree
FROM sizes
"""

DEGREE_DISTRIBUTION = f"""
WITH {_GRAPHS_CTE},
degrees AS (
    SELECT 'click' AS node_kind, count(*) AS degree FROM capped GROUP BY src
    UNION ALL SELECT 'source', count(*) FROM pairs GROUP BY src_id
    UNION ALL SELECT 'placement', count(*) FROM pairs GROUP BY dst_id
)
SELECT node_kind, degree, count(*) AS nodes,
    (sum(count(*)) OVER (PARTITION BY node_kind ORDER BY degree DESC))::BIGINT AS nodes_at_least,
    count(*) / sum(count(*)) OVER (PARTITION BY node_kind) AS share
FROM degrees GROUP BY node_kind, degree
"""

NEIGHBOR_MEANS = f"""
WITH {_GRAPHS_CTE},
hop1 AS (
    SELECT src AS click_id, 1 AS hop, {_per_feature_sql("avg(j.{0})")}
    FROM capped JOIN nodes j ON j.click_id = dst GROUP BY src
)
FROM hop1
UNION ALL SELECT src, 2, {_per_feature_sql("avg(j.{0})")} FROM capped JOIN hop1 j ON j.click_id = dst GROUP BY src
"""

DEGREE_NORMALIZED_SUMS = f"""
WITH {_GRAPHS_CTE}, degrees AS (SELECT src AS click_id, count(*) AS degree FROM chained GROUP BY src)
SELECT src AS click_id, {_per_feature_sql("sum(j.{0} / sqrt(di.degree * dj.degree))")}
FROM chained JOIN nodes j ON j.click_id = dst JOIN degrees di ON di.click_id = src JOIN degrees dj ON dj.click_id = dst
GROUP BY src
"""

_ATTENTION_LOGIT = " + ".join(
    f"0.1 * (i.{f} + j.{f}) * if(i.{f} + j.{f} < 0, 0.2, 1)" for f in BEHAVIOR_FEATURES
)

ATTENTION_SUMS = f"""
WITH {_GRAPHS_CTE},
affinities AS (
    SELECT src, j.*, {_ATTENTION_LOGIT} AS e FROM capped JOIN nodes i ON i.click_id = src JOIN nodes j ON j.click_id = dst
),
terms AS (SELECT *, exp(e - max(e) OVER (PARTITION BY src)) AS term FROM affinities),
weights AS (SELECT *, term / sum(term) OVER (PARTITION BY src) AS weight FROM terms)
SELECT src AS click_id, sum(weight) FILTER (w.click_id = src) AS self_weight, {_per_feature_sql("sum(weight * w.{0})")}
FROM weights w GROUP BY src
"""
