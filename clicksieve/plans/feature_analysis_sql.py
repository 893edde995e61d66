"""DuckDB reference queries for :mod:`clicksieve.plans.feature_analysis`."""

from clicksieve.columns import BEHAVIOR_FEATURES
from clicksieve.operators.group_features import BOOSTING_FEATURE_NAMES
from clicksieve.plans.inputs_sql import FEATURES
from clicksieve.plans.tree_features_sql import TREE_FEATURES

FEATURE_SUMMARIES = f"""
WITH {FEATURES}
SELECT feature, count(*) AS row_count, avg(x) AS mean, stddev_samp(x) AS std_sample, stddev_pop(x) AS std_population,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (UNPIVOT features ON {", ".join(BEHAVIOR_FEATURES)} INTO NAME feature VALUE x)
GROUP BY feature
"""

_LABELED_VALUES_CTE = f"""{TREE_FEATURES},
labeled_values AS (
    UNPIVOT (FROM tree_features WHERE origin = 'labeled')
    ON {", ".join(BOOSTING_FEATURE_NAMES)} INTO NAME feature VALUE x
)"""

_BOX_STATS_SQL = """
boxes AS (
    SELECT feature, is_attributed, count(*) AS row_count,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM plotted GROUP BY ALL
)
SELECT boxes.*,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS low_whisker,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS high_whisker,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN plotted USING (feature, is_attributed)
GROUP BY boxes.feature, boxes.is_attributed, row_count, q1, median, q3
"""

BOX_STATISTICS = f"""
WITH {_LABELED_VALUES_CTE},
plotted AS (SELECT feature, is_attributed, if(feature LIKE 'cumcount%', least(x, 18), x) AS x FROM labeled_values),
{_BOX_STATS_SQL}"""

BEHAVIOR_BOX_STATISTICS = f"""
WITH {FEATURES},
plotted AS (UNPIVOT features ON ip_click_count, ip_unique_apps, app_channel_count INTO NAME feature VALUE x),
{_BOX_STATS_SQL}"""

CORRELATIONS = f"""
WITH {_LABELED_VALUES_CTE},
cells AS (
    SELECT click_id, feature, x FROM labeled_values
    UNION ALL SELECT click_id, 'is_attributed', is_attributed FROM clicks
),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, corr(a.x, b.x) AS correlation
    FROM cells a JOIN cells b USING (click_id) GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
),
names AS (SELECT {[*BOOSTING_FEATURE_NAMES, "is_attributed"]} AS name_list)
FROM (SELECT column_a, unnest(name_list) AS column_b FROM (SELECT unnest(name_list) AS column_a, name_list FROM names))
LEFT JOIN measured USING (column_a, column_b)
"""

HISTOGRAMS = f"""
WITH {_LABELED_VALUES_CTE},
spans AS (SELECT feature, min(x) AS lo, max(x) AS hi, count(*) AS n FROM labeled_values GROUP BY feature),
binned AS (
    SELECT *, if(lo = hi, 0, least(49, floor(50 * (x - lo) / (hi - lo))))::INT AS bin
    FROM labeled_values JOIN spans USING (feature)
)
SELECT feature, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    count(*) AS row_count, count(*) / n AS share
FROM binned GROUP BY feature, bin, lo, hi, n
"""
