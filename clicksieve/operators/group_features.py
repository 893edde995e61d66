"""Declarative group-by features with generated column names, and the feature set of the tree model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import CLICK_ORDER, EVENT_TIME
from clicksieve.functions.time import seconds_between, utc_day, utc_hour
from clicksieve.operators import group_stats as stats
from clicksieve.operators.features import IP_ANCHORS
from clicksieve.operators.group_stats import GroupStat
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join, lookup_joins
from clicksieve.sources.scratch import materialize

# Statistic -> feature name prefix.
NAME_PREFIXES = {
    "size": "cnt_grp",
    "count": "count_on_{column}_grp",
    "nunique": "nunique_on_{column}_grp",
    "cumcount": "cumcount_on_{column}_grp",
    "var": "var_on_{column}_grp",
    "next_interval": "nxt_itvl",
    "previous_interval": "pre_itvl",
}


@dataclass(frozen=True)
class GroupFeature:
    """A statistic over clicks grouped by ``keys``.

    ``size`` is the row count; ``count``, ``nunique`` and ``var`` are the non-null count, distinct count and sample
    variance of ``column``; ``cumcount`` counts the preceding clicks; the intervals are the seconds until the next
    click and since the previous one.
    """

    statistic: str
    keys: tuple[str, ...]
    column: str | None = None

    def __post_init__(self) -> None:
        if self.statistic not in NAME_PREFIXES:
            raise ValueError(
                f"unknown statistic {self.statistic!r}; choose one of {', '.join(NAME_PREFIXES)}"
            )
        if self.column is None and "{column}" in NAME_PREFIXES[self.statistic]:
            raise ValueError(f"the statistic {self.statistic!r} needs a column")

    @property
    def name(self) -> str:
        """The generated column name, such as ``nunique_on_app_grp_by_ip_hh``."""
        return f"{NAME_PREFIXES[self.statistic].format(column=self.column)}_by_{'_'.join(self.keys)}"

    def recipe(self, within: Sequence[str]) -> tuple[GroupStat, Column]:
        """Return the group statistic to compute and the expression that derives the feature from it."""
        name, keys = self.name, (*within, *self.keys)
        match self.statistic:
            case "size":
                return stats.group_count(name, keys), F.col(name)
            case "count":
                return stats.group_sum(
                    name, keys, f"bigint({self.column} IS NOT NULL)"
                ), F.col(name)
            case "nunique":
                return stats.group_distinct(name, keys, self.column), F.col(name)
            case "cumcount":
                return stats.running_count(name, keys), F.col(name) - 1
            case "next_interval":
                return stats.next_value(name, keys, EVENT_TIME), seconds_between(
                    EVENT_TIME, name
                )
            case "previous_interval":
                return stats.previous_value(name, keys, EVENT_TIME), seconds_between(
                    name, EVENT_TIME
                )
        raise ValueError(
            f"the statistic {self.statistic!r} is not computed by a window"
        )


# The tree model's numeric inputs; dd is the day of the month and hh the hour of the day.
BOOSTING_FEATURES = (
    GroupFeature("next_interval", ("ip", "os", "device", "app")),
    GroupFeature("size", ("dd", "hh", "app", "channel")),
    GroupFeature("cumcount", ("ip", "device", "os"), "app"),
    GroupFeature("size", ("ip", "device")),
    GroupFeature("nunique", ("ip",), "channel"),
    GroupFeature("nunique", ("ip",), "app"),
    GroupFeature("next_interval", ("ip", "channel")),
    GroupFeature("size", ("ip", "hh", "device")),
    GroupFeature("next_interval", ("ip", "app", "channel")),
    GroupFeature("size", ("app", "channel")),
    GroupFeature("size", ("ip", "app")),
    GroupFeature("nunique", ("ip", "hh"), "app"),
    GroupFeature("size", ("ip", "hh", "app")),
    GroupFeature("nunique", ("app",), "channel"),
    GroupFeature("nunique", ("hh", "app"), "channel"),
)
BOOSTING_FEATURE_NAMES = tuple(feature.name for feature in BOOSTING_FEATURES)
BOOSTING_CATEGORIES = ("app", "device", "os", "channel", "hh")


def with_day_and_hour(clicks: DataFrame) -> DataFrame:
    """Add the grouping columns ``dd`` and ``hh``."""
    return clicks.withColumns({"dd": utc_day(EVENT_TIME), "hh": utc_hour(EVENT_TIME)})


def fill_with_means(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in a materialized click table with the column mean, globally or grouped by ``within``."""
    mean_exprs = [F.avg(name).alias(f"_mean_{name}") for name in columns]
    if not within:
        global_means = zip(columns, df.agg(*mean_exprs).first())
        return df.withColumns(
            {
                name: F.coalesce(name, F.lit(mean).cast("double"))
                for name, mean in global_means
            }
        )
    joined = lookup_join(
        df, materialize(df.groupBy(*within).agg(*mean_exprs)), within, ["click_id"]
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_mean_{name}") for name in columns}
    ).select(*df.columns)


def _compute_nonzero_variances(
    clicks: DataFrame, feature: GroupFeature, within: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return materialized nonzero variances and their join keys. ``var_samp`` is more accurate than sums of squares."""
    keys = list(dict.fromkeys((*within, *feature.keys)))
    variances = clicks.groupBy(*keys).agg(
        F.var_samp(feature.column).alias(feature.name)
    )
    return materialize(variances.filter(F.col(feature.name) > 0)), keys


def with_group_features(
    clicks: DataFrame,
    features: Sequence[GroupFeature],
    order_by: Sequence[str] = CLICK_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the features to a materialized table of valid clicks.

    Missing intervals are imputed with the mean, and the variance of a single-click group is 0. ``within`` adds
    grouping keys, so each of their values is processed as an independent dataset.
    """
    specs = [
        feature.recipe(within) for feature in features if feature.statistic != "var"
    ]
    result = with_group_stats(clicks, [stat for stat, _ in specs], order_by, IP_ANCHORS)
    result = result.withColumns({stat.name: expr for stat, expr in specs})
    if var_features := [feature for feature in features if feature.statistic == "var"]:
        lookups = [
            _compute_nonzero_variances(clicks, feature, within)
            for feature in var_features
        ]
        result = lookup_joins(materialize(result), lookups, ["click_id"]).fillna(
            0.0, [v.name for v in var_features]
        )
    interval_cols = [
        feature.name for feature in features if feature.statistic.endswith("_interval")
    ]
    return (
        fill_with_means(materialize(result), interval_cols, within)
        if interval_cols
        else result
    )
