"""The 15 behavior features of a click: click volume per IP, app, channel and device, and time between clicks."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    CLICK_ORDER,
    EVENT_TIME,
    ID_COLUMNS,
    LABEL,
    LOG_FEATURES,
    VOCABULARY_SIZES,
)
from clicksieve.concurrency import run_concurrently
from clicksieve.functions.numeric import clip
from clicksieve.functions.time import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_between,
    utc_day,
    utc_hour,
)
from clicksieve.operators import group_stats as stats
from clicksieve.operators.group_stats import GroupStat
from clicksieve.operators.group_windows import sample_slicing, with_group_stats
from clicksieve.operators.splits import positional_split, split_by_position

FEATURE_TABLE_COLUMNS = (
    "click_id",
    *ID_COLUMNS,
    LABEL,
    EVENT_TIME,
    *BEHAVIOR_FEATURES,
    "split",
)
_TYPE_OVERRIDES = {
    **dict.fromkeys((LABEL, "hour", "day"), "int"),
    **dict.fromkeys(LOG_FEATURES, "double"),
    EVENT_TIME: "timestamp",
    "split": "string",
}
FEATURE_TABLE_TYPES = {
    name: _TYPE_OVERRIDES.get(name, "bigint") for name in FEATURE_TABLE_COLUMNS
}
FEATURE_TABLE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TABLE_TYPES.items()
)

# Most IPs have few clicks, so all statistics keyed by ip share a single shuffle on ip.
IP_ANCHORS = (("ip",),)

# Global chronological row number, used to derive a click's split and node index.
CLICK_NO = stats.running_count("click_no", [])

# Feature name -> grouping keys of the count.
CLICK_COUNTS = {
    "ip_click_count": ("ip",),
    "app_freq": ("app",),
    "channel_freq": ("channel",),
    "device_freq": ("device",),
    "app_channel_count": ("app", "channel"),
    "ip_hh_app_count": ("ip", "hour", "app"),
    "ip_hh_device_count": ("ip", "hour", "device"),
}
EARLIER_CLICK_COUNTS = {
    "ip_device_os_cumcount": ("ip", "device", "os"),
    "ip_app_cumcount": ("ip", "app"),
}
# Feature name -> the column whose distinct values are counted per ip.
DISTINCT_COUNTS = {"ip_unique_apps": "app", "ip_unique_channels": "channel"}

MISSING_GAP_SECONDS = HOUR_SECONDS
MAX_GAP_SECONDS = DAY_SECONDS


class Counting(Enum):
    """Which clicks a count includes. Global counts are stronger signals, but leak future data into a row."""

    GLOBAL = "global"
    POINT_IN_TIME = "point_in_time"


def with_calendar_features(clicks: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` of the day and ``day`` of the month."""
    return clicks.withColumns(
        {"hour": utc_hour(EVENT_TIME), "day": utc_day(EVENT_TIME)}
    )


def category_codes() -> dict[str, Column]:
    """Return the categorical model inputs, with each raw value clipped to its vocabulary range."""
    return {
        f"{name}_code": clip(F.col(name), 0, size - 1).cast("int")
        for name, size in VOCABULARY_SIZES.items()
    }


def count_stats(counting_mode: Counting, prefix: str = "") -> list[GroupStat]:
    """Return the nine count statistics that depend on the counting mode."""
    is_global = counting_mode is Counting.GLOBAL
    count_fn = stats.group_count if is_global else stats.running_count
    distinct_fn = stats.group_distinct if is_global else stats.running_distinct
    return [
        *[count_fn(prefix + name, keys) for name, keys in CLICK_COUNTS.items()],
        *[
            distinct_fn(prefix + name, ["ip"], column)
            for name, column in DISTINCT_COUNTS.items()
        ],
    ]


def with_whole_log_counts(clicks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the calendar features and only the named global counts to a materialized table of valid clicks."""
    selected_stats = [
        stat for stat in count_stats(Counting.GLOBAL) if stat.name in names
    ]
    return with_group_stats(
        with_calendar_features(clicks), selected_stats, CLICK_ORDER, IP_ANCHORS
    )


def lookback_stats() -> list[GroupStat]:
    """Return the backward-looking statistics required by :func:`lookback_features`."""
    running_counts = [
        stats.running_count(name, keys) for name, keys in EARLIER_CLICK_COUNTS.items()
    ]
    return [
        *running_counts,
        stats.previous_value("prev_click_time", ["ip", "channel"], EVENT_TIME),
    ]


def _log_gap(start: str, end: str) -> Column:
    return F.log1p(
        clip(
            F.coalesce(seconds_between(start, end), F.lit(MISSING_GAP_SECONDS)),
            0,
            MAX_GAP_SECONDS,
        )
    )


def lookback_features() -> dict[str, Column]:
    """Return ``log1p`` of the prior click counts and of the seconds since the previous click."""
    log_prior_counts = {name: F.log1p(F.col(name) - 1) for name in EARLIER_CLICK_COUNTS}
    return {
        **log_prior_counts,
        "prev_click_delta": _log_gap("prev_click_time", EVENT_TIME),
    }


def next_click_stat(within: Sequence[str] = ()) -> GroupStat:
    """Return the statistic required by :func:`lookahead_features`; ``within`` adds extra grouping keys."""
    return stats.next_value(
        "next_click_time", ["ip", "app", "device", "os", *within], EVENT_TIME
    )


def lookahead_features() -> dict[str, Column]:
    """Return ``log1p`` of the seconds until the next click."""
    return {"next_click_delta": _log_gap(EVENT_TIME, "next_click_time")}


def behavior_features(
    clicks: DataFrame,
    counting_mode: Counting = Counting.GLOBAL,
    extra: Sequence[GroupStat] = (),
    split: Column | None = None,
) -> DataFrame:
    """Add the features and ``split`` (chronological by default) to a materialized table of valid clicks.

    The rows are shuffled once by ip and, for point-in-time counts, once by time. ``extra`` statistics, such as
    the links of a click graph, reuse the same shuffles.
    """
    clicks = with_calendar_features(clicks)
    required_stats = [
        *count_stats(counting_mode),
        *lookback_stats(),
        next_click_stat(),
        *extra,
    ]
    slicing = sample_slicing(clicks, required_stats, CLICK_ORDER, IP_ANCHORS)
    if split is None and CLICK_NO in extra:
        split = split_by_position(F.col(CLICK_NO.name), slicing.row_count)
    stats_df, split_expr = run_concurrently(
        clicks.sparkSession,
        lambda: with_group_stats(
            clicks, required_stats, CLICK_ORDER, IP_ANCHORS, slicing
        ),
        lambda: positional_split(clicks, slicing) if split is None else split,
    )
    exprs = {**lookback_features(), **lookahead_features(), "split": split_expr}
    return stats_df.withColumns(exprs).select(
        *FEATURE_TABLE_COLUMNS, *dict.fromkeys(stat.name for stat in extra)
    )
