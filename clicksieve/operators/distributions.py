"""Exact distributions of many columns at once: quantiles, summaries, box statistics, histograms, correlations.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here the rows are reduced to value
counts, whose cumulative sums are computed slice by slice, so no task ever holds a whole column.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clicksieve.functions.numeric import nested_literal
from clicksieve.operators.group_stats import (
    next_value,
    group_count,
    group_sum,
    running_sum,
)
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.operators.reports import create_report_table
from clicksieve.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

_FEATURE_INDEX = "_place"


def _unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per non-null feature value. Features are keyed by index, which is cheaper to group by than name."""
    values = ", ".join(f"{value_type}(`{feature}`)" for feature in features)
    return df.selectExpr(
        *passthrough_cols, f"posexplode(array({values})) AS ({_FEATURE_INDEX}, value)"
    ).filter("value IS NOT NULL")


def _with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    other_cols = [name for name in df.columns if name != _FEATURE_INDEX]
    return df.select(
        F.get(nested_literal(list(features), "array<string>"), _FEATURE_INDEX).alias(
            "feature"
        ),
        *other_cols,
    )


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per ``feature`` and group, in one pass."""
    counts = (
        _unpivot_features(df, features, group_cols, value_type)
        .groupBy(_FEATURE_INDEX, *group_cols, "value")
        .agg(F.count("*").alias("n"))
    )
    return _with_feature_names(counts, features)


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = [
        running_sum("at_or_below", keys, "n"),
        group_sum("row_count", keys, "n"),
        group_sum("value_sum", keys, "n * value"),
    ]
    return with_group_stats(counts, stats, ["value"])


def _quantile_aggregates(levels: Mapping[str, float]) -> list[Column]:
    """Build aggregates that interpolate linearly at position ``level * (n - 1)`` of the sorted values."""
    columns = []
    for name, level in levels.items():
        position = (F.col("row_count") - 1) * level
        lower, upper = (
            F.min(F.when(F.col("at_or_below") > index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        columns.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return columns


def quantiles(
    df: DataFrame, features: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return ``row_count`` and one exact quantile per named level for each feature that has non-null values."""
    cumulative_df = _with_cumulative_counts(
        materialize(value_counts(df, features)), ["feature"]
    )
    return cumulative_df.groupBy("feature", "row_count").agg(
        *_quantile_aggregates(levels)
    )


def bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Return the ascending edges that split each feature into at most ``max_bins`` roughly equal-frequency bins.

    Edges are midpoints between adjacent values. A feature with at most ``max_bins`` distinct values gets one bin per
    value. Counts are capped so that a frequent value does not use up several bins.
    """
    keys = ["feature"]
    cumulative_count = F.col("at_or_below")
    row_count = F.col("row_count")
    stats = [running_sum("at_or_below", keys, "n"), group_sum("row_count", keys, "n")]
    stats += [group_count("value_count", keys), next_value("next_value", keys, "value")]
    capped_counts = value_counts(df, features).withColumn(
        "n", F.least("n", F.lit(math.ceil(df.count() / max_bins)))
    )
    cumulative_df = with_group_stats(materialize(capped_counts), stats, ["value"])
    fills_bin = F.floor(cumulative_count * max_bins / row_count) > F.floor(
        (cumulative_count - F.col("n")) * max_bins / row_count
    )
    boundaries_df = cumulative_df.filter(
        F.isnotnull("next_value") & (fills_bin | (F.col("value_count") <= max_bins))
    )
    edges = sorted(
        boundaries_df.select(
            "feature", (F.col("value") + F.col("next_value")) / 2
        ).collect()
    )
    return [[edge for name, edge in edges if name == feature] for feature in features]


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per feature and percentile, using mergeable sketches with rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates_df = (
        _unpivot_features(df, features)
        .groupBy(_FEATURE_INDEX)
        .agg(F.count("*").alias("row_count"), estimates.alias("all"))
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), F.col("all").alias("estimate")
    )
    exploded_df = _with_feature_names(estimates_df, features).select(
        "feature", "row_count", F.inline(pairs)
    )
    return exploded_df.select("feature", "pct", "row_count", "estimate")


def summarize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample and population standard deviation, min, max and exact quartiles."""
    row_count = F.col("row_count")
    mean = F.col("value_sum") / row_count
    sum_of_squares = F.when(F.count("*") == 1, 0.0).otherwise(
        F.sum(F.col("n") * (F.col("value") - mean) ** 2)
    )
    cumulative_df = _with_cumulative_counts(
        materialize(value_counts(df, features)), ["feature"]
    )
    return cumulative_df.groupBy("feature", "row_count").agg(
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, row_count - 1)).alias("std_sample"),
        F.sqrt(sum_of_squares / row_count).alias("std_population"),
        F.min("value").alias("min_value"),
        *_quantile_aggregates(QUARTILES),
        F.max("value").alias("max_value"),
    )


def box_statistics(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per feature and group."""
    keys = ["feature", *group_cols]
    counts = materialize(value_counts(df, features, group_cols))
    quartiles_df = materialize(
        _with_cumulative_counts(counts, keys)
        .groupBy(*keys, "row_count")
        .agg(*_quantile_aggregates(QUARTILES))
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_lower_fence = value >= q1 - IQR_MULTIPLIER * (q3 - q1)
    within_upper_fence = value <= q3 + IQR_MULTIPLIER * (q3 - q1)
    return (
        lookup_join(counts, quartiles_df, keys, ["value"])
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(F.when(within_lower_fence, value)), q1).alias("low_whisker"),
            F.greatest(F.max(F.when(within_upper_fence, value)), q3).alias(
                "high_whisker"
            ),
            F.sum(
                F.when(within_lower_fence & within_upper_fence, 0).otherwise(F.col("n"))
            ).alias("outliers"),
        )
    )


def histograms(df: DataFrame, features: Sequence[str], num_bins: int) -> DataFrame:
    """Return the non-empty equal-width bins of each feature. A value on a bin edge belongs to the upper bin."""
    range_exprs = [
        f"named_struct('lo', double(min(`{f}`)), 'hi', double(max(`{f}`)), 'n', count(`{f}`))"
        for f in features
    ]
    ranges = [row.asDict() for row in df.selectExpr(*range_exprs).first()]
    feature_range = F.get(
        nested_literal(ranges, "array<struct<lo:double,hi:double,n:bigint>>"),
        _FEATURE_INDEX,
    )
    min_value = feature_range["lo"]
    range_width = feature_range["hi"] - feature_range["lo"]
    bin_index = F.coalesce(
        F.floor(F.try_divide(num_bins * (F.col("value") - min_value), range_width)),
        F.lit(0),
    )
    grouped = _unpivot_features(df, features).groupBy(
        _FEATURE_INDEX, F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin")
    )
    histogram_df = grouped.count().select(
        _FEATURE_INDEX,
        "bin",
        (min_value + F.col("bin") * range_width / num_bins).alias("bin_low"),
        (min_value + (F.col("bin") + 1) * range_width / num_bins).alias("bin_high"),
        F.col("count").alias("row_count"),
        (F.col("count") / feature_range["n"]).alias("share"),
    )
    return _with_feature_names(histogram_df, features)


def _compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[int, int], Row]:
    """Compute the first column's moments and the sum of products for each pair of column indices.

    Only rows where both columns are non-null are included. Rows are grouped by null pattern, so each row adds only
    plain products to the aggregates.
    """
    means = df.selectExpr(*[f"coalesce(avg(`{name}`), 0)" for name in columns]).first()
    centered_df = df.select(
        *[(F.col(name) - mean).alias(name) for name, mean in zip(columns, means)]
    )
    null_pattern = F.xxhash64(*map(F.isnull, columns))
    products_sql = ", ".join(f"sum(value * `{name}`)" for name in columns)
    univariate_aggs = [
        "count(*) AS n",
        "sum(value) AS total",
        "min(value) AS low",
        "max(value) AS high",
    ]
    pattern_stats = (
        _unpivot_features(
            centered_df.withColumn("_nulls", null_pattern),
            columns,
            [*columns, "_nulls"],
        )
        .groupBy(_FEATURE_INDEX, "_nulls")
        .agg(*map(F.expr, [*univariate_aggs, f"array({products_sql}) AS products"]))
    )
    pairs = pattern_stats.select(
        "*", F.posexplode("products").alias("other", "product")
    ).filter("product IS NOT NULL")
    moments_df = pairs.groupBy(_FEATURE_INDEX, "other").agg(
        *[F.sum(name).alias(name) for name in ("n", "total", "product")],
        F.sum(F.get("products", _FEATURE_INDEX)).alias("squares"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    return {(row[_FEATURE_INDEX], row.other): row for row in moments_df.collect()}


def _pearson(x: Row | None, y: Row | None) -> float | None:
    if x is None or not (x.varies and y.varies):
        return None
    sum_of_squares_product = (x.squares - x.total**2 / x.n) * (
        y.squares - y.total**2 / y.n
    )
    return max(
        -1.0,
        min(
            1.0,
            (x.product - x.total * y.total / x.n) / math.sqrt(sum_of_squares_product),
        ),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns in a materialized DataFrame.

    Each pair uses the rows where both columns are non-null. The result is null if either is constant on those rows.
    """
    moments = _compute_pairwise_moments(df, columns)
    records = [
        {
            "column_a": column_a,
            "column_b": column_b,
            "correlation": _pearson(moments.get((i, j)), moments.get((j, i))),
        }
        for i, column_a in enumerate(columns)
        for j, column_b in enumerate(columns)
    ]
    return create_report_table(
        df.sparkSession, records, "column_a string, column_b string, correlation double"
    )
