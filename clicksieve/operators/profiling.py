"""Click log profiling: null counts, cardinalities, volumes and class balance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, LABEL
from clicksieve.functions.time import utc_date

# Class weights apply when the negative-to-positive ratio falls outside this range.
BALANCED_RATIO_RANGE = (0.66, 1.5)

# 2**14 registers give a standard error below one percent.
_SKETCH_PRECISION = 14


def volume_aggregates() -> list[Column]:
    """Return the ``clicks`` and ``conversions`` aggregate expressions."""
    return [
        F.count("*").alias("clicks"),
        F.count_if(F.col(LABEL) == 1).alias("conversions"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count and exact distinct count in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_distinct(name).alias("distinct_values"),
        )
        for name in df.columns
    ]
    stats_df = df.agg(
        F.count("*").alias("total_rows"), F.array(*profiles).alias("profiles")
    )
    null_share = F.try_divide("null_rows", "total_rows").alias("null_share")
    exploded_df = stats_df.select("total_rows", F.inline("profiles"))
    return exploded_df.select(
        "column_name", "total_rows", "null_rows", null_share, "distinct_values"
    )


def class_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return the weights for labels 0 and 1, upweighting the minority class to match the majority if imbalanced."""
    if (
        not negatives
        or not positives
        or BALANCED_RATIO_RANGE[0] <= negatives / positives <= BALANCED_RATIO_RANGE[1]
    ):
        return 1.0, 1.0
    return max(1.0, positives / negatives), max(1.0, negatives / positives)


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    negatives, positives = df.agg(
        *[F.count_if(F.col(LABEL) == label) for label in (0, 1)]
    ).first()
    return negatives, positives


def smoothed_log_odds(negatives: int, positives: int) -> float:
    """Return the log-odds of the base rate, with add-one smoothing to keep it finite."""
    return math.log((positives + 1) / (negatives + 1))


def class_weight_column(class_counts: tuple[int, int]) -> Column:
    """Return each row's class weight, given the counts from :func:`class_sizes`."""
    negative_weight, positive_weight = class_weights(*class_counts)
    return F.when(F.col(LABEL) == 1, positive_weight).otherwise(negative_weight)


def estimate_cardinalities(clicks_df: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per entity and date, and over ``all`` dates by merging daily HyperLogLog sketches."""
    daily_df = clicks_df.groupBy(utc_date(EVENT_TIME).alias("date")).agg(
        F.count("*").alias("clicks"),
        *[F.hll_sketch_agg(name, _SKETCH_PRECISION).alias(name) for name in entities],
    )
    periods_df = daily_df.withColumn(
        "period", F.explode(F.array(F.col("date").cast("string"), F.lit("all")))
    )
    merged_df = periods_df.groupBy("period").agg(
        F.sum("clicks").alias("clicks"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in entities
        ],
    )
    unpivoted_df = merged_df.unpivot(
        ["period", "clicks"], list(entities), "entity", "distinct_estimate"
    )
    return unpivoted_df.select("period", "entity", "clicks", "distinct_estimate")
