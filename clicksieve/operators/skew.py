"""Training-serving skew: differences between the feature values used in serving and in training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, CLICK_ORDER, EVENT_TIME, ID_COLUMNS
from clicksieve.operators.feature_views import with_online_features
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.scaling import Scaler
from clicksieve.operators.serving import (
    MISS_COUNTERS,
    SERVING_SCALER,
    complete_features,
)
from clicksieve.sources.scratch import materialize

# Absolute tolerance within which two feature values are considered equal.
TOLERANCE = 1e-6

_TRAINING_COLUMN = "training"


def _replay_serving_features(
    features_df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Replay each click as a request at its event time, returning its serving features and ``training`` values."""
    requests_df = features_df.select(
        *CLICK_ORDER, *ID_COLUMNS, F.struct(*BEHAVIOR_FEATURES).alias(_TRAINING_COLUMN)
    )
    enriched_df = materialize(
        with_online_features(requests_df, lookup_tables, EVENT_TIME, CLICK_ORDER)
    )
    return complete_features(with_group_stats(enriched_df, MISS_COUNTERS, CLICK_ORDER))


def skew_report(
    features_df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    training_scaler: Scaler,
    serving_scaler: Scaler = SERVING_SCALER,
) -> DataFrame:
    """Replay a materialized feature table against lookup tables and compare training and serving values in one pass.

    The fallback counters start empty. Returns one row per feature, or no rows if there are no clicks.
    """

    def build_skew_stats(name: str) -> Column:
        training = F.col(_TRAINING_COLUMN)[name].cast("double")
        serving = F.col(name).cast("double")
        abs_diff = F.abs(training - serving)
        scaled_abs_diff = F.abs(
            training_scaler.scale(name, training) - serving_scaler.scale(name, serving)
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("clicks"),
            F.count_if(abs_diff > TOLERANCE).alias("differing_clicks"),
            F.avg(training).alias("mean_training"),
            F.avg(serving).alias("mean_serving"),
            F.avg(abs_diff).alias("mean_gap"),
            F.avg(scaled_abs_diff).alias("mean_scaled_gap"),
        )

    stats_df = _replay_serving_features(features_df, lookup_tables).agg(
        F.array(*map(build_skew_stats, BEHAVIOR_FEATURES)).alias("lines")
    )
    return stats_df.select(F.inline("lines")).filter("clicks > 0")
