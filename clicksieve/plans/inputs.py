"""Loaders for the derived tables shared by many queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.feature_views import CLICK_VIEWS
from clicksieve.operators.features import Counting, behavior_features
from clicksieve.operators.group_stats import GroupStat
from clicksieve.operators.training_sets import pool_clicks
from clicksieve.operators.validation import filter_valid_clicks
from clicksieve.sources.scratch import (
    materialize,
    materialize_parts,
    materialize_result,
    repartition_small_scan,
)
from clicksieve.sources.tables import read_table


def load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid clicks lazily, for single-pass queries."""
    return filter_valid_clicks(read_table(spark, data_dir, "ad_clicks"))


def materialize_clicks(raw_df: DataFrame) -> DataFrame:
    """Materialize the valid clicks of a raw log so that multi-pass queries validate and parse only once."""
    return materialize(filter_valid_clicks(repartition_small_scan(raw_df, "click_id")))


def load_materialized_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the valid clicks, for multi-pass queries."""
    return materialize_clicks(read_table(spark, data_dir, "ad_clicks"))


def load_compressed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clicks like :func:`load_materialized_clicks`, trading speed for lower disk usage."""
    raw_df = read_table(spark, data_dir, "ad_clicks")
    return materialize_parts(
        spark, lambda: [filter_valid_clicks(repartition_small_scan(raw_df, "click_id"))]
    )


def load_features(
    spark: SparkSession,
    data_dir: str,
    counting: Counting = Counting.GLOBAL,
    extra: Sequence[GroupStat] = (),
) -> DataFrame:
    """Load the valid clicks with their behavior features and split assignment."""
    return behavior_features(load_materialized_clicks(spark, data_dir), counting, extra)


def load_materialized_features(
    spark: SparkSession,
    data_dir: str,
    counting: Counting = Counting.GLOBAL,
    extra: Sequence[GroupStat] = (),
) -> DataFrame:
    """Materialize :func:`load_features` for multi-pass queries, cleaning up intermediate copies of the log."""
    return materialize_result(
        spark, lambda: load_features(spark, data_dir, counting, extra)
    )


def load_pooled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the valid labeled and unlabeled clicks."""
    return pool_clicks(
        read_table(spark, data_dir, "ad_clicks"),
        read_table(spark, data_dir, "unlabeled_clicks"),
    )


def load_online_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the externally published online lookup tables, keyed by entity."""
    return {
        view.entity: read_table(spark, data_dir, f"online_{view.entity}")
        for view in CLICK_VIEWS
    }
