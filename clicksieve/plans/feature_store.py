"""Publish features to the online store and retrieve them for serving and training."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, CLICK_ORDER, EVENT_TIME, ID_COLUMNS
from clicksieve.concurrency import run_concurrently
from clicksieve.operators.feature_views import (
    STORED_FEATURES,
    with_historical_features,
    with_online_features,
)
from clicksieve.operators.features import Counting
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.online_store import OnlineStore
from clicksieve.operators.scaling import Scaler
from clicksieve.operators.serving import (
    MISS_COUNTERS,
    complete_features,
    serving_inputs,
)
from clicksieve.operators.skew import skew_report
from clicksieve.plans.inputs import (
    load_features,
    load_online_tables,
    load_materialized_features,
)
from clicksieve.plans.preprocessing import filter_split
from clicksieve.sources import csv_clicks, files
from clicksieve.sources.requests import REQUEST_ORDER, extract_request_clicks
from clicksieve.sources.scratch import materialize, create_scratch_folder
from clicksieve.sources.tables import read_table


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def run_publishing(
    spark: SparkSession,
    features_path: str,
    store_folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
    from_scratch: bool = False,
) -> OnlineStore:
    """Upsert each entity's latest feature row in ``[start, end)`` into the online store.

    Naive datetimes are treated as UTC. Publishing is idempotent: rerunning, publishing in consecutive ranges or
    retrying after an interruption produces the same store.
    """
    features = spark.read.parquet(
        files.require_path(spark, features_path, "the feature table")
    )
    if start is not None:
        features = features.filter(F.col(EVENT_TIME) >= _timestamp_literal(start))
    if end is not None:
        features = features.filter(F.col(EVENT_TIME) < _timestamp_literal(end))
    store = OnlineStore.declare(spark, store_folder)
    store.publish(features, from_scratch)
    return store


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the point-in-time training rows. Catalyst prunes the windows for features not in any feature view."""
    train = filter_split(
        load_features(spark, data_dir, Counting.POINT_IN_TIME), "train"
    )
    return train.select(*CLICK_ORDER, *ID_COLUMNS, *STORED_FEATURES)


def materialize_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest point-in-time training features to a copy of the online tables and return its contents."""
    folder = create_scratch_folder(spark, "publishing")
    train_path = files.join(folder, "train")
    store_folder = files.join(folder, "store")
    run_concurrently(
        spark,
        lambda: files.write_table(_load_train_rows(spark, data_dir), train_path),
        lambda: OnlineStore.declare(spark, store_folder).import_tables(
            load_online_tables(spark, data_dir)
        ),
    )
    return run_publishing(spark, train_path, store_folder).contents()


def historical_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add entity features to the labeled CSV clicks with a point-in-time join, so future values never leak in."""
    events = csv_clicks.parse_accepted_clicks(
        read_table(spark, data_dir, "sample_csv_lines")
    ).drop("attributed_time")
    return with_historical_features(
        events, _load_train_rows(spark, data_dir), "click_time"
    )


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse single and batch scoring requests into validated, typed clicks."""
    return extract_request_clicks(read_table(spark, data_dir, "score_requests"))


def _load_requests_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = materialize(parse_score_requests(spark, data_dir))
    return with_online_features(
        clicks, load_online_tables(spark, data_dir), "received_at", REQUEST_ORDER
    )


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the unexpired ip, app, channel and device features for each requested click."""
    return _load_requests_with_features(spark, data_dir).select(
        *REQUEST_ORDER, *STORED_FEATURES, "fresh_views"
    )


def serving_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 scaled model inputs for each requested click from lookups, defaults and fallback counters."""
    counts_df = with_group_stats(
        materialize(_load_requests_with_features(spark, data_dir)),
        MISS_COUNTERS,
        REQUEST_ORDER,
    )
    return serving_inputs(complete_features(counts_df)).select(
        *REQUEST_ORDER, *BEHAVIOR_FEATURES
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature training-serving skew on the test split, using a store built from the train split."""
    features = load_materialized_features(spark, data_dir)
    store = OnlineStore.declare(spark, create_scratch_folder(spark, "store"))
    scaler, _ = run_concurrently(
        spark,
        lambda: Scaler.fit_standard(features, BEHAVIOR_FEATURES),
        lambda: store.publish(filter_split(features, "train")),
    )
    return skew_report(filter_split(features, "test"), store.tables(), scaler)
