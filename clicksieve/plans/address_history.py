"""Bucket both click logs by IP once, then enrich unlabeled clicks with IP history from the labeled log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, LABEL
from clicksieve.concurrency import map_concurrently
from clicksieve.operators.training_sets import IP_BUCKETS, LABELED, UNLABELED
from clicksieve.operators.validation import filter_valid_clicks
from clicksieve.sources import files
from clicksieve.sources.bucketed import read_bucketed, write_bucketed
from clicksieve.sources.scratch import create_scratch_folder
from clicksieve.sources.tables import read_as, table_path

HISTORY_COUNTS = (
    "history_clicks",
    "history_conversions",
    "history_apps",
    "history_channels",
)


def run_address_layout(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_folder: str,
    buckets: int = IP_BUCKETS,
) -> None:
    """Write the valid clicks of both logs to ``labeled`` and ``unlabeled``, bucketed and sorted by IP.

    Each bucket is read by one task, so set ``buckets`` to the desired parallelism. A rerun overwrites both tables.
    """
    logs = {
        LABELED: filter_valid_clicks(read_as(spark, labeled_path, "ad_clicks")),
        UNLABELED: filter_valid_clicks(
            read_as(spark, unlabeled_path, "unlabeled_clicks"), labeled=False
        ).drop(LABEL),
    }
    map_concurrently(
        spark,
        lambda name: write_bucketed(
            logs[name], files.join(output_folder, name), "ip", buckets
        ),
        logs,
    )


def with_address_history(clicks: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Enrich each click with its IP's counts and first and last timestamps from ``labeled_df``.

    Identically bucketed inputs need no shuffle. The labeled clicks are aggregated to one row per IP before the join,
    so a high-volume gateway IP adds scan time but no memory pressure. Channels are counted separately because two
    distinct counts in one aggregate would make Spark expand the rows and lose the bucket partitioning.
    """
    history_df = labeled_df.groupBy("ip").agg(
        F.count("*").alias("history_clicks"),
        F.count_if(F.col(LABEL) == 1).alias("history_conversions"),
        F.count_distinct("app").alias("history_apps"),
        F.min(EVENT_TIME).alias("first_seen"),
        F.max(EVENT_TIME).alias("last_seen"),
    )
    channel_counts_df = labeled_df.groupBy("ip").agg(
        F.count_distinct("channel").alias("history_channels")
    )
    joined_df = clicks.join(history_df.hint("merge"), "ip", "left").join(
        channel_counts_df.hint("merge"), "ip", "left"
    )
    return joined_df.fillna(0, HISTORY_COUNTS).select(
        *clicks.columns, *HISTORY_COUNTS, "first_seen", "last_seen"
    )


def read_address_histories(spark: SparkSession, layout_folder: str) -> DataFrame:
    """Read the bucketed logs and join each unlabeled click to its IP's history in the labeled log."""
    unlabeled_df, labeled_df = (
        read_bucketed(spark, files.join(layout_folder, name))
        for name in (UNLABELED, LABELED)
    )
    return with_address_history(
        unlabeled_df.select("click_id", "ip", EVENT_TIME), labeled_df
    )


def run_address_history(
    spark: SparkSession, layout_folder: str, output_folder: str
) -> None:
    """Write ``address_history`` from the logs bucketed by IP, without shuffling either."""
    files.write_table(
        read_address_histories(spark, layout_folder),
        files.join(output_folder, "address_history"),
    )


def ip_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabeled click with its IP's historical click, conversion, app and channel counts and time span."""
    layout_folder = create_scratch_folder(spark, "by-address")
    run_address_layout(
        spark,
        table_path(data_dir, "ad_clicks"),
        table_path(data_dir, "unlabeled_clicks"),
        layout_folder,
    )
    return read_address_histories(spark, layout_folder)
