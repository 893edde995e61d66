"""Traffic profiling: click volumes, conversions, top IPs, class balance and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, ID_COLUMNS, LABEL
from clicksieve.concurrency import run_concurrently
from clicksieve.functions.numeric import percentage
from clicksieve.functions.time import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_between,
    utc_date,
    utc_hour,
)
from clicksieve.operators.profiling import (
    class_sizes,
    class_weights,
    estimate_cardinalities,
    volume_aggregates,
)
from clicksieve.operators.reports import (
    top_keys,
    create_report_table,
    with_report_totals,
)
from clicksieve.operators.validation import filter_valid_clicks
from clicksieve.plans.inputs import load_clicks
from clicksieve.sources import files
from clicksieve.sources.csv_clicks import parse_accepted_clicks
from clicksieve.sources.scratch import materialize
from clicksieve.sources.tables import read_as, read_table
from clicksieve.sources.upserts import UpsertedTable, by_bucket, summed_by

_ENTITY_PLURALS = {
    "ip": "ips",
    "app": "apps",
    "device": "devices",
    "os": "systems",
    "channel": "channels",
}


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log in one row: volume, conversion rate, time span and exact distinct count per entity."""
    totals = load_clicks(spark, data_dir).agg(
        *volume_aggregates(),
        F.min(EVENT_TIME).alias("first_click"),
        F.max(EVENT_TIME).alias("last_click"),
        *[
            F.count_distinct(entity).alias(plural)
            for entity, plural in _ENTITY_PLURALS.items()
        ],
    )
    span_seconds = seconds_between("first_click", "last_click")
    return totals.select(
        "clicks",
        "conversions",
        percentage(F.col("conversions"), F.col("clicks")).alias("conversion_pct"),
        "first_click",
        "last_click",
        (span_seconds / HOUR_SECONDS).alias("span_hours"),
        (F.floor(span_seconds / DAY_SECONDS) + 1).alias("span_days"),
        *_ENTITY_PLURALS.values(),
    )


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, conversions and conversion percentage by UTC click date."""
    daily_totals = (
        load_clicks(spark, data_dir)
        .groupBy(utc_date(EVENT_TIME).alias("click_date"))
        .agg(*volume_aggregates())
    )
    return daily_totals.withColumn(
        "conversion_pct", percentage(F.col("conversions"), F.col("clicks"))
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, conversions and conversion rate by UTC hour of day, across all dates."""
    hourly_totals = (
        load_clicks(spark, data_dir)
        .groupBy(utc_hour(EVENT_TIME).alias("hour"))
        .agg(*volume_aggregates())
    )
    return hourly_totals.withColumn(
        "conversion_rate", F.col("conversions") / F.col("clicks")
    )


def top_ip_hubs(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Return the top IPs by click count (the hubs of the click graph) with their share of all clicks."""
    ip_counts = (
        load_clicks(spark, data_dir).groupBy("ip").agg(F.count("*").alias("clicks"))
    )
    share_pct = percentage(F.col("clicks"), ip_counts.agg(F.sum("clicks")).scalar())
    return top_keys(ip_counts, "ip", "clicks", top_n, "hub_rank").withColumn(
        "share_pct", share_pct
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's size, share and training weight, along with the negative-to-positive ratio."""
    sizes = negatives, positives = class_sizes(load_clicks(spark, data_dir))
    ratio = negatives / positives if negatives and positives else None
    records = [
        {
            LABEL: label,
            "clicks": size,
            "share_pct": 100 * size / sum(sizes),
            "imbalance_ratio": ratio,
            "weight": weight,
        }
        for label, (size, weight) in enumerate(zip(sizes, class_weights(*sizes)))
        if size
    ]
    schema = f"{LABEL} int, clicks bigint, share_pct double, imbalance_ratio double, weight double"
    return create_report_table(spark, records, schema)


def approx_entity_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IP, app, device, OS and channel cardinalities per date and overall, in bounded memory."""
    return estimate_cardinalities(load_clicks(spark, data_dir), ID_COLUMNS)


def sample_vs_population(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Compare the CSV sample's top app shares and conversion rate with the full log to check for sampling bias."""
    sampled_clicks = parse_accepted_clicks(
        read_table(spark, data_dir, "sample_csv_lines")
    )
    sample, population = run_concurrently(
        spark,
        lambda: materialize(sampled_clicks.groupBy("app").agg(*volume_aggregates())),
        lambda: materialize(
            load_clicks(spark, data_dir).groupBy("app").agg(*volume_aggregates())
        ),
    )
    top_apps = top_keys(sample, "app", "clicks", top_n, "app_rank").withColumnRenamed(
        "clicks", "sample_clicks"
    )
    joined_df = top_apps.join(
        population.selectExpr("app", "clicks AS population_clicks"), "app", "left"
    )
    joined_df = joined_df.fillna({"population_clicks": 0})
    datasets = {"sample": sample, "population": population}
    conversion_pct = percentage(F.sum("conversions"), F.sum("clicks"))
    return with_report_totals(
        joined_df, {f"{name}_total": F.sum(f"{name}_clicks") for name in datasets}
    ).select(
        *joined_df.columns,
        *[
            percentage(F.col(f"{name}_clicks"), F.col(f"{name}_total")).alias(
                f"{name}_share_pct"
            )
            for name in datasets
        ],
        *[
            df.agg(conversion_pct).scalar().alias(f"{name}_conversion_pct")
            for name, df in datasets.items()
        ],
    )


class AppTotals:
    """Persisted click and conversion totals per app, updated incrementally without rereading earlier batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = UpsertedTable(
            spark, files.join(folder, "totals"), summed_by("app"), by_bucket("app", 1)
        )

    def merge(self, raw_clicks: DataFrame, batch_id: str) -> None:
        """Merge a batch of raw clicks idempotently, skipping a ``batch_id`` already merged in this or an earlier run."""
        self._table.upsert(
            filter_valid_clicks(raw_clicks).groupBy("app").agg(*volume_aggregates()),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the totals with each app's percentage of all clicks."""
        totals = self._table.read()
        return totals.withColumn(
            "share_pct",
            percentage(F.col("clicks"), totals.agg(F.sum("clicks")).scalar()),
        )


def run_app_totals_update(
    spark: SparkSession, delivery_path: str, totals_folder: str
) -> None:
    """Merge one batch of raw clicks into the stored app totals, using its path as the batch ID."""
    AppTotals(spark, totals_folder).merge(
        read_as(spark, delivery_path, "ad_clicks"), delivery_path
    )
