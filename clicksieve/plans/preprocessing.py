"""Preprocess the raw click log into validated feature tables, a drift feed and the click graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, CLICK_ORDER, EVENT_TIME, SPLITS
from clicksieve.concurrency import run_concurrently
from clicksieve.functions.time import utc_date
from clicksieve.operators.features import (
    IP_ANCHORS,
    CLICK_NO,
    FEATURE_TABLE_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    Counting,
    behavior_features,
    count_stats,
    with_calendar_features,
)
from clicksieve.operators.graph import (
    CAPPED_GRAPH,
    CHAIN_GRAPH,
    ClickGraph,
    build_node_table,
)
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.ranking import take_first_rows
from clicksieve.operators.scaling import Scaler, moment_aggregate
from clicksieve.operators.splits import (
    positional_split,
    compute_split_boundaries,
    with_calendar_split,
)
from clicksieve.operators.validation import PROCESSED_CLICK_RULES, RAW_CLICK_RULES
from clicksieve.plans.inputs import (
    load_clicks,
    load_features,
    load_materialized_clicks,
    materialize_clicks,
)
from clicksieve.sources import files
from clicksieve.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shuffles_freed,
)
from clicksieve.sources.tables import read_as, table_path

NODES = "nodes"
EDGES = "edges"
SCALING = "scaling.json"
DRIFT_FEED = "drift_feed"
REJECTED = "rejected"


@dataclass(frozen=True)
class OutputConfig:
    """Output settings for a counting mode: graph type, standardization and the drift feed's row limit."""

    graph: ClickGraph
    sample_deviation: bool
    feed_rows: int | None


OUTPUT_CONFIGS = {
    Counting.GLOBAL: OutputConfig(CAPPED_GRAPH, sample_deviation=False, feed_rows=None),
    Counting.POINT_IN_TIME: OutputConfig(
        CHAIN_GRAPH, sample_deviation=True, feed_rows=100_000
    ),
}


def filter_split(features: DataFrame, split: str) -> DataFrame:
    """Return the feature table rows in the given split."""
    return features.filter(F.col("split") == split).select(*FEATURE_TABLE_COLUMNS)


def write_drift_feed(features: DataFrame, path: str) -> None:
    """Write the test rows and their click date as CSV, as a proxy for production traffic in drift monitoring."""
    files.write_csv(
        filter_split(features, "test").withColumn("click_date", utc_date(EVENT_TIME)),
        path,
    )


def write_graph(
    features: DataFrame, graph: ClickGraph, scaler: Scaler, folder: str
) -> None:
    """Write the node and edge tables, and the scaler parameters needed to scale new clicks consistently.

    ``features`` should be materialized and include the graph's edge statistics.
    """
    files.write_tables(
        folder,
        {EDGES: graph.edges(features), NODES: build_node_table(features, scaler)},
        compression="zstd",
    )
    files.write_json(
        features.sparkSession, files.join(folder, SCALING), scaler.parameters
    )


@scratch_scope()
def run_preprocessing(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    counting: Counting = Counting.GLOBAL,
    row_limit: int | None = None,
) -> None:
    """Write ``train``, ``val``, ``test``, ``drift_feed``, ``nodes``, ``edges`` and ``rejected`` for a raw log.

    Features and graph edges share the same two shuffles. Statistics and rule violations are collected during
    materialization and checked before any output is written. A rerun overwrites the previous outputs, and
    ``row_limit`` restricts the input to its first rows by click ID.
    """
    output_config = OUTPUT_CONFIGS[counting]
    raw_df = read_as(spark, input_path, "ad_clicks")
    if row_limit is not None:
        raw_df = take_first_rows(raw_df, ["click_id"], row_limit)
    features_with_edges, violations_agg = run_concurrently(
        spark,
        lambda: behavior_features(
            materialize_clicks(raw_df),
            counting,
            [CLICK_NO, *output_config.graph.edge_stats()],
        ),
        PROCESSED_CLICK_RULES.violations,
    )
    moments_agg = moment_aggregate(BEHAVIOR_FEATURES, output_config.sample_deviation)
    observation = Observation()
    with shuffles_freed(spark):
        features = materialize(
            features_with_edges.observe(
                observation,
                F.struct(F.count("*"), moments_agg, violations_agg).alias("summary"),
            )
        )
    click_count, moments, violation_counts = observation.get["summary"]
    PROCESSED_CLICK_RULES.refuse(violation_counts)

    feed_end = (
        click_count
        if output_config.feed_rows is None
        else compute_split_boundaries(click_count)[1] + output_config.feed_rows
    )
    feed_df = features.filter(F.col(CLICK_NO.name) <= feed_end)
    run_concurrently(
        spark,
        lambda: write_graph(
            features,
            output_config.graph,
            Scaler.standard(moments.asDict()),
            output_folder,
        ),
        lambda: files.write_tables(
            output_folder, {split: filter_split(features, split) for split in SPLITS}
        ),
        lambda: write_drift_feed(feed_df, files.join(output_folder, DRIFT_FEED)),
        lambda: files.write_table(
            RAW_CLICK_RULES.rejected(raw_df), files.join(output_folder, REJECTED)
        ),
    )


def _preprocess(spark: SparkSession, data_dir: str, counting: Counting) -> DataFrame:
    folder = create_scratch_folder(spark, "preprocessing")
    run_preprocessing(spark, table_path(data_dir, "ad_clicks"), folder, counting)
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(
        *[files.join(folder, split) for split in SPLITS]
    )


def preprocess_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing with counts over the entire log and return all three splits."""
    return _preprocess(spark, data_dir, Counting.GLOBAL)


def preprocess_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing with point-in-time counts, which exclude later clicks, and return all three splits."""
    return _preprocess(spark, data_dir, Counting.POINT_IN_TIME)


def processed_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature table rows that violate each validation rule enforced by preprocessing."""
    return PROCESSED_CLICK_RULES.report(load_features(spark, data_dir))


def calendar_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each click to a split by calendar date, so that no date spans two splits."""
    return with_calendar_split(load_clicks(spark, data_dir)).select(
        "click_id", "click_date", "date_no", "split"
    )


def feature_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage from future clicks per split and count feature by comparing global and point-in-time values.

    Both variants of a count share a window, so they are computed on the same row without a join.
    """
    clicks = with_calendar_features(load_materialized_clicks(spark, data_dir))
    running_stats = count_stats(Counting.POINT_IN_TIME)
    counts_df, split_col = run_concurrently(
        spark,
        lambda: with_group_stats(
            clicks,
            [*running_stats, *count_stats(Counting.GLOBAL, "global_")],
            CLICK_ORDER,
            IP_ANCHORS,
        ),
        lambda: positional_split(clicks),
    )
    leakage_aggs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("clicks"),
            F.count_if(F.col(f"global_{name}") != F.col(name)).alias("leaked_clicks"),
            F.avg(f"global_{name}").alias("mean_global"),
            F.avg(name).alias("mean_point_in_time"),
            F.max(F.col(f"global_{name}") - F.col(name)).alias("max_gap"),
        )
        for name in (stat.name for stat in running_stats)
    ]
    return (
        counts_df.groupBy(split_col.alias("split"))
        .agg(F.array(*leakage_aggs).alias("lines"))
        .select("split", F.inline("lines"))
    )
