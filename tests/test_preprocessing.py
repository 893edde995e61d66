"""Test the preprocessing job and its features on a small click log with hand-computed expected values."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clicksieve.operators.features import Counting, behavior_features
from clicksieve.operators.validation import PROCESSED_CLICK_RULES, ValidationError
from clicksieve.plans import graphs_sql, preprocessing
from clicksieve.plans.inputs import load_features, load_materialized_clicks
from clicksieve.plans.preprocessing import run_preprocessing
from clicksieve.sources.tables import table_path
from tests.support import assert_same_rows, run_sql, to_frame, write_clicks

CLICKS = [
    (1, 10, 3, 1, 13, 100, "2017-11-06 14:00:00", 0),
    (2, 10, 3, 1, 13, 100, "2017-11-06 14:00:10", 0),
    (3, 10, 9, 1, 13, 100, "2017-11-06 14:00:40", 0),
    (4, 20, 3, 1, 19, 100, "2017-11-06 14:01:00", 1),
    (5, 10, 3, 1, 13, 205, "2017-11-06 15:00:30", 0),
    (6, 10, 3, 1, 13, 100, "2017-11-08 15:00:10", 0),
    (7, -1, 3, 1, 13, 100, "2017-11-08 15:00:10", 0),
]
LOGGED_VALUES = {
    "ip_device_os_cumcount": [0, 1, 2, 0, 3, 4],
    "ip_app_cumcount": [0, 1, 0, 0, 2, 3],
    "next_click_delta": [10, 3620, 3600, 3600, 86400, 3600],
    "prev_click_delta": [3600, 10, 30, 3600, 3600, 86400],
}
# Feature name -> (expected global values, expected point-in-time values).
COUNTS = {
    "ip_click_count": ([5, 5, 5, 1, 5, 5], [1, 2, 3, 1, 4, 5]),
    "ip_unique_apps": ([2, 2, 2, 1, 2, 2], [1, 1, 2, 1, 2, 2]),
    "ip_unique_channels": ([2, 2, 2, 1, 2, 2], [1, 1, 1, 1, 2, 2]),
    "app_freq": ([5, 5, 1, 5, 5, 5], [1, 2, 1, 3, 4, 5]),
    "channel_freq": ([5, 5, 5, 5, 1, 5], [1, 2, 3, 4, 1, 5]),
    "device_freq": ([6, 6, 6, 6, 6, 6], [1, 2, 3, 4, 5, 6]),
    "app_channel_count": ([4, 4, 1, 4, 1, 4], [1, 2, 1, 3, 1, 4]),
    "ip_hh_app_count": ([2, 2, 1, 1, 2, 2], [1, 2, 1, 1, 1, 2]),
    "ip_hh_device_count": ([3, 3, 3, 1, 2, 2], [1, 2, 3, 1, 1, 2]),
}


@pytest.mark.parametrize("place, counting", list(enumerate(Counting)))
def test_features_match_hand_computed_values(spark, tmp_path, place, counting):
    features = to_frame(
        load_features(spark, write_clicks(tmp_path, CLICKS[::-1]), counting)
    ).sort_values("click_id")
    for name, values in COUNTS.items():
        assert features[name].tolist() == values[place], name
    for name, values in LOGGED_VALUES.items():
        assert features[name].tolist() == pytest.approx(
            [math.log1p(value) for value in values]
        ), name
    assert features["hour"].tolist() == [14, 14, 14, 14, 15, 15]
    assert features["split"].tolist() == ["train"] * 4 + ["val", "test"]


def test_point_in_time_features_do_not_leak_future_clicks(spark, awkward_dir):
    clicks = load_materialized_clicks(spark, awkward_dir)
    is_early = F.col("event_timestamp") < F.lit("2025-03-03 00:00:00Z").cast(
        "timestamp"
    )
    full_df, early_df = (
        behavior_features(df, Counting.POINT_IN_TIME)
        for df in (clicks, clicks.filter(is_early))
    )
    assert_same_rows(
        full_df.filter(is_early).drop("next_click_delta", "split"),
        early_df.drop("next_click_delta", "split"),
    )


@pytest.mark.parametrize(
    "counting, shuffles", [(Counting.GLOBAL, 1), (Counting.POINT_IN_TIME, 2)]
)
def test_feature_plan_avoids_python_udfs_and_extra_shuffles(
    spark, awkward_dir, capsys, counting, shuffles
):
    load_features(spark, awkward_dir, counting).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange shufflepartitionidpassthrough") == shuffles
    for expensive_operator in (
        "Python",
        "Arrow",
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "MergeJoin",
    ):
        assert expensive_operator not in plan


@pytest.mark.parametrize(
    "counting, edges, edge_count, degrees_of_freedom",
    [
        (Counting.GLOBAL, graphs_sql.CAPPED_EDGES, 20, 0),
        (Counting.POINT_IN_TIME, graphs_sql.CHAIN_EDGES, 32, 1),
    ],
    ids=[counting.value for counting in Counting],
)
def test_job_writes_all_outputs(
    spark, tmp_path, counting, edges, edge_count, degrees_of_freedom
):
    data_dir = write_clicks(tmp_path / "data", CLICKS)
    output = tmp_path / "out"
    run_preprocessing(spark, table_path(data_dir, "ad_clicks"), str(output), counting)
    tables = ("train", "val", "test", "rejected", "edges")
    row_counts = {
        name: spark.read.parquet(str(output / name)).count() for name in tables
    }
    assert row_counts == {
        "train": 4,
        "val": 1,
        "test": 1,
        "rejected": 1,
        "edges": edge_count,
    }
    assert_same_rows(
        spark.read.parquet(str(output / "edges")), run_sql(edges, data_dir)
    )
    nodes = to_frame(spark.read.parquet(str(output / "nodes"))).sort_values("click_id")
    assert nodes["node_index"].tolist() == list(range(6))
    assert nodes["ip_click_count"].std(ddof=degrees_of_freedom) == pytest.approx(1)
    (feed_row,) = spark.read.csv(str(output / "drift_feed"), header=True).collect()
    assert (feed_row.click_id, feed_row.event_timestamp, feed_row.click_date) == (
        "6",
        "2017-11-08 15:00:10",
        "2017-11-08",
    )


def test_rerun_with_row_limit_overwrites_outputs(spark, tmp_path):
    log_path = table_path(write_clicks(tmp_path / "data", CLICKS), "ad_clicks")
    output = tmp_path / "out"
    run_preprocessing(spark, log_path, str(output))
    run_preprocessing(spark, log_path, str(output), row_limit=3)
    output_df = spark.read.parquet(
        *[str(output / split) for split in ("train", "val", "test")]
    )
    assert sorted(row.click_id for row in output_df.collect()) == [1, 2, 3]


def test_out_of_range_features_fail_validation(spark, tmp_path):
    invalid_df = load_features(spark, write_clicks(tmp_path, CLICKS)).withColumn(
        "hour", F.col("hour") + 9
    )
    with pytest.raises(ValidationError, match=r"hour:in_range \(2 rows\)"):
        PROCESSED_CLICK_RULES.enforce(invalid_df)


def test_point_in_time_drift_feed_contains_earliest_test_rows(
    spark, tmp_path, monkeypatch
):
    config = preprocessing.OUTPUT_CONFIGS[Counting.POINT_IN_TIME]
    monkeypatch.setitem(
        preprocessing.OUTPUT_CONFIGS,
        Counting.POINT_IN_TIME,
        replace(config, feed_rows=2),
    )
    data_dir = write_clicks(
        tmp_path / "data",
        [(-n, 1, 1, 1, 1, 1, f"2025-03-01 10:00:{n:02d}", 0) for n in range(40)],
    )
    run_preprocessing(
        spark, table_path(data_dir, "ad_clicks"), str(tmp_path), Counting.POINT_IN_TIME
    )
    feed_df = spark.read.csv(str(tmp_path / "drift_feed"), header=True)
    assert sorted(row.click_id for row in feed_df.collect()) == ["-34", "-35"]
