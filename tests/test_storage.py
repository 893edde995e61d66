"""Tests for scratch storage, journals, running totals and the online feature store."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clicksieve.concurrency import run_concurrently
from clicksieve.operators.components import component_roots
from clicksieve.operators.features import Counting
from clicksieve.operators.online_store import OnlineStore
from clicksieve.plans.feature_store import run_publishing
from clicksieve.plans.feature_store_sql import PUBLISHED_STORE
from clicksieve.plans.inputs import load_features, load_online_tables
from clicksieve.plans.preprocessing import filter_split
from clicksieve.plans.traffic import AppTotals, run_app_totals_update
from clicksieve.sources import files
from clicksieve.sources.scratch import (
    materialize,
    materialize_chain,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)
from clicksieve.sources.tables import table_path
from tests.support import assert_same_rows, run_sql, write_clicks


@pytest.fixture(scope="module")
def train_path(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features") / "train")
    filter_split(
        load_features(spark, awkward_dir, Counting.POINT_IN_TIME), "train"
    ).write.parquet(path)
    return path


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "test"))
    with scratch_scope():
        (scoped_dir,) = map(
            Path, run_concurrently(spark, lambda: create_scratch_folder(spark, "test"))
        )
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_concurrent_actions_inherit_session_config(spark):
    def get_shuffle_partitions():
        return (
            spark._jvm.org.apache.spark.sql.internal.SQLConf.get().numShufflePartitions()
        )

    assert run_concurrently(spark, get_shuffle_partitions) == [
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_journal_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    journal.append("first")
    with pytest.raises(FileExistsError):
        journal.append("second", 1)
    assert (journal.size(), journal.last()) == (1, "first")


def test_app_totals_update_is_idempotent(spark, tmp_path):
    time = "2025-03-01 10:00:00"
    first_batch = write_clicks(
        tmp_path / "a", [(1, 1, 7, 1, 1, 1, time, 1), (2, 1, 8, 1, 1, 1, time, 0)]
    )
    second_batch = write_clicks(
        tmp_path / "b",
        [(n, 1, 7, 1, 1, 1, time if n < 5 else None, 0) for n in (3, 4, 5)],
    )
    for batch_dir in (first_batch, second_batch, first_batch):
        run_app_totals_update(
            spark, table_path(batch_dir, "ad_clicks"), str(tmp_path / "totals")
        )
    assert sorted(AppTotals(spark, str(tmp_path / "totals")).read().collect()) == [
        (7, 3, 1, 75.0),
        (8, 1, 0, 25.0),
    ]


def test_incremental_publish_is_idempotent_and_matches_full_publish(
    spark, awkward_dir, train_path, tmp_path
):
    store = OnlineStore.declare(spark, str(tmp_path))
    store.import_tables(load_online_tables(spark, awkward_dir))
    cutoff = datetime(2025, 3, 2)
    for start, end in ((None, cutoff), (cutoff, None), (None, cutoff)):
        run_publishing(spark, train_path, str(tmp_path), start, end)
    assert_same_rows(store.contents(), run_sql(PUBLISHED_STORE, awkward_dir))


def test_store_is_readable_as_plain_parquet(spark, awkward_dir, train_path, tmp_path):
    OnlineStore.declare(spark, str(tmp_path)).import_tables(
        load_online_tables(spark, awkward_dir)
    )
    ip_df = run_publishing(spark, train_path, str(tmp_path)).tables()["ip"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ip")).select(*ip_df.columns),
        ip_df.dropDuplicates(["ip"]),
    )


def test_streaming_upsert_handles_out_of_order_and_duplicate_rows(
    spark, awkward_dir, train_path, tmp_path
):
    store = OnlineStore.declare(spark, str(tmp_path))
    train_df = spark.read.parquet(train_path)
    store.import_tables(load_online_tables(spark, awkward_dir))
    for condition in ("os < 2", "os >= 2", "os < 2"):
        store.upsert_streamed(train_df.filter(condition))
    assert_same_rows(store.contents(), run_sql(PUBLISHED_STORE, awkward_dir))


def test_streaming_upsert_keeps_published_row_on_timestamp_tie(
    spark, train_path, tmp_path
):
    store = OnlineStore.declare(spark, str(tmp_path))
    train_df = spark.read.parquet(train_path)
    store.publish(train_df.withColumn("app_freq", F.lit(1)))
    store.upsert_streamed(
        train_df.withColumns({"app_freq": F.lit(2), "click_id": F.col("click_id") + 1})
    )
    assert {row.app_freq for row in store.tables()["app"].collect()} == {1}


def test_store_lookup_returns_only_entities_in_batch(spark, train_path, tmp_path):
    store = OnlineStore.declare(spark, str(tmp_path))
    train_df = spark.read.parquet(train_path)
    store.publish(train_df.filter("os < 2"))
    store.upsert_streamed(train_df.filter("os >= 2"))
    batch_df = train_df.filter("click_id % 100 = 0")
    assert_same_rows(
        store.tables_for(batch_df)["ip"],
        store.tables()["ip"].join(batch_df, "ip", "left_semi"),
    )


def test_journal_size_increments_on_append(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    assert [(journal.size(), journal.append(entry)) for entry in range(10)] == [
        (n, n + 1) for n in range(10)
    ]


def test_materialize_chain_keeps_only_final_table(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = materialize_chain(
        spark.range(3), [lambda df: materialize(df).selectExpr("id + 1 AS id")] * 3
    )
    assert sorted(row.id for row in result_df.collect()) == [3, 4, 5]
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_materialized_results_clean_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    edges_df = materialize_result(
        spark,
        lambda: materialize(spark.range(9)).selectExpr("id AS src", "id + 1 AS dst"),
    )
    roots = [row.root for row in component_roots(edges_df).collect()]
    assert (len(roots), len(set(roots))) == (10, 1)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
