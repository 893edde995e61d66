"""Test that logs bucketed by IP address join without a shuffle, even in a later Spark application."""

import re

import pyarrow.parquet as pq

from clicksieve.plans.address_history import (
    read_address_histories,
    run_address_history,
    run_address_layout,
)
from clicksieve.plans.address_history_sql import ADDRESS_HISTORIES
from clicksieve.sources.tables import table_path
from tests.support import assert_same_rows, data_files, run_sql


def test_rerun_overwrites_buckets_and_join_avoids_shuffle(
    spark, awkward_dir, tmp_path, capsys
):
    log_paths = table_path(awkward_dir, "ad_clicks"), table_path(
        awkward_dir, "unlabeled_clicks"
    )
    for num_buckets in (3, 3, 20):
        run_address_layout(spark, *log_paths, str(tmp_path), num_buckets)
    for table in spark.catalog.listTables(pattern="by_ip_*"):
        spark.sql(f"DROP TABLE {table.name}")

    bucket_by_ip = {}
    for path in data_files(tmp_path):
        ips, bucket = (
            pq.read_table(path)["ip"].to_pylist(),
            re.search(r"_(\d+)\.", path.name)[1],
        )
        assert ips == sorted(ips) and all(
            bucket_by_ip.setdefault(ip, bucket) == bucket for ip in ips
        )
    assert len(set(bucket_by_ip.values())) == 20

    read_address_histories(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    run_address_history(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "address_history")),
        run_sql(ADDRESS_HISTORIES, awkward_dir),
    )
