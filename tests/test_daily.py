"""Test that daily appends match a full recompute and that reads and writes skip unrelated date partitions."""

import math
from datetime import date

import pytest

from clicksieve.plans import graphs_sql, preprocessing_sql
from clicksieve.plans.daily import (
    EDGES,
    FEATURES,
    REJECTED,
    ClosedDateError,
    DailyFeatures,
    run_daily_append,
)
from clicksieve.sources import files
from clicksieve.sources.tables import read_table, table_path
from tests.support import assert_same_rows, data_files, run_sql, stopping, write_clicks

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def _write_click_batch(data_dir, *clicks):
    rows = [(click_id, 7, 1, 1, 1, 1, click_time, 0) for click_id, click_time in clicks]
    return table_path(write_clicks(data_dir, rows), "ad_clicks")


def test_incremental_appends_match_full_recompute_after_failure(
    spark, awkward_dir, tmp_path
):
    raw = read_table(spark, awkward_dir, "ad_clicks")
    store = DailyFeatures(spark, str(tmp_path))
    early = raw.filter("click_time < '2025-03-03'")
    late = raw.filter("click_time >= '2025-03-03' OR click_time IS NULL")
    store.append(early)
    files_before = data_files(tmp_path)
    with stopping(files, "overwrite_partitions"):
        store.append(late)
    assert store.features().selectExpr("max(click_date)").first()[0] == SECOND
    store.append(late)

    assert files_before.items() <= data_files(tmp_path).items()
    expected = run_sql(preprocessing_sql.POINT_IN_TIME_FEATURES, awkward_dir).drop(
        ["next_click_delta", "split"]
    )
    assert_same_rows(store.features().select(*expected.column_names), expected)
    assert_same_rows(
        store.edges().drop("click_date"), run_sql(graphs_sql.CHAIN_EDGES, awkward_dir)
    )
    assert spark.read.parquet(str(tmp_path / REJECTED)).count() == raw.count() - len(
        expected
    )


def test_append_is_idempotent_rejects_closed_dates_and_prunes_partitions(
    spark, tmp_path
):
    output = tmp_path / "out"
    store = DailyFeatures(spark, str(tmp_path / "out"))
    assert store.features().collect() == []
    first_batch = _write_click_batch(
        tmp_path / "a",
        (1, "2025-03-01 23:59:50"),
        (2, "2025-03-01 23:59:59"),
        (3, None),
    )
    assert run_daily_append(spark, first_batch, str(output)) == ["2025-03-01"]
    files_before = data_files(output)
    assert run_daily_append(spark, first_batch, str(output)) == []
    with pytest.raises(ClosedDateError, match="1 new clicks begin on 2025-03-01"):
        mixed_batch = _write_click_batch(
            tmp_path / "b",
            (4, "2025-03-01 10:00:00"),
            (5, "2025-03-02 10:00:00"),
            (6, "never"),
        )
        run_daily_append(spark, mixed_batch, str(output))
    assert data_files(output) == files_before

    # Corrupt the first date partition so that any attempt to read it fails.
    for path in [*data_files(output / FEATURES), *data_files(output / EDGES)]:
        path.write_text("damaged")
    run_daily_append(
        spark,
        _write_click_batch(tmp_path / "c", (9, "2025-03-02 00:00:01")),
        str(output),
    )
    (click,) = store.features([SECOND]).collect()
    assert (click.ip_click_count, click.ip_unique_apps, click.prev_by_fingerprint) == (
        3,
        1,
        2,
    )
    assert (click.prev_click_delta, click.next_click_delta) == pytest.approx(
        (math.log(3), math.log(3601))
    )

    spark.createDataFrame(
        [(SECOND,), (SECOND,), (None,)], ["click_date"]
    ).write.parquet(str(tmp_path / "chosen"))
    edges = store.edges(spark.read.parquet(str(tmp_path / "chosen"))).collect()
    assert len(edges) == 9 and {(row.src, row.dst) for row in edges} == {
        (9, 9),
        (9, 2),
        (2, 9),
    }
    assert store.dates() == [FIRST, SECOND]
