"""Tests for the resumable workflow and the CLI."""

import pytest

from clicksieve import cli
from clicksieve.plans.ingestion import run_csv_ingestion
from clicksieve.plans.stages import STAGE_NAMES, Workflow, reproduce_from_csv
from clicksieve.plans.stages_sql import UNSCORED_CSV_TRACE
from clicksieve.sources.tables import table_path
from tests.support import assert_same_rows, run_sql, write_clicks


def _make_click_rows(first_ip):
    return [
        (n, first_ip + n % 4, n % 3, 1, 1, 1, f"2025-03-01 10:00:{n:02d}", 0)
        for n in range(20)
    ]


def test_only_stale_stages_run(spark, tmp_path):
    log_path = table_path(
        write_clicks(tmp_path / "data", _make_click_rows(0)), "ad_clicks"
    )
    output_dir = tmp_path / "out"
    workflow = Workflow(spark, log_path, str(output_dir))
    assert workflow.run(stop_after="preprocess") == ["preprocess"]
    assert workflow.run() == ["train", "materialize", "drift"]
    assert workflow.run() == []

    (output_dir / "drift" / "summary.json").write_text("{")
    assert workflow.run() == ["drift"]

    write_clicks(tmp_path / "data", _make_click_rows(100))
    assert workflow.run() == list(STAGE_NAMES)
    assert {row.artifact: row.row_count for row in workflow.artifact_sizes().collect()}[
        "ip_view"
    ] == 4


def test_cli_runs_end_to_end_from_csv_to_responses(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [
        f"{n % 5},{n % 2},1,1,1,2025-03-01 10:00:{n:02d},,{n % 2}" for n in range(40)
    ]
    (tmp_path / "csv" / "clicks.csv").write_text("\n".join(lines))
    body_expr = """format_string('{"ip": 1, "app": %d, "device": 1, "os": 1, "channel": 1}', id) AS body"""
    requests_df = spark.range(2).selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ '2025-03-01 10:30:00' AS received_at",
        "'/predict' AS endpoint",
        body_expr,
    )
    requests_df.write.parquet(str(tmp_path / "inbox"))

    for command in (
        "ingest {0}/csv {0}/raw",
        "preprocess {0}/raw/clicks {0}/processed --counting point_in_time --row-limit 30",
        "publish {0}/processed/train {0}/store --end 2025-03-01T10:00:12",
        "train-serving-model {0}/processed/train {0}/registry",
        "serve {0}/inbox {0}/registry {0}/store {0}/served",
    ):
        cli.main(command.format(tmp_path).split(), spark)

    responses = (
        spark.read.parquet(str(tmp_path / "served" / "responses"))
        .orderBy("app")
        .collect()
    )
    assert [(row.ip_count, row.risk_tier) for row in responses] == [
        (3.0, "LOW_ALLOW"),
        (3.0, "HIGH_BLOCK"),
    ]


def test_query_output_is_written_under_query_name(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "traffic.hourly_traffic",
            small_dir,
            "--output-folder",
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "hourly_traffic")).count() == 24


@pytest.mark.parametrize("name", ["traffic.nothing", "nothing.at_all", "two words"])
def test_unknown_query_error_includes_query_name(spark, small_dir, name):
    with pytest.raises(SystemExit, match=f"no query '{name}'"):
        cli.main(["query", name, small_dir], spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: clicksieve {command}" in capsys.readouterr().out


def test_modified_csv_file_is_reingested(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    workflow = Workflow(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), from_csv=True
    )
    for line_count in (10, 20):
        (tmp_path / "csv" / "clicks.csv").write_text(
            "1,2,3,4,5,2025-03-01 10:00:00,,0\n" * line_count
        )
        assert workflow.run(stop_after="preprocess") == ["ingest", "preprocess"]
    assert workflow.run(stop_after="preprocess") == []
    assert (
        spark.read.parquet(str(tmp_path / "out" / "preprocess" / "nodes")).count() == 20
    )


def test_every_csv_click_is_traced_through_all_stages(spark, awkward_dir):
    trace_df = reproduce_from_csv(spark, awkward_dir)
    assert_same_rows(trace_df.drop("score"), run_sql(UNSCORED_CSV_TRACE, awkward_dir))
    score_checks = (
        trace_df.selectExpr("split", "score BETWEEN 0 AND 1").distinct().collect()
    )
    assert sorted(score_checks) == [("test", True), ("train", None), ("val", True)]


def test_content_based_ids_are_independent_of_row_order_and_file_layout(
    spark, tmp_path
):
    lines = [
        f"{n % 3},1,1,1,1,2025-03-01 10:00:{n % 5:02d},,{n % 2}\n" for n in range(60)
    ]
    expected = sorted((n % 5, n % 3, n % 2) for n in range(60))
    for layout, lines_per_file in (
        ("whole", [lines]),
        ("scattered", [lines[::-2], lines[::2]]),
    ):
        (tmp_path / layout / "csv").mkdir(parents=True)
        for file_index, file_lines in enumerate(lines_per_file):
            (tmp_path / layout / "csv" / f"{file_index}.csv").write_text(
                "".join(file_lines)
            )
        run_csv_ingestion(
            spark,
            str(tmp_path / layout / "csv"),
            str(tmp_path / layout),
            number_by_content=True,
        )
        clicks_df = spark.read.parquet(str(tmp_path / layout / "clicks"))
        actual = clicks_df.selectExpr(
            "click_id", "second(click_time)", "ip", "is_attributed"
        ).collect()
        assert sorted(actual) == [
            (click_id, *click) for click_id, click in enumerate(expected)
        ]


def test_rerun_after_csv_deletion_matches_fresh_run(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for name, ip, hour in (("early.csv", 7, 10), ("late.csv", 8, 11)):
        (tmp_path / "csv" / name).write_text(
            "".join(f"{ip},1,1,1,1,2025-03-01 {hour}:00:0{n},,0\n" for n in range(10))
        )
    rerun, fresh = (
        Workflow(spark, str(tmp_path / "csv"), str(tmp_path / name), from_csv=True)
        for name in "ab"
    )
    rerun.run()
    (tmp_path / "csv" / "late.csv").unlink()
    assert rerun.run() == fresh.run() == ["ingest", *STAGE_NAMES]
    assert_same_rows(rerun.click_trace(), fresh.click_trace())
    assert_same_rows(rerun.artifact_sizes(), fresh.artifact_sizes())
