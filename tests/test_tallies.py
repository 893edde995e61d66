"""Statistics computed incrementally from saved state match a single pass over all clicks."""

import pytest

from clicksieve.operators import group_stats as stats
from clicksieve.operators.group_windows import WHOLE_TABLE, _SharedShuffle
from clicksieve.operators.tallies import Tallies
from clicksieve.sources.scratch import materialize
from tests.support import assert_same_rows

STATS = (
    stats.running_count("ip_place", ["ip"]),
    stats.running_distinct("ip_apps", ["ip"], "app"),
    stats.running_count("app_place", ["app"]),
    stats.previous_value("app_time", ["app"], "time"),
)


@pytest.mark.parametrize("start", [100, 290], ids=["large_batch", "small_batch"])
def test_incremental_stats_resume_from_state_without_join(spark, start, capsys):
    columns = (
        "if(id % 3 > 0, 0, id % 101) AS ip",
        "pmod(hash(id), 7) AS app",
        "hash(id, 1) AS time",
    )
    df = materialize(spark.range(300, numPartitions=1).selectExpr("id", *columns))
    tallies = Tallies(STATS, ["id"])
    state_df = materialize(
        tallies.of(
            df.filter(f"id >= 50 AND id < {start}"), tallies.of(df.filter("id < 50"))
        )
    )
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY ip ORDER BY id) AS ip_place",
        "bigint(size(collect_set(app) OVER (PARTITION BY ip ORDER BY id))) AS ip_apps",
        "count(*) OVER (PARTITION BY app ORDER BY id) AS app_place",
        "lag(time) OVER (PARTITION BY app ORDER BY id) AS app_time",
    )
    actual_df = tallies.continued(df.filter(f"id >= {start}"), state_df)
    assert_same_rows(actual_df, expected_df.filter(f"id >= {start}"))
    actual_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_history_is_not_sorted_again_for_groups_spanning_ips(
    spark, many_slices, monkeypatch
):
    shuffle_inputs = {}
    original_apply = _SharedShuffle.apply

    def spy_apply(shuffle, input_df, *args):
        shuffle_inputs[shuffle.anchor] = input_df
        return original_apply(shuffle, input_df, *args)

    monkeypatch.setattr(_SharedShuffle, "apply", spy_apply)
    df = materialize(
        spark.range(260, numPartitions=1).selectExpr(
            "id", "id AS ip", "id % 2 AS app", "-id AS time"
        )
    )
    tallies = Tallies([*STATS, stats.running_count("place", [])], ["id"])
    actual_df = tallies.continued(
        df.filter("id >= 190"), materialize(tallies.of(df.filter("id < 190")))
    )
    expected = [
        (row_id, row_id + 1, row_id // 2 + 1, 2 - row_id) for row_id in range(190, 260)
    ]
    assert (
        sorted(actual_df.select("id", "place", "app_place", "app_time").collect())
        == expected
    )
    assert shuffle_inputs[WHOLE_TABLE].count() == 80


def test_rejects_unsupported_statistics():
    with pytest.raises(ValueError, match="neither a running count"):
        Tallies([stats.running_sum("spent", ["ip"], "price")], ["id"])
