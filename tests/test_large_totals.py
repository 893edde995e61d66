"""Test that aggregates too large to broadcast are shuffled by grouping key, splitting only skewed groups."""

import pytest

from clicksieve.operators import group_windows
from clicksieve.operators.group_stats import group_count, group_distinct
from tests.support import to_frame


@pytest.mark.parametrize(
    "key",
    ["nullif(id % 99, 7)", "if(id % 3 = 0, nullif(id % 40, 7), NULL)"],
    ids=["even", "hot"],
)
def test_carry_over_rows_are_built_only_for_hot_keys(
    spark, no_broadcast, many_slices, monkeypatch, key
):
    df = spark.range(1200, numPartitions=2).selectExpr(
        "id", f"{key} AS a", "id % 2 AS b", "id % 7 AS c"
    )
    hot_dfs = []
    original = group_windows._SharedShuffle.carried_rows
    monkeypatch.setattr(
        group_windows._SharedShuffle,
        "carried_rows",
        lambda *args: hot_dfs.append(args[1]) or original(*args),
    )
    stats = [group_count("n", ["a", "b"]), group_distinct("kinds", ["a"], "c")]
    actual = to_frame(group_windows.with_group_stats(df, stats, ["id"]))
    assert len(actual) == 1200 and sum(hot_df.count() for hot_df in hot_dfs) == (
        810 if key.startswith("if") else 0
    )
    assert (
        actual["n"] == actual.groupby(["a", "b"], dropna=False)["id"].transform("size")
    ).all()
    assert (
        actual["kinds"] == actual.groupby("a", dropna=False)["c"].transform("nunique")
    ).all()
