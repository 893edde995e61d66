"""Test sliced windows, rank lookups and salted joins for correctness and handling of key skew."""

import random

import pytest
from pyspark.sql import functions as F

from clicksieve.operators import group_stats as stats
from clicksieve.operators import joins, ranking
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.operators.ranking import RankIndex, take_first_rows
from clicksieve.operators.slicing import SLICE, Slicing, with_binary_search
from clicksieve.sources.scratch import materialize
from tests.support import assert_same_rows

ORDER = ("time", "id")


@pytest.fixture(scope="module")
def records():
    """Return sorted rows with nullable keys and values; about half share a key and a third share a timestamp."""
    rng = random.Random(5)
    rows = [
        {
            "id": row_id,
            "time": 50 if rng.random() < 0.33 else rng.randrange(100),
            "a": 0 if rng.random() < 0.5 else rng.choice([None, *range(1, 60)]),
            "b": rng.choice([None, 1, 2, 3]),
            "v": rng.choice([None, *range(25)]),
        }
        for row_id in range(900)
    ]
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


@pytest.fixture(scope="module")
def table(spark, records):
    return materialize(
        spark.createDataFrame(
            records[::-1], "id bigint, time bigint, a bigint, b bigint, v bigint"
        )
    )


def _build_all_stats(keys):
    prefix = "by_" + "".join(keys)
    return [
        stats.group_count(f"{prefix}_size", keys),
        stats.running_count(f"{prefix}_place", keys),
        stats.group_sum(f"{prefix}_sum", keys, "coalesce(v, 0)"),
        stats.running_sum(f"{prefix}_sum_so_far", keys, "v"),
        stats.group_distinct(f"{prefix}_distinct", keys, "v"),
        stats.running_distinct(f"{prefix}_distinct_so_far", keys, "v"),
        stats.preceding_max(f"{prefix}_max", keys, "v"),
        stats.previous_value(f"{prefix}_previous", keys, "v"),
        stats.previous_value(f"{prefix}_previous_time", keys, "time"),
        stats.next_value(f"{prefix}_next", keys, "id"),
    ]


def _brute_force(records, row, keys):
    group = [other for other in records if all(other[key] == row[key] for key in keys)]
    index = group.index(row)
    preceding_values, running_values, group_values = (
        [other["v"] for other in frame if other["v"] is not None]
        for frame in (group[:index], group[: index + 1], group)
    )
    values = [
        len(group),
        index + 1,
        sum(group_values),
        sum(running_values) if running_values else None,
        len(set(group_values)),
        len(set(running_values)),
        max(preceding_values, default=None),
        preceding_values[-1] if preceding_values else None,
        group[index - 1]["time"] if index else None,
        group[index + 1]["id"] if index + 1 < len(group) else None,
    ]
    return {
        stat.name: value
        for stat, value in zip(_build_all_stats(keys), values, strict=True)
    }


@pytest.mark.parametrize("anchors", [(), (("a",),), (("a", "b"), ("b",))])
def test_all_stats_match_brute_force(table, records, many_slices, anchors):
    groupings = [(), ("a",), ("b",), ("a", "b")]
    result_df = with_group_stats(
        table,
        [stat for keys in groupings for stat in _build_all_stats(keys)],
        ORDER,
        anchors,
    )
    expected = [
        {
            **row,
            **{
                name: value
                for keys in groupings
                for name, value in _brute_force(records, row, keys).items()
            },
        }
        for row in records
    ]
    assert_same_rows(result_df, expected)


def test_totals_match_with_and_without_broadcast(table, many_slices, request):
    totals = [
        stats.group_count("size", ["a", "b"]),
        stats.group_distinct("kinds", ["b"], "v"),
    ]
    broadcast_result = with_group_stats(table, totals, ORDER).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(with_group_stats(table, totals, ORDER), broadcast_result)


@pytest.mark.parametrize("anchors", [(), (("a",),)])
def test_hot_key_with_tied_timestamps_is_split_across_partitions(
    spark, many_slices, anchors
):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS a", "if(id % 2 = 0, 7, id) AS time"
    )
    result_df = with_group_stats(
        df, [stats.running_count("place", ["a"])], ORDER, anchors
    )
    by_partition = result_df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    ).collect()
    assert max(partition.last for partition in partition_stats) == 30_000
    assert max(partition.rows for partition in partition_stats) < 12_000


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_binary_search_counts_indices_matching_predicate(spark, size):
    result_df = with_binary_search(
        spark.range(-1, 11), "found", size, lambda index: index < F.col("id")
    )
    assert all(row.found == min(max(row.id, 0), size) for row in result_df.collect())


@pytest.mark.parametrize("count", [0, 1, 400, 900, 5_000])
def test_take_first_rows(table, records, many_slices, count):
    assert_same_rows(take_first_rows(table, ORDER, count), records[:count])


def test_ranks_per_stratum_when_slices_exceed_sort_limit(
    table, records, many_slices, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", 8)
    index = RankIndex(table, ORDER, F.col("b"))
    (is_selected,) = index.first({1: 100, 3: 5})
    strata = {b: [row for row in records if row["b"] == b] for b in (1, 2, 3)}
    assert [index.size(b) for b in strata] == [len(rows) for rows in strata.values()]
    assert_same_rows(table.filter(is_selected), strata[1][:100] + strata[3][:5])


def test_salted_join_does_not_drop_or_duplicate_rows(
    spark, table, records, many_slices, no_broadcast
):
    lookup_df = spark.range(30).selectExpr("id AS a", "id * 10 AS found")
    expected = [
        {**row, "found": row["a"] * 10 if row["a"] in range(30) else None}
        for row in records
    ]
    assert_same_rows(lookup_join(table, lookup_df, ["a"], ["id"]), expected)
    assert lookup_join(table, lookup_df, ["a"], ["id"], "inner").count() == sum(
        row["a"] in range(30) for row in records
    )


def test_salted_join_splits_hot_key_across_partitions(spark, many_slices, no_broadcast):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS a", "sha2(string(id), 512) AS load"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS a", "id AS found").hint("merge")
    joined_df = lookup_join(df, lookup_df, ["a"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.a == 0}) > 2


def test_small_input_prefilters_large_lookup_with_semi_join(
    spark, table, records, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 5_000)
    joined_df = lookup_join(
        table,
        spark.range(5, 100_000).selectExpr("id AS a", "-id AS found"),
        ["a"],
        ["id"],
    )
    assert_same_rows(
        joined_df,
        [
            {**row, "found": -row["a"] if (row["a"] or 0) >= 5 else None}
            for row in records
        ],
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "MergeJoin" not in plan


def test_sampling_balances_slices_and_flags_only_hot_keys(table, records, many_slices):
    slicing = Slicing.sample(table, ORDER, [("a",), ("id",)])
    sizes = [size for _, size in slicing.number(table).groupBy(SLICE).count().collect()]
    assert len(sizes) == 13 and max(sizes) - min(sizes) <= 1
    assert table.filter(slicing.is_hot(("a",))).count() == sum(
        row["a"] == 0 for row in records
    )
    assert not slicing.has_hot(("id",))
    empty_slicing = Slicing.sample(table.filter("id < 0"), ORDER, [("a",)])
    assert not empty_slicing.bounds and not empty_slicing.has_hot(("a",))


def test_moderately_skewed_key_gets_dedicated_partition(spark, many_slices):
    df = spark.range(1300).selectExpr("id", "if(id < 80, -1, id) AS a", "id AS time")
    result_df = with_group_stats(
        df, [stats.running_count("place", ["a"])], ORDER, [("a",)]
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.max("a"), F.max("place"))
        .collect()
    )
    assert (0, -1, 80) in partition_stats


def test_slice_size_decreases_with_sorts_per_task(spark, monkeypatch):
    monkeypatch.setattr("clicksieve.operators.slicing.TARGET_SLICE_ROWS", 400)
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "id AS a", "id % 3 AS b", "id % 5 AS v", "id AS time"
    )
    counts = [
        stats.running_count("place_" + keys, list(keys))
        for keys in ("a", "ab", "av", "abv")
    ]
    result_df = with_group_stats(df, counts, ORDER, [("a",)])
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(*[F.sum(stat.name) for stat in counts])
        .collect()
    )
    assert (
        max(sum(sorted_row_counts) for _, *sorted_row_counts in partition_stats)
        < 1.5 * 400
    )
