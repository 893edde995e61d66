"""Tests for shard assignment against a sequential cumulative-sum reference."""

import pytest
from pyspark.sql import functions as F

from clicksieve.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so shuffles keep multiple partitions, as they do for large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _assert_sharded_by_midpoint(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sort_keys = [(row.doc_id is not None, row.doc_id or 0, row.bytes) for row in rows]
    assert sort_keys == sorted(sort_keys)
    total_bytes = sum(row.bytes for row in rows)
    offset = 0
    shard_counts = [0] * num_shards
    for row in rows:
        assert row.shard == min(
            (2 * offset + row.bytes) * num_shards // max(2 * total_bytes, 1),
            num_shards - 1,
        )
        assert row.slot == shard_counts[row.shard]
        offset += row.bytes
        shard_counts[row.shard] += 1


@pytest.mark.parametrize("shards", [1, 3, 24, 1000])
def test_shards_are_contiguous_with_consecutive_slots(
    spark, corpus, many_ranges, shards
):
    df = make_documents(spark, corpus + [(77, "the same row", "a")] * 100).withColumn(
        "Shard", F.lit("old")
    )
    sharded_df = assign_shards(
        df.withColumn("bytes", stored_size()), F.col("bytes"), ["doc_id"], shards
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "bytes",
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert len(actual) == len(corpus) + 100
    assert all(row.bytes == len((row.text or "").encode()) + 8 for row in actual)
    _assert_sharded_by_midpoint(actual, shards)


def test_null_negative_and_zero_sizes(spark, many_ranges):
    df = spark.range(40).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, NULL, -id) AS size", "0 AS bytes"
    )
    _assert_sharded_by_midpoint(
        assign_shards(df, F.col("size"), ["doc_id"], 4).collect(), 4
    )


def test_written_shards_are_balanced(spark, corpus, tmp_path):
    write_shards(make_documents(spark, corpus[:200]), str(tmp_path / "shards"), 5)
    shard_sizes = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .agg(F.sum(stored_size()))
        .collect()
    )
    doc_sizes = [len(text.encode()) + 8 for _, text, _ in corpus[:200]]
    assert (
        sum(size for _, size in shard_sizes) == sum(doc_sizes) and len(shard_sizes) == 5
    )
    assert all(
        abs(size - sum(doc_sizes) / 5) <= max(doc_sizes) for _, size in shard_sizes
    )


def test_empty_table(spark):
    assert (
        assign_shards(
            make_documents(spark, []), stored_size(), ["doc_id"], 24
        ).collect()
        == []
    )
