"""Split rows into contiguous shards of near-equal size using global prefix sums, entirely in Spark SQL.

Rows are range-partitioned by sort key. Partition totals give each partition its offset, and a running sum within the
partition gives each row its global position, so no task processes more than one range at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.rows import pack_rows, unpack_rows
from clicksieve.llm.text import text_or_empty
from clicksieve.sources.scratch import materialize

# Per-document storage overhead in a shard: a 64-bit length field.
RECORD_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes. A null text counts only the record overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


def _range_offsets(partitioned: DataFrame) -> DataFrame:
    """Compute the cumulative size and row count before each range. Returns at most one row per shuffle partition."""
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("range_size"), F.count("*").alias("range_rows")
    )
    running_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "range",
        "range_size",
        (F.sum("range_size").over(running_window) - F.col("range_size")).alias(
            "size_before"
        ),
        (F.sum("range_rows").over(running_window) - F.col("range_rows")).alias(
            "rows_before"
        ),
        F.lag("range_size", 1, 0).over(Window.orderBy("range")).alias("previous_size"),
        F.sum("range_size").over(full_window).alias("total_size"),
    )


def _shard_for_offset(doubled_offset: Column, num_shards: int) -> Column:
    """Return the equal-size shard containing an offset. The offset is doubled so that midpoints stay integers."""
    shard = F.call_function(
        "div",
        doubled_offset.cast("decimal(20)") * num_shards,
        F.expr("greatest(2 * total_size, 1)"),
    )
    return F.least(shard, F.lit(num_shards - 1)).cast("int")


def assign_shards(
    rows: DataFrame, size: Column, order_by: Sequence[Column | str], num_shards: int
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Rows are sorted by ``order_by``, nulls first, and each is assigned to the shard containing its midpoint by
    cumulative size. A shard therefore deviates from the target size by at most the largest row, and may be empty if
    one row exceeds that target. Rows that tie on ``order_by`` get adjacent slots, smallest first. A null or negative
    size counts as zero, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size.cast("bigint"), F.lit(0))
    keyed = pack_rows(
        rows, key=F.struct(*order_by), size=size, serial=F.monotonically_increasing_id()
    )
    # The serial lets tied rows span partitions. Range bounds are sampled, so materialize before aggregating.
    sort_keys = ("key", "size", "serial")
    partitioned = materialize(
        keyed.repartitionByRange(*sort_keys).withColumn("range", F.spark_partition_id())
    )
    offsets = materialize(_range_offsets(partitioned))

    def add_shard_and_position(range_offsets: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("range")
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.col("size_before") + F.sum("size").over(running_window)
        position = F.col("rows_before") + F.row_number().over(running_window)
        joined = partitioned.join(F.broadcast(range_offsets), "range")
        return joined.withColumns(
            {
                "shard": _shard_for_offset(2 * end - F.col("size"), num_shards),
                "position": position,
            }
        )

    # A shard can start only in the first range, or in one that contains or follows a shard boundary.
    min_shard = _shard_for_offset(
        F.expr("2 * (size_before - previous_size)"), num_shards
    )
    max_shard = _shard_for_offset(F.expr("2 * (size_before + range_size)"), num_shards)
    boundary_rows = add_shard_and_position(
        offsets.filter((F.col("rows_before") == 0) | (min_shard != max_shard))
    )
    shard_starts = boundary_rows.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    sharded = add_shard_and_position(offsets).join(F.broadcast(shard_starts), "shard")
    return unpack_rows(
        sharded.withColumn("slot", F.col("position") - F.col("first_position")),
        "shard",
        "slot",
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write documents in id order to a new Parquet table, partitioned into shards of near-equal byte size."""
    sharded = assign_shards(
        documents, stored_size(), ["doc_id", F.xxhash64("text")], num_shards
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
