"""DataFrame helpers shared by document operators: row packing, skew-aware joins and deduplication."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.text import text_or_empty
from clicksieve.sources.scratch import materialize

# A table of ids and digests with this many rows takes a few tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 500_000

# A salted join splits each group so that one salt value holds at most 1 / SALTS of all grouped rows.
SALTS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(rows: DataFrame) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`pack_rows` and append the result columns, which replace input columns of the same name."""
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def row_key() -> Column:
    """Build a composite key of id and text hash that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64(text_or_empty()).alias("mark"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of fixed-width columns and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column, width: int = 1
) -> DataFrame:
    """Left-join ``rows`` to ``groups`` on ``key``, using a broadcast or salted join to handle skew.

    ``groups`` must be materialized and have at most one narrow row per join key, including a ``group_size`` column.
    It is broadcast if its row count, multiplied by the relative row ``width``, is small enough. Otherwise each large
    group is salted on ``salt_by`` in proportion to its size, and only the skewed keys are broadcast; there cannot be
    more than ``SALTS`` of them.
    """
    num_groups, num_members = groups.agg(F.count("*"), F.sum("group_size")).first()
    if num_groups * width <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, "left")
    num_salts = F.ceil(F.col("group_size") * SALTS / num_members)
    skewed_keys = groups.select(key, num_salts.alias("salts")).filter("salts > 1")
    salted_rows = rows.join(F.broadcast(skewed_keys), key, "left")
    salted_rows = salted_rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.coalesce("salts", F.lit(1)))
    )
    salted_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_groups, [key, "salt"], "left").drop("salt", "salts")


def keep_one_per_group(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate to exactly one document per group, keeping all ungrouped documents.

    ``members`` has ``row_key``, ``group`` and ``kept`` for each grouped row. If null or duplicate ids leave several
    rows of a group marked ``kept``, a content hash breaks the tie.
    """
    members = materialize(members.select("row_key", "group", "kept"))
    representatives = members.filter("kept")
    tied_groups = representatives.groupBy("group").count().filter("count > 1")
    tied_keys = materialize(
        representatives.select("row_key", "group")
        .distinct()
        .join(tied_groups, "group", "left_semi")
    )
    excluded_keys = (
        members.filter("NOT kept").select("row_key").union(tied_keys.select("row_key"))
    )

    rows = pack_rows(documents, row_key=row_key())
    deduped = rows.join(
        broadcast_if_small(excluded_keys), "row_key", "left_anti"
    ).select("row")
    if not tied_keys.isEmpty():
        ties = rows.join(broadcast_if_small(tied_keys), "row_key").groupBy("group")
        deduped = deduped.union(
            ties.agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")).select(
                "row"
            )
        )
    return unpack_rows(deduped)
