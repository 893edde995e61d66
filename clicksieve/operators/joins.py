"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.concurrency import map_concurrently
from clicksieve.operators.slicing import Keys, Slicing

# A numeric table with at most this many values takes a few tens of megabytes as a hash table.
MAX_BROADCAST_VALUES = 4_000_000

_SALT = "_salt"


def fits_broadcast(row_count: int, column_count: int) -> bool:
    """Return whether a table of fixed-width values is small enough to broadcast."""
    return row_count * column_count <= MAX_BROADCAST_VALUES


def _join_with_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, slicing: Slicing, how: str
) -> DataFrame:
    """Salt hot keys to spread the join across all tasks, replicating only their lookup rows for each salt."""
    num_salts = F.when(slicing.is_hot(keys), slicing.tasks).otherwise(1)
    salted_df = df.withColumn(_SALT, F.pmod(F.hash(slicing.key.column()), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT], how).drop(_SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str,
) -> DataFrame:
    """Force the salted shuffle join of :func:`lookup_join`, for a table whose row count does not bound its size."""
    return _join_with_salt(
        df, lookup_df, tuple(keys), Slicing.sample(df, row_id, [tuple(keys)]), how
    )


def lookup_joins(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to several lookup tables, each given with its join keys and unique on them.

    Both sides are counted first, so they should be materialized. A small lookup table is broadcast. If only ``df`` is
    small, as in a micro-batch, a semi join on its keys first filters the lookup table, which is then never shuffled.
    If both sides are large, the rows of hot keys are salted by their numeric ``row_id``.
    """
    row_counts = map_concurrently(
        df.sparkSession, lambda lookup: lookup[0].count(), lookups
    )
    result, slicing = df, None
    for (lookup_df, keys), row_count in zip(lookups, row_counts):
        if not fits_broadcast(row_count, len(lookup_df.columns)):
            slicing = slicing or Slicing.sample(
                df, row_id, [tuple(columns) for _, columns in lookups]
            )
            if not fits_broadcast(slicing.row_count, len(lookup_df.columns)):
                result = _join_with_salt(result, lookup_df, tuple(keys), slicing, how)
                continue
            lookup_df = lookup_df.join(
                F.broadcast(df.select(*keys).distinct()), list(keys), "left_semi"
            )
        result = result.join(F.broadcast(lookup_df), list(keys), how)
    return result


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a single lookup table; see :func:`lookup_joins`."""
    return lookup_joins(df, [(lookup_df, keys)], row_id, how)
