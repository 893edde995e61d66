"""Helpers for small report tables whose size does not grow with the input data."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.numeric import nested_literal


def create_report_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records and a DDL schema, without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(records), f"array<struct<{schema}>>"))
    )


def with_report_totals(
    report_df: DataFrame, totals: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add overall or per-group aggregates to each row of a report. Not suitable for row-level data."""
    row_struct = F.struct(*[name for name in report_df.columns if name not in totals])
    aggregates = [total.alias(name) for name, total in totals.items()]
    grouped_df = report_df.groupBy(*group_cols).agg(
        F.collect_list(row_struct).alias("_lines"), *aggregates
    )
    return grouped_df.select(F.inline("_lines"), *totals)


def top_keys(
    df: DataFrame, key_col: str, value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` keys by ``value_col``, with a 1-based rank in ``rank_col``. Ties go to the smaller key."""
    top_df = df.orderBy(F.desc(value_col), key_col).limit(n)
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col(value_col), key_col, value_col))
        ).alias("lines")
    )
    ranked_df = sorted_df.select(F.posexplode("lines").alias("place", "line"))
    return ranked_df.select(
        f"line.{key_col}", (F.col("place") + 1).alias(rank_col), f"line.{value_col}"
    )
