"""Chronological train, validation and test splits, so that models are evaluated on later traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import CLICK_ORDER, EVENT_TIME
from clicksieve.functions.numeric import nested_literal
from clicksieve.functions.time import utc_date
from clicksieve.operators.ranking import RankIndex
from clicksieve.operators.slicing import Slicing, with_binary_search

TRAIN_END_PCT = 70
VAL_END_PCT = 85


def compute_split_boundaries(click_count: int) -> tuple[int, int]:
    """Return the cumulative click counts at the end of the train and validation splits."""
    return click_count * TRAIN_END_PCT // 100, click_count * VAL_END_PCT // 100


def _split_name(in_train: Column, in_train_or_val: Column) -> Column:
    return F.when(in_train, "train").when(in_train_or_val, "val").otherwise("test")


def split_by_position(position: Column, click_count: int) -> Column:
    """Assign a split from a click's one-based chronological position among ``click_count`` clicks."""
    return _split_name(
        *[position <= end for end in compute_split_boundaries(click_count)]
    )


def positional_split(clicks: DataFrame, slicing: Slicing | None = None) -> Column:
    """Assign splits by comparing each click with the last train and validation clicks, without shuffling rows."""
    index = RankIndex(clicks, CLICK_ORDER, slicing=slicing)
    return _split_name(
        *index.first(*[{0: end} for end in compute_split_boundaries(index.size())])
    )


def with_calendar_split(clicks: DataFrame) -> DataFrame:
    """Add ``click_date``, its one-based rank ``date_no``, and ``split`` (last date: test; previous date: validation).

    The number of distinct dates is small, so they are collected into an array literal.
    """
    dated_df = clicks.withColumn("click_date", utc_date(EVENT_TIME))
    epoch_day = F.unix_date("click_date")
    days = sorted(row[0] for row in dated_df.select(epoch_day).distinct().collect())
    days_array = nested_literal(days, "array<int>")
    ranked_df = with_binary_search(
        dated_df,
        "date_no",
        len(days),
        lambda index: F.get(days_array, index) <= epoch_day,
    )
    return ranked_df.withColumn(
        "split",
        _split_name(F.col("date_no") < len(days) - 1, F.col("date_no") < len(days)),
    )
