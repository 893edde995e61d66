"""Specifications of per-group window statistics, which :mod:`.group_windows` computes."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from clicksieve.operators.slicing import Keys


class WindowFrame(Enum):
    """The SQL window frame over which a statistic is computed."""

    WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    LATER = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"


class Aggregation(Enum):
    """The aggregate function applied to the values in a window frame."""

    SUM = auto()
    DISTINCT = auto()
    MAX = auto()
    FIRST = auto()
    LAST = auto()

    def aggregate(self, expr: str, sort_key: str) -> str:
        """Return SQL that aggregates ``expr`` over a group ordered by ``sort_key``. DISTINCT sums first occurrences."""
        if self in (Aggregation.FIRST, Aggregation.LAST):
            return f"{'min_by' if self is Aggregation.FIRST else 'max_by'}({expr}, if({expr} IS NULL, NULL, {sort_key}))"
        return f"max({expr})" if self is Aggregation.MAX else f"sum({expr})"

    def over(self, frame: WindowFrame, expr: str, window: str) -> str:
        """Return SQL that aggregates ``expr`` over a frame of the given window."""
        if self is Aggregation.FIRST:
            return f"lead({expr}) OVER ({window})"
        agg_sql = {
            Aggregation.LAST: f"last({expr}, true)",
            Aggregation.MAX: f"max({expr})",
        }.get(self, f"sum({expr})")
        return f"{agg_sql} OVER ({window} {frame.value})"


@dataclass(frozen=True)
class GroupStat:
    """Column ``name``: aggregate ``fold`` of SQL expression ``value`` over frame ``span``, partitioned by ``keys``."""

    name: str
    keys: Keys
    fold: Aggregation
    span: WindowFrame
    value: str

    def sighting(self) -> "GroupStat":
        """Define the row number per group and value. A distinct count is the number of rows where it is 1."""
        return running_count(f"_sighting_{self.name}", (*self.keys, self.value))


def _make_stat(
    name: str,
    keys: Sequence[str],
    aggregation: Aggregation,
    frame: WindowFrame,
    expr: str,
) -> GroupStat:
    return GroupStat(name, tuple(sorted(set(keys))), aggregation, frame, expr)


def group_sum(name: str, keys: Sequence[str], expr: str) -> GroupStat:
    """Define the sum over the whole group."""
    return _make_stat(name, keys, Aggregation.SUM, WindowFrame.WHOLE, expr)


def running_sum(name: str, keys: Sequence[str], expr: str) -> GroupStat:
    """Define the cumulative sum up to and including the current row."""
    return _make_stat(name, keys, Aggregation.SUM, WindowFrame.SO_FAR, expr)


def group_count(name: str, keys: Sequence[str]) -> GroupStat:
    """Define the row count of the group."""
    return group_sum(name, keys, "1L")


def running_count(name: str, keys: Sequence[str]) -> GroupStat:
    """Define the 1-based row number within the group."""
    return running_sum(name, keys, "1L")


def group_distinct(name: str, keys: Sequence[str], column: str) -> GroupStat:
    """Define the exact count of distinct non-null values of a column in the whole group."""
    return _make_stat(name, keys, Aggregation.DISTINCT, WindowFrame.WHOLE, column)


def running_distinct(name: str, keys: Sequence[str], column: str) -> GroupStat:
    """Define the exact count of distinct non-null values of a column up to and including the current row."""
    return _make_stat(name, keys, Aggregation.DISTINCT, WindowFrame.SO_FAR, column)


def preceding_max(name: str, keys: Sequence[str], expr: str) -> GroupStat:
    """Define the maximum over the group's preceding rows."""
    return _make_stat(name, keys, Aggregation.MAX, WindowFrame.EARLIER, expr)


def previous_value(name: str, keys: Sequence[str], expr: str) -> GroupStat:
    """Define the last non-null value among the group's preceding rows."""
    return _make_stat(name, keys, Aggregation.LAST, WindowFrame.EARLIER, expr)


def next_value(name: str, keys: Sequence[str], expr: str) -> GroupStat:
    """Define the value of the group's next row (``lead``). ``expr`` must never be null."""
    return _make_stat(name, keys, Aggregation.FIRST, WindowFrame.LATER, expr)
