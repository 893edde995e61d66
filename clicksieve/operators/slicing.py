"""Range partitioning into slices of roughly equal size, and detection of skewed keys too large for one task.

Both use a single aggregation over a bounded sample, which returns at most one value per slice and key. The
sample only affects where rows are processed; downstream results are exact regardless of its contents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.numeric import nested_literal

SLICE = "_slice"

# Target total rows sorted per task; a row counts once for each sort it goes through.
TARGET_SLICE_ROWS = 2_000_000
MIN_SLICE_ROWS = 512
MAX_SLICES = 65_536
# Hot keys exceed one slice and are split across tasks. Warm keys exceed half a slice and are cheaper to process
# unsplit, but up to this many get a dedicated task so that other keys do not add to its runtime.
MAX_WARM_KEYS = 8
SAMPLED_ROWS_PER_SLICE = 100
MAX_SAMPLED_ROWS = 1_500_000

Keys = tuple[str, ...]


def _slice_count_for_memory(sorted_row_count: int) -> int:
    return min(MAX_SLICES, math.ceil(sorted_row_count / TARGET_SLICE_ROWS))


def slice_count(df: DataFrame, row_count: int) -> int:
    """Return the number of slices needed to use every core and sort each slice in memory."""
    slices_for_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_SLICE_ROWS
    )
    return min(MAX_SLICES, max(2, slices_for_cores, _slice_count_for_memory(row_count)))


def with_binary_search(
    df: DataFrame, name: str, size: int, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add a column counting the indexes in ``range(size)`` that satisfy ``predicate``, using binary search.

    The predicate must be true up to some index and false after it. Each step is a separate projection, which keeps
    the search inside whole-stage code generation.
    """
    match_count = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for step in (1 << bit for bit in reversed(range(size.bit_length()))):
        probe = match_count + (step - 1)
        df = df.withColumn(
            name,
            match_count + F.when((probe < size) & predicate(probe), step).otherwise(0),
        )
    return df


@dataclass(frozen=True)
class SortKey:
    """An ascending composite sort key over non-null numeric or timestamp columns."""

    types: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> "SortKey":
        """Build a sort key from the ``order_by`` columns of ``df``."""
        types = dict(df.dtypes)
        return cls({name: types[name] for name in order_by})

    def column(self) -> Column:
        """Return the key as a struct. Timestamps become epoch microseconds, so keys serialize as plain numbers."""
        fields = [
            F.unix_micros(name).alias(name) if dtype == "timestamp" else name
            for name, dtype in self.types.items()
        ]
        return F.struct(*fields)

    def constants(self, keys: Sequence[tuple | None]) -> Column:
        """Return the given keys as an array literal."""
        fields = ",".join(
            f"{name}:{'bigint' if dtype == 'timestamp' else dtype}"
            for name, dtype in self.types.items()
        )
        return nested_literal(
            [key and dict(zip(self.types, key)) for key in keys],
            f"array<struct<{fields}>>",
        )

    def precedes(
        self,
        bound: Column,
        or_equals: bool = False,
        value_of: Callable[[str], Column] = F.col,
    ) -> Column:
        """Return a predicate for rows that sort before ``bound``.

        Comparing column by column avoids a per-row struct and lets Parquet skip row groups beyond a literal bound.
        """
        predicate = F.lit(or_equals)
        for name, dtype in reversed(self.types.items()):
            row_value = value_of(name)
            bound_value = (
                F.timestamp_micros(bound[name]) if dtype == "timestamp" else bound[name]
            )
            predicate = (row_value < bound_value) | (
                (row_value == bound_value) & predicate
            )
        return predicate


def _slice_bounds_sql(sorted_col: str, num_slices: int) -> str:
    """Build SQL for the boundaries that divide a sorted array into equal-length slices."""
    bounds_sql = f"transform(sequence(1L, {num_slices}L), cut -> get({sorted_col}, int(size({sorted_col}) * cut div {num_slices})))"
    return f"filter({bounds_sql}, cut -> cut IS NOT NULL)"


def _frequent_values_sql(sorted_col: str, num_slices: int) -> str:
    """Build SQL for the values that make up more than ``1 / num_slices`` of a sorted array."""
    slice_size_sql = f"int(size({sorted_col}) div {num_slices})"
    return f"array_distinct(filter({sorted_col}, (value, place) -> value = get({sorted_col}, place + {slice_size_sql})))"


@dataclass(frozen=True)
class Slicing:
    """A range partitioning: the lower bound of each slice after the first, plus the hashes of hot and warm keys.

    ``tasks`` is the target task count. It equals the slice count unless the sort key has too few distinct values.
    """

    key: SortKey
    bounds: Sequence[tuple]
    hot_hashes: Mapping[Keys, Sequence[int]] = field(default_factory=dict)
    row_count: int = 0
    tasks: int = 1
    warm_hashes: Mapping[Keys, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        key_sets: Sequence[Keys] = (),
        num_sorts: int = 1,
    ) -> "Slicing":
        """Sample ``df`` for slice boundaries on ``order_by`` and for hot keys (over one slice) in each key set.

        Each sort in a task buffers its own copy of the slice, so a higher ``num_sorts`` gives smaller slices.
        """
        row_count = df.count()
        num_slices = max(
            slice_count(df, row_count), _slice_count_for_memory(row_count * num_sorts)
        )
        sort_key = SortKey.of(df, order_by)
        key_sets = [columns for columns in key_sets if columns]
        fraction = min(
            1.0,
            min(num_slices * SAMPLED_ROWS_PER_SLICE, MAX_SAMPLED_ROWS)
            / max(row_count, 1),
        )
        sample_cols = {
            f"hashes_{i}": F.xxhash64(*columns) for i, columns in enumerate(key_sets)
        }
        skew_exprs = [
            f"({_frequent_values_sql(name, num_slices)}, {_frequent_values_sql(name, 2 * num_slices)})"
            for name in sample_cols
        ]
        summary_exprs = [_slice_bounds_sql("positions", num_slices), *skew_exprs]
        sample_cols["positions"] = sort_key.column()
        sorted_arrays = [
            F.sort_array(F.collect_list(column)).alias(name)
            for name, column in sample_cols.items()
        ]
        ((bounds, *skewed_hashes),) = (
            df.sample(fraction=fraction, seed=0)
            .agg(*sorted_arrays)
            .selectExpr(*summary_exprs)
            .collect()
        )
        hot_hashes = {
            columns: hot for columns, (hot, _) in zip(key_sets, skewed_hashes)
        }
        max_warm_keys = min(MAX_WARM_KEYS, num_slices // 4)
        warm_hashes = {
            columns: sorted(set(hot_or_warm) - set(hot))[:max_warm_keys]
            for columns, (hot, hot_or_warm) in zip(key_sets, skewed_hashes)
        }
        return cls(
            sort_key,
            list(dict.fromkeys(map(tuple, bounds))),
            hot_hashes,
            row_count,
            num_slices,
            warm_hashes,
        )

    def task_of(self, keys: Keys) -> Column:
        """Return the task index for an unsplit key. Warm keys get dedicated tasks; the rest are hash partitioned."""
        warm_hashes = self.warm_hashes[keys]
        columns_sql = ", ".join(keys)
        shared_task_sql = f"{len(warm_hashes)} + pmod(hash({columns_sql}), {self.tasks - len(warm_hashes)})"
        warm_cases_sql = " ".join(
            f"WHEN {key_hash}L THEN {task}" for task, key_hash in enumerate(warm_hashes)
        )
        return F.expr(
            f"CASE xxhash64({columns_sql}) {warm_cases_sql} ELSE {shared_task_sql} END"
            if warm_hashes
            else shared_task_sql
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based slice index."""
        bounds = self.key.constants(self.bounds)
        return with_binary_search(
            df,
            SLICE,
            len(self.bounds),
            lambda index: ~self.key.precedes(F.get(bounds, index)),
        )

    def within(self, slice_index: int) -> Column:
        """Return a predicate for rows in the given slice."""
        bounds = self.key.constants(
            [None, *self.bounds, None][slice_index : slice_index + 2]
        )
        meets_lower_bound = (
            ~self.key.precedes(bounds[0]) if slice_index > 0 else F.lit(True)
        )
        return (
            meets_lower_bound & self.key.precedes(bounds[1])
            if slice_index < len(self.bounds)
            else meets_lower_bound
        )

    def is_hot(self, keys: Keys) -> Column:
        """Return a predicate for rows whose key must be split. The empty key ``()`` (the whole table) is always hot."""
        return F.xxhash64(*keys).isin(*self.hot_hashes[keys]) if keys else F.lit(True)

    def has_hot(self, keys: Keys) -> bool:
        """Return whether any value of ``keys`` is hot and must be split."""
        return not keys or bool(self.hot_hashes[keys])
