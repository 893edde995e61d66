"""Top-k selection by finding the cutoff sort key, without sorting or shuffling the full table."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.operators.slicing import SLICE, Slicing

MAX_SORTED_ROWS = 8_000_000

_STRATUM = "_stratum"

# A row's location: (stratum, slice id, 1-based row number within that stratum and slice).
_RankLocation = tuple[int, int, int]


class RankIndex:
    """An index of row counts per slice of a total order, used to find any rank by sorting a single slice.

    ``stratum`` assigns rows to a few groups numbered from 0, such as class labels, which are ranked
    separately. Rows with a null stratum are excluded.
    """

    def __init__(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        stratum: Column | None = None,
        slicing: Slicing | None = None,
    ) -> None:
        self._order = order_cols
        self._stratum = F.lit(0) if stratum is None else stratum.cast("int")
        self._rows = df.select(self._stratum.alias(_STRATUM), *order_cols).filter(
            F.col(_STRATUM).isNotNull()
        )
        self._slicing = slicing or Slicing.sample(self._rows, order_cols)
        self._counts: dict[int, dict[int, int]] = defaultdict(dict)
        for stratum_id, slice_id, count in (
            self._slicing.number(self._rows).groupBy(_STRATUM, SLICE).count().collect()
        ):
            self._counts[stratum_id][slice_id] = count

    def size(self, stratum: int = 0) -> int:
        """Return the number of rows in a stratum."""
        return sum(self._counts[stratum].values())

    def first(self, *quotas: Mapping[int, int]) -> list[Column]:
        """Build one predicate per quota, matching the first ``quota[stratum]`` rows of each stratum."""
        cutoffs = [
            {stratum: self._locate(stratum, rank) for stratum, rank in quota.items()}
            for quota in quotas
        ]
        keys = self._keys_at(
            {location for cutoff in cutoffs for location in cutoff.values() if location}
        )
        conditions = []
        for cutoff in cutoffs:
            cutoff_keys = [
                keys.get(cutoff.get(stratum))
                for stratum in range(max(cutoff, default=0) + 1)
            ]
            cutoff_key = F.get(self._slicing.key.constants(cutoff_keys), self._stratum)
            within_quota = self._slicing.key.precedes(
                cutoff_key, or_equals=True, value_of=self._value_of
            )
            conditions.append(F.coalesce(within_quota, F.lit(False)))
        return conditions

    def _value_of(self, order_col: str) -> Column:
        """Return the expression for a sort column in the caller's DataFrame."""
        return F.col(order_col)

    def _locate(self, stratum: int, rank: int) -> _RankLocation | None:
        remaining = min(rank, self.size(stratum))
        for slice_id, count in sorted(self._counts[stratum].items()):
            if 0 < remaining <= count:
                return stratum, slice_id, remaining
            remaining -= count
        return None

    def _in_slice(self, stratum: int, slice_id: int) -> Column:
        return (F.col(_STRATUM) == stratum) & self._slicing.within(slice_id)

    def _keys_at(self, locations: set[_RankLocation]) -> dict[_RankLocation, tuple]:
        """Look up the sort key at each location. Slices too large to sort in one task are indexed recursively."""
        keys = {}
        can_split = sum(map(len, self._counts.values())) > 1
        for stratum, slice_id, row_num in locations:
            if self._counts[stratum][slice_id] > MAX_SORTED_ROWS and can_split:
                sub_index = RankIndex(
                    self._rows.filter(self._in_slice(stratum, slice_id)), self._order
                )
                location = sub_index._locate(0, row_num)
                keys[stratum, slice_id, row_num] = sub_index._keys_at({location})[
                    location
                ]
        unresolved = locations - keys.keys()
        if unresolved:
            slice_filters = {
                location[:2]: self._in_slice(*location[:2]) for location in unresolved
            }
            slice_id = F.coalesce(
                *[
                    F.when(in_slice, index)
                    for (_, index), in_slice in slice_filters.items()
                ]
            )
            row_num = F.row_number().over(
                Window.partitionBy(_STRATUM, SLICE).orderBy(*self._order)
            )
            ranked_df = self._rows.filter(
                reduce(operator.or_, slice_filters.values())
            ).withColumn(SLICE, slice_id)
            ranked_df = ranked_df.select(
                F.array(_STRATUM, SLICE, row_num).alias("address"),
                self._slicing.key.column(),
            )
            is_target = reduce(
                operator.or_,
                (F.col("address") == F.lit(list(location)) for location in unresolved),
            )
            keys.update(
                {
                    tuple(location): tuple(key)
                    for location, key in ranked_df.filter(is_target).collect()
                }
            )
        return keys


def take_first_rows(df: DataFrame, order_cols: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows of a total order. Unlike ``orderBy().limit()``, the result stays distributed."""
    (within_limit,) = RankIndex(df, order_cols).first({0: count})
    return df.filter(within_limit)
