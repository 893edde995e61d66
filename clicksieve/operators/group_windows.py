"""Window functions that stay exact and parallel under heavy data skew.

A plain ``Window.partitionBy("ip")`` sends all rows of a gateway IP, and ``partitionBy("device")`` half the log, to
one task. This module range-partitions such groups by sort order into *slices* instead:

1. The rows of hot keys are pre-aggregated into partial aggregates, one per group and slice.
2. A small window over the partial aggregates computes what each slice needs from the group's other slices: the
   running count, the last timestamp, and so on.
3. That state is shuffled with the data as one *carry-over row*, which sorts first in its group and slice. An ordinary
   window within the slice then yields the value for the whole group, with no join.

All statistics whose keys contain the same *anchor* (shuffle key) share one shuffle. With the anchor ``("ip",)`` only
hot IPs are sliced; the anchor ``()`` slices the whole table and so supports any grouping keys.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.concurrency import map_concurrently
from clicksieve.operators.group_stats import Aggregation, GroupStat, WindowFrame
from clicksieve.operators.joins import fits_broadcast
from clicksieve.operators.slicing import SLICE, Keys, Slicing
from clicksieve.sources.scratch import materialize

WHOLE_TABLE: Keys = ()
GROUPING = "_grouping"

_SUBPARTITION = "_piece"
_CARRY_OVER = "_carried"


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _window_spec_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)}" + (
        f" ORDER BY {', '.join(order_by)}" if order_by else ""
    )


class GroupingSets:
    """Aggregates statistics with different grouping keys into one table using grouping sets."""

    def __init__(self, stats: Sequence[GroupStat], order_by: Sequence[str]) -> None:
        self._stats = stats
        self._order = order_by
        self.key_sets = sorted(
            {stat.keys for stat in stats}, key=lambda keys: (-len(keys), keys)
        )
        self.key_columns = sorted({column for keys in self.key_sets for column in keys})
        #: The columns that identify a group: its grouping id and all keys, which are null outside its grouping set.
        self.columns = [GROUPING, *self.key_columns]

    def number(self, keys: Keys) -> int:
        """Return Spark's ``grouping_id()`` value for a grouping set."""
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(self.key_columns))
            if column not in keys
        )

    def fold(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate each statistic over all rows of its group, one row per group; distinct counts are left null.

        Selecting a row by a multi-column sort key forces a sort-based aggregation, so the grouping sets that need it
        are aggregated separately from those that can use hash aggregation.
        """
        inputs = _with_sql_columns(df, {stat.name: stat.value for stat in self._stats})
        sorted_sets = sorted(
            {stat.keys for stat in self._stats if self._needs_sort(stat)}
        )
        hashed_sets = [keys for keys in self.key_sets if keys not in sorted_sets]
        return _union_by_name(
            self._fold_sets(inputs, sets, extra_keys)
            for sets in (hashed_sets, sorted_sets)
            if sets
        )

    def _needs_sort(self, stat: GroupStat) -> bool:
        return (
            stat.fold in (Aggregation.FIRST, Aggregation.LAST)
            and len(self._order) > 1
            and stat.value != self._order[0]
        )

    def _fold_sets(
        self, inputs: DataFrame, key_sets: Sequence[Keys], extra_keys: Sequence[str]
    ) -> DataFrame:
        grouping_id = "grouping_id()" if self.key_columns else "0L"
        aggregates = [f"{grouping_id} AS {GROUPING}"]
        for stat in self._stats:
            if stat.fold is Aggregation.DISTINCT:
                aggregates.append(f"bigint(NULL) AS {stat.name}")
            elif stat.keys in key_sets:
                sort_key = (
                    f"struct({', '.join(self._order)})"
                    if self._needs_sort(stat)
                    else self._order[0]
                )
                agg_sql = stat.fold.aggregate(stat.name, sort_key)
                aggregates.append(
                    f"if({grouping_id} = {self.number(stat.keys)}, {agg_sql}, NULL) AS {stat.name}"
                )
        if not self.key_columns:
            return inputs.groupBy(*extra_keys).agg(*map(F.expr, aggregates))
        grouped = inputs.groupingSets(
            [[*extra_keys, *keys] for keys in key_sets], *extra_keys, *self.key_columns
        )
        return grouped.agg(*map(F.expr, aggregates))


class _SharedShuffle:
    """Computes all statistics of one anchor with a single shuffle of the rows."""

    def __init__(
        self, stats: Sequence[GroupStat], order_by: Sequence[str], anchor: Keys
    ) -> None:
        self.anchor = anchor
        self._order = order_by
        self._distinct = [stat for stat in stats if stat.fold is Aggregation.DISTINCT]
        self.stats = [*stats, *[stat.sighting() for stat in self._distinct]]
        self._groupings = GroupingSets(self.stats, order_by)
        self.sorts = len(self._groupings.key_sets)

    def carried_rows(self, hot_df: DataFrame) -> DataFrame:
        """Build one carry-over row per hot group and slice, with the other slices' contribution to each statistic."""
        partials = self._groupings.fold(hot_df, SLICE)
        partials = self._from_other_slices(
            partials, [stat for stat in self.stats if stat not in self._distinct]
        )
        if self._distinct:
            partials = self._from_other_slices(
                self._count_first_sightings(partials), self._distinct
            )
        carry_over = (
            f"struct({', '.join(stat.name for stat in self.stats)}) AS {_CARRY_OVER}"
        )
        return partials.selectExpr(
            *self._groupings.key_columns, f"{SLICE} AS {_SUBPARTITION}", carry_over
        )

    def _from_other_slices(
        self, partials: DataFrame, stats: Iterable[GroupStat]
    ) -> DataFrame:
        window = _window_spec_sql(self._groupings.columns, [SLICE])
        carry_overs = {}
        for stat in stats:
            expr = stat.fold.over(
                WindowFrame.EARLIER if stat.span is WindowFrame.SO_FAR else stat.span,
                stat.name,
                window,
            )
            carry_overs[stat.name] = (
                f"{expr} - coalesce({stat.name}, 0)"
                if stat.span is WindowFrame.WHOLE
                else expr
            )
        return _with_sql_columns(partials, carry_overs)

    def _count_first_sightings(self, partials: DataFrame) -> DataFrame:
        """Count the values that first occur in each group and slice, as its partial distinct count."""
        groupings = self._groupings
        tags = ["0"]
        cases = {
            name: f"WHEN 0 THEN {name}"
            for name in (*groupings.columns, *[stat.name for stat in self.stats])
        }
        for tag, stat in enumerate(self._distinct, start=1):
            occurrence = stat.sighting()
            is_first = f"{GROUPING} = {groupings.number(occurrence.keys)} AND {occurrence.name} IS NULL"
            tags.append(f"if({is_first} AND {stat.value} IS NOT NULL, {tag}, NULL)")
            row_values = {
                GROUPING: groupings.number(stat.keys),
                stat.name: 1,
                **{key: key for key in stat.keys},
            }
            for name, value in row_values.items():
                cases[name] += f" WHEN {tag} THEN {value}"
        exploded = partials.selectExpr(
            "*", f"explode(array({', '.join(tags)})) AS _report"
        ).filter("_report >= 0")
        projected = exploded.selectExpr(
            SLICE,
            *[f"CASE _report {case} END AS {name}" for name, case in cases.items()],
        )
        aggregates = [
            f"{'sum' if stat in self._distinct else 'max'}({stat.name}) AS {stat.name}"
            for stat in self.stats
        ]
        return projected.groupBy(*groupings.columns, SLICE).agg(
            *map(F.expr, aggregates)
        )

    def apply(
        self, df: DataFrame, slicing: Slicing, carry_over_df: DataFrame | None
    ) -> DataFrame:
        """Shuffle the data together with the carry-over rows, and evaluate the windows within each subpartition.

        A subpartition is one slice of the hot keys plus an equal share of the other keys.
        """
        is_sliced = carry_over_df is not None
        subpartition = slicing.task_of(self.anchor) if self.anchor else None
        if is_sliced:
            subpartition = F.when(slicing.is_hot(self.anchor), F.col(SLICE)).otherwise(
                subpartition
            )
        df = df.withColumn(_SUBPARTITION, subpartition)
        df = (_union_by_name([df, carry_over_df]) if is_sliced else df).repartitionById(
            slicing.tasks, _SUBPARTITION
        )
        window_exprs = {}
        for keys in self._groupings.key_sets:
            stats = [stat for stat in self.stats if stat.keys == keys]
            if any(stat in self._distinct for stat in stats):
                # A distinct count depends on the row numbers of a longer key set, so add those columns first.
                df = _with_sql_columns(df, window_exprs)
                window_exprs = {}
            # Spark sorts fastest on the first column, so the subpartition id, constant within a task, goes last.
            partition_by = [
                *self.anchor,
                *[key for key in keys if key not in self.anchor],
                _SUBPARTITION,
            ]
            window = _window_spec_sql(
                partition_by,
                (
                    ()
                    if all(stat.span is WindowFrame.WHOLE for stat in stats)
                    else self._order
                ),
            )
            window_exprs |= {
                stat.name: self._within_piece(stat, window, is_sliced) for stat in stats
            }
        df = _with_sql_columns(df, window_exprs)
        df = df.filter(f"{_CARRY_OVER} IS NULL") if is_sliced else df
        return df.drop(
            _SUBPARTITION,
            _CARRY_OVER,
            *[stat.sighting().name for stat in self._distinct],
        )

    @staticmethod
    def _within_piece(stat: GroupStat, window: str, is_sliced: bool) -> str:
        """Return the statistic's window SQL. Carry-over rows have null sort keys, so they sort first in the window."""
        expr = stat.value
        carry_over = f"{_CARRY_OVER}.{stat.name}"
        if stat.fold is Aggregation.DISTINCT:
            expr = f"bigint({stat.sighting().name} = 1 AND {stat.value} IS NOT NULL)"
        if not is_sliced:
            return stat.fold.over(stat.span, expr, window)
        if stat.span is WindowFrame.LATER:
            next_slice_value = Aggregation.LAST.over(
                WindowFrame.SO_FAR, carry_over, window
            )
            return f"coalesce({stat.fold.over(stat.span, expr, window)}, {next_slice_value})"
        return stat.fold.over(
            stat.span, f"if({_CARRY_OVER} IS NULL, {expr}, {carry_over})", window
        )


def _common_keys(stats: Iterable[GroupStat]) -> Keys:
    return tuple(sorted(set.intersection(*[set(stat.keys) for stat in stats])))


def _assign_anchors(
    stats: Iterable[GroupStat], anchors: Sequence[Keys]
) -> tuple[dict[Keys, list], list[GroupStat]]:
    """Return the statistics grouped by anchor, and the unanchored ones whose groups need only totals."""
    by_anchor: dict[Keys, list[GroupStat]] = defaultdict(list)
    for stat in dict.fromkeys(stats):
        by_anchor[
            next(
                (anchor for anchor in anchors if set(anchor) <= set(stat.keys)),
                WHOLE_TABLE,
            )
        ].append(stat)
    unanchored = by_anchor.pop(WHOLE_TABLE, [])
    window_key_sets = {
        stat.keys
        for stat in unanchored
        if stat.span is not WindowFrame.WHOLE or not stat.keys
    }
    if window_key_sets:
        window_stats = [stat for stat in unanchored if stat.keys in window_key_sets]
        by_anchor[_common_keys(window_stats)] = window_stats
    return by_anchor, [stat for stat in unanchored if stat.keys not in window_key_sets]


def _compute_broadcastable_totals(
    df: DataFrame, stats: Sequence[GroupStat]
) -> dict[Keys, DataFrame]:
    """Aggregate the totals of each key set, and return the tables that are small enough to broadcast."""

    def aggregate_totals(keys: Keys) -> DataFrame | None:
        aggregates = [
            (F.count_distinct if stat.fold is Aggregation.DISTINCT else F.sum)(
                F.expr(stat.value)
            ).alias(stat.name)
            for stat in stats
            if stat.keys == keys
        ]
        totals_df = materialize(
            df.groupBy(*[F.col(key).alias(f"_by_{key}") for key in keys]).agg(
                *aggregates
            )
        )
        return (
            totals_df
            if fits_broadcast(totals_df.count(), len(totals_df.columns))
            else None
        )

    key_sets = sorted({stat.keys for stat in stats})
    tables = map_concurrently(df.sparkSession, aggregate_totals, key_sets)
    return {keys: table for keys, table in zip(key_sets, tables) if table is not None}


def _choose_slicing(
    df: DataFrame,
    by_anchor: Mapping[Keys, Sequence[GroupStat]],
    order_by: Sequence[str],
) -> Slicing:
    """Choose slices small enough for the shuffle with the most sorts per task."""
    sort_counts = [
        _SharedShuffle(anchor_stats, order_by, anchor).sorts
        for anchor, anchor_stats in by_anchor.items()
    ]
    return Slicing.sample(df, order_by, list(by_anchor), max(sort_counts, default=1))


def sample_slicing(
    df: DataFrame,
    stats: Iterable[GroupStat],
    order_by: Sequence[str],
    anchors: Sequence[Keys] = (),
) -> Slicing:
    """Compute the slicing that :func:`with_group_stats` needs, so that callers can reuse it."""
    return _choose_slicing(df, _assign_anchors(stats, anchors)[0], order_by)


def with_group_stats(
    df: DataFrame,
    stats: Iterable[GroupStat],
    order_by: Sequence[str],
    anchors: Sequence[Keys] = (),
    slicing: Slicing | None = None,
    is_wanted: Column | None = None,
) -> DataFrame:
    """Add one column per statistic, with at most one shuffle of the rows per anchor.

    ``order_by`` names non-null numeric or timestamp columns that define a total order in each group. Each statistic
    uses the first anchor contained in its keys; good anchors are high-cardinality keys with small groups. The rest
    share one more shuffle on their common keys, except low-cardinality totals, which are aggregated, counted and
    broadcast. ``df`` is scanned more than once, so materialize it first if it is expensive.

    ``is_wanted`` filters the output, but all rows still contribute to the statistics. For whole-table windows, slices
    before the first matching row are pruned and contribute only through carry-over rows.
    """
    by_anchor, totals = _assign_anchors(stats, anchors)
    broadcast_totals = _compute_broadcastable_totals(df, totals)
    if large_totals := [stat for stat in totals if stat.keys not in broadcast_totals]:
        # Shuffling on their own keys slices only the hot groups, but a supplied slicing has not sampled those keys.
        by_anchor[
            (
                WHOLE_TABLE
                if slicing or WHOLE_TABLE in by_anchor
                else _common_keys(large_totals)
            )
        ] += large_totals
    shuffles = [
        _SharedShuffle(assigned, order_by, anchor)
        for anchor, assigned in by_anchor.items()
        if assigned
    ]

    result = df
    if shuffles:
        slicing = slicing or _choose_slicing(df, by_anchor, order_by)
        skewed = [shuffle for shuffle in shuffles if slicing.has_hot(shuffle.anchor)]
        result = slicing.number(df) if skewed else df
        carry_over = {
            shuffle: shuffle.carried_rows(result.filter(slicing.is_hot(shuffle.anchor)))
            for shuffle in skewed
        }
        # Each shuffle has to move the columns added by earlier ones, so the one that adds the most runs last,
        # unless another can prune rows.
        shuffles.sort(
            key=lambda shuffle: (
                is_wanted is not None and not shuffle.anchor,
                len(shuffle.stats),
            )
        )
        for shuffle in shuffles:
            if is_wanted is not None and not shuffle.anchor:
                (first_slice,) = (
                    slicing.number(df.filter(is_wanted)).agg(F.min(SLICE)).first()
                )
                result = result.filter(F.col(SLICE) >= (first_slice or 0))
            result = shuffle.apply(result, slicing, carry_over.get(shuffle))
    for keys, totals_df in broadcast_totals.items():
        join_condition = [F.col(key).eqNullSafe(F.col(f"_by_{key}")) for key in keys]
        result = result.join(F.broadcast(totals_df), join_condition, "left").drop(
            *[f"_by_{key}" for key in keys]
        )
    return (result if is_wanted is None else result.filter(is_wanted)).drop(SLICE)
