"""Incremental click statistics over multiple grouping keys, using one state table and no per-key joins."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.features import IP_ANCHORS
from clicksieve.operators.group_stats import (
    Aggregation,
    GroupStat,
    WindowFrame,
    running_count,
)
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.sources.scratch import materialize, materialize_result
from clicksieve.sources.tables import require_columns

CLICK_WEIGHT = "tallied_clicks"

# Above this many tallies per new click, it is worth compacting those of IPs absent from the batch before windowing.
MAX_TALLIES_PER_CLICK = 8

_UNWEIGHTED_STAT_KINDS = (
    (Aggregation.DISTINCT, WindowFrame.SO_FAR),
    (Aggregation.LAST, WindowFrame.EARLIER),
)


def _to_weighted_stat(stat: GroupStat) -> GroupStat:
    if stat == running_count(stat.name, stat.keys):
        return replace(stat, value=CLICK_WEIGHT)
    if (stat.fold, stat.span) not in _UNWEIGHTED_STAT_KINDS:
        raise ValueError(
            f"{stat.name} is neither a running count, a running distinct count nor a previous value"
        )
    return stat


class Tallies:
    """Running counts, distinct counts and lag values of non-null columns, over ordered batches of clicks.

    A *tally* is a state row aggregating the clicks that share all key columns: it holds their count and the sort key
    and values of the latest one. Each tally belongs to exactly one group of each statistic, so tallies can be unioned
    into the next batch's windows as weighted clicks, with no more shuffles of the batch than a stateless run needs.
    """

    def __init__(self, stats: Iterable[GroupStat], order_by: Sequence[str]) -> None:
        self._stats = list(map(_to_weighted_stat, stats))
        self._order = order_by
        key_sets = [
            stat.sighting().keys if stat.fold is Aggregation.DISTINCT else stat.keys
            for stat in self._stats
        ]
        # Put ip first because Spark sorts fastest on the leading column.
        self._keys = [
            "ip",
            *sorted({key for keys in key_sets for key in keys} - {"ip"}),
        ]
        cross_ip_key_sets = [
            keys for stat, keys in zip(self._stats, key_sets) if "ip" not in stat.keys
        ]
        self._shared_keys = sorted({key for keys in cross_ip_key_sets for key in keys})
        lag_cols = [stat.value for stat in self._stats if stat.fold is Aggregation.LAST]
        self._columns = list(dict.fromkeys([*order_by, *lag_cols, *self._keys]))

    def of(self, batch_df: DataFrame, state_df: DataFrame | None = None) -> DataFrame:
        """Aggregate a batch into tallies, merging in the previous tallies from ``state_df`` if given."""
        weighted_df = batch_df.select(
            *self._columns, F.lit(1).cast("bigint").alias(CLICK_WEIGHT)
        )
        return self._merged(
            weighted_df if state_df is None else weighted_df.unionByName(state_df),
            self._keys,
        )

    def continued(
        self,
        batch_df: DataFrame,
        state_df: DataFrame | None,
        batch_stats: Sequence[GroupStat] = (),
    ) -> DataFrame:
        """Add the statistics to a materialized batch, resuming from the materialized tallies of all earlier clicks.

        The batch-local ``batch_stats`` reuse the same shuffles. They must group by a key that tallies do not have.
        """
        df = batch_df.withColumn(CLICK_WEIGHT, F.lit(1).cast("bigint"))
        stats = [*self._stats, *batch_stats]
        df = df.withColumn("_is_new", F.lit(True))
        if state_df is not None:
            require_columns(
                state_df, [*self._columns, CLICK_WEIGHT], "the table of counters"
            )
            if state_df.count() > MAX_TALLIES_PER_CLICK * batch_df.count():
                state_df = materialize_result(
                    batch_df.sparkSession, lambda: self._narrowed(state_df, batch_df)
                )
            df = df.unionByName(state_df, allowMissingColumns=True)
        output_filter = None if state_df is None else F.col("_is_new")
        stats_df = with_group_stats(
            df, stats, self._order, IP_ANCHORS, is_wanted=output_filter
        )
        return stats_df.select(*batch_df.columns, *[stat.name for stat in stats])

    def _merged(self, state_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_cols = [name for name in self._columns if name not in keys]
        latest = F.max(F.struct(*dict.fromkeys([*self._order, *value_cols]))).alias(
            "last"
        )
        merged_df = (
            state_df.groupBy(*keys)
            .agg(F.sum(CLICK_WEIGHT).alias(CLICK_WEIGHT), latest)
            .filter(F.isnotnull(CLICK_WEIGHT))
        )
        return merged_df.select(
            *keys, *[f"last.{name}" for name in value_cols], CLICK_WEIGHT
        )

    def _narrowed(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Roll up the tallies of IPs absent from the batch to the cross-IP groups, the only groups they affect."""
        batch_ips_df = materialize(batch_df.select("ip").distinct()).withColumn(
            "_is_present", F.lit(True)
        )
        flagged_df = lookup_join(state_df, batch_ips_df, ["ip"], self._order)
        compacted_df = self._merged(
            flagged_df.filter("_is_present IS NULL"), self._shared_keys
        )
        return (
            flagged_df.filter("_is_present")
            .drop("_is_present")
            .unionByName(compacted_df)
        )
