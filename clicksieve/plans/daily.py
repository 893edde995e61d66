"""Incremental daily loads of the feature table and click graph, without reading or rewriting earlier partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    CLICK_ORDER,
    EVENT_TIME,
    ID_COLUMNS,
    LABEL,
)
from clicksieve.functions.time import utc_date
from clicksieve.operators import features
from clicksieve.operators.graph import CHAIN_GRAPH
from clicksieve.operators.tallies import Tallies
from clicksieve.operators.validation import RAW_CLICK_RULES
from clicksieve.plans.inputs import materialize_clicks
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize, scratch_scope, shuffles_freed
from clicksieve.sources.tables import read_as

DATE = "click_date"
FEATURES = "features"
EDGES = "edges"
COUNTERS = "counters"
REJECTED = "rejected"

_LINK_RELATIONS = {
    f"prev_by_{relation.name}": relation for relation in CHAIN_GRAPH.relations
}
_FEATURE_COLUMNS = (
    "click_id",
    DATE,
    *ID_COLUMNS,
    LABEL,
    EVENT_TIME,
    *BEHAVIOR_FEATURES,
    *_LINK_RELATIONS,
)
_FEATURE_TYPES = {
    **features.FEATURE_TABLE_TYPES,
    **dict.fromkeys(_LINK_RELATIONS, "bigint"),
    DATE: "date",
}
_TABLE_SCHEMAS = {
    FEATURES: {name: _FEATURE_TYPES[name] for name in _FEATURE_COLUMNS},
    EDGES: {"src": "bigint", "dst": "bigint", "relation": "string", DATE: "date"},
}
_INCREMENTAL_STATS = Tallies(
    [
        *features.count_stats(features.Counting.POINT_IN_TIME),
        *features.lookback_stats(),
        *CHAIN_GRAPH.edge_stats(),
    ],
    CLICK_ORDER,
)


def _get_schema_ddl(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in _TABLE_SCHEMAS[table].items()
    )


class ClosedDateError(ValueError):
    """Raised when a batch contains late-arriving clicks dated on or before the last committed date."""


class DailyFeatures:
    """Point-in-time ``features`` and chain ``edges`` in one folder, both partitioned by UTC ``click_date``.

    A state snapshot under ``counters`` holds each group's counts, distinct values and latest click, so the output
    matches a full recompute over the whole log. Only ``next_click_delta`` differs: committed partitions are immutable,
    so its lookahead stops at midnight. Each edge is partitioned by the date of its later click.

    A batch is committed when its dates are recorded in the ``deliveries`` journal, which is the final step. Until
    then it can safely be retried. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._deliveries = files.Journal(spark, files.join(folder, "deliveries"))

    def dates(self) -> list[date]:
        """Return the committed dates, oldest first."""
        return [date.fromisoformat(day) for day in self._deliveries.last() or []]

    @scratch_scope()
    def append(self, raw_df: DataFrame) -> list[date]:
        """Ingest a batch of complete days from the raw log and return the newly added dates.

        Invalid rows are quarantined in ``rejected``. Already ingested clicks are skipped. Any other click on or before
        the last committed date raises :class:`ClosedDateError` before anything is written.
        """
        committed_dates = self.dates()
        clicks = materialize_clicks(raw_df).withColumn(DATE, utc_date(EVENT_TIME))
        batch_dates = sorted(day for (day,) in clicks.select(DATE).distinct().collect())
        closed_dates = [
            day for day in batch_dates if committed_dates and day <= committed_dates[-1]
        ]
        if closed_dates:
            self._refuse_new_clicks(clicks, closed_dates, committed_dates[-1])
        self._set_aside(materialize(RAW_CLICK_RULES.rejected(raw_df)))
        if new_dates := batch_dates[len(closed_dates) :]:
            self._extend(
                clicks.filter(F.col(DATE) >= new_dates[0]),
                committed_dates[-1] if committed_dates else None,
                new_dates,
            )
            self._deliveries.append([*committed_dates, *new_dates])
        return new_dates

    def features(self, dates: Collection[date] | DataFrame | None = None) -> DataFrame:
        """Read features for all dates, the listed dates or a DataFrame's ``click_date``, pruning other partitions."""
        return self._read(FEATURES, dates)

    def edges(self, dates: Collection[date] | DataFrame | None = None) -> DataFrame:
        """Read the multigraph edges added on the given dates, selected as in :meth:`features`."""
        return self._read(EDGES, dates)

    def _scan(self, table: str) -> DataFrame:
        return self._spark.read.schema(_get_schema_ddl(table)).parquet(
            files.join(self._folder, table)
        )

    def _read(
        self, table: str, dates: Collection[date] | DataFrame | None
    ) -> DataFrame:
        if not (committed_dates := self.dates()):
            return self._spark.createDataFrame([], _get_schema_ddl(table))
        is_committed = F.col(DATE).isin(committed_dates)
        df = self._scan(table).filter(is_committed)
        if isinstance(dates, DataFrame):
            # The filter bounds the broadcast size, and dynamic partition pruning requires a filter on this side.
            df = df.join(
                F.broadcast(dates.select(DATE).filter(is_committed).distinct()),
                DATE,
                "left_semi",
            )
        elif dates is not None:
            df = df.filter(F.col(DATE).isin(list(dates)))
        return df.select(*_TABLE_SCHEMAS[table])

    def _refuse_new_clicks(
        self, clicks: DataFrame, closed_dates: list[date], last_committed: date
    ) -> None:
        late_df = clicks.filter(F.col(DATE) <= last_committed).join(
            self.features(closed_dates), ["click_id", DATE], "left_anti"
        )
        count, first_date = late_df.agg(F.count("*"), F.min(DATE)).first()
        if count:
            raise ClosedDateError(
                f"dates through {last_committed} are closed, but {count} new clicks begin on {first_date}"
            )

    def _set_aside(self, rejected_df: DataFrame) -> None:
        """Quarantine invalid rows under a path derived from their click IDs, so that retries are idempotent."""
        count, digest = rejected_df.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("click_id")))
        ).first()
        path = files.join(self._folder, REJECTED, f"delivery={count}-{digest}")
        if count and not files.exists(self._spark, files.join(path, "_SUCCESS")):
            files.write_table(rejected_df, path)

    def _counters(self, snapshot_date: date) -> str:
        return files.join(self._folder, COUNTERS, f"through={snapshot_date}")

    def _extend(
        self, clicks: DataFrame, last_committed: date | None, new_dates: list[date]
    ) -> None:
        clicks = features.with_calendar_features(clicks)
        state_df = (
            self._spark.read.parquet(self._counters(last_committed))
            if last_committed
            else None
        )
        stats_df = _INCREMENTAL_STATS.continued(
            clicks, state_df, [features.next_click_stat(within=[DATE])]
        )
        link_cols = {
            name: relation.earlier() for name, relation in _LINK_RELATIONS.items()
        }
        features_df = stats_df.withColumns(
            {
                **features.lookback_features(),
                **features.lookahead_features(),
                **link_cols,
            }
        )
        with shuffles_freed(self._spark):
            files.write_table(
                _INCREMENTAL_STATS.of(clicks, state_df), self._counters(new_dates[-1])
            )
            self._write_dates(FEATURES, features_df)
        written_df = self._scan(FEATURES).filter(F.col(DATE).isin(new_dates))
        predecessor_cols = {
            stat.name: F.col(name)
            for stat, name in zip(
                CHAIN_GRAPH.edge_stats(), _LINK_RELATIONS, strict=True
            )
        }
        self._write_dates(
            EDGES, CHAIN_GRAPH.edges(written_df.withColumns(predecessor_cols), DATE)
        )

    def _write_dates(self, table: str, df: DataFrame) -> None:
        files.overwrite_partitions(
            df.select(*_TABLE_SCHEMAS[table]), files.join(self._folder, table), DATE
        )


def run_daily_append(
    spark: SparkSession, delivery_path: str, output_folder: str
) -> list[str]:
    """Append a batch of complete days to the feature and chain edge tables and return the newly added dates."""
    return list(
        map(
            str,
            DailyFeatures(spark, output_folder).append(
                read_as(spark, delivery_path, "ad_clicks")
            ),
        )
    )
