"""Online feature store holding the latest features for each entity, in one plain Parquet table per view."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME
from clicksieve.concurrency import map_concurrently
from clicksieve.operators.feature_views import CLICK_VIEWS, FeatureView
from clicksieve.operators.joins import lookup_join
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize
from clicksieve.sources.upserts import IS_CHANGE, UpsertedTable, by_bucket

_REGISTRY = "registry"

# Ingestion sources in ascending priority. The highest priority wins when event times tie.
_STREAMED, _PUBLISHED, _IMPORTED = range(3)


def _get_latest_per_entity(view: FeatureView, rows: DataFrame) -> DataFrame:
    """Return the latest row for each entity.

    The existing row wins a tie on event time and source, except for streamed rows, which can arrive in any order.
    """
    prefer_existing = ((F.col("arrival") != _STREAMED) & ~F.col(IS_CHANGE)).alias(
        "seniority"
    )
    latest = F.max(
        F.struct(EVENT_TIME, "arrival", prefer_existing, "click_id", *view.features)
    ).alias("newest")
    return (
        rows.groupBy(view.entity)
        .agg(latest)
        .select(view.entity, "newest.*")
        .drop("seniority")
    )


class OnlineStore:
    """A directory with a registry of feature views and their tables. Rows are never evicted; lookups apply the TTL."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory
        registry = files.Journal(spark, files.join(directory, _REGISTRY)).last()
        if registry is None:
            raise FileNotFoundError(f"no feature views are registered at {directory}")
        self.views = tuple(
            FeatureView(**{**view, "features": tuple(view["features"])})
            for view in registry
        )

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        directory: str,
        views: Sequence[FeatureView] = CLICK_VIEWS,
    ) -> "OnlineStore":
        """Open a store, registering its views first if it is new."""
        registry = files.Journal(spark, files.join(directory, _REGISTRY))
        if not registry.size():
            registry.append([asdict(view) for view in views])
        store = cls(spark, directory)
        if store.views != tuple(views):
            raise ValueError(
                f"the store at {directory} was declared with other feature views"
            )
        return store

    def _table(self, view: FeatureView) -> UpsertedTable:
        path = files.join(self._folder, view.entity)
        layout = by_bucket(view.entity, view.buckets)
        return UpsertedTable(
            self._spark, path, partial(_get_latest_per_entity, view), layout
        )

    def _write(
        self,
        sources: Mapping[str, DataFrame],
        source_type: int,
        write_fn: Callable[[UpsertedTable, DataFrame], None],
    ) -> None:
        click_id = F.lit(None) if source_type == _IMPORTED else F.col("click_id")
        metadata_cols = [
            F.lit(source_type).alias("arrival"),
            click_id.cast("bigint").alias("click_id"),
        ]

        def write_view(view: FeatureView) -> None:
            valid_df = sources[view.entity].filter(F.col(view.entity).isNotNull())
            feature_cols = [F.col(name).cast("double") for name in view.features]
            write_fn(
                self._table(view),
                valid_df.select(view.entity, EVENT_TIME, *metadata_cols, *feature_cols),
            )

        for view in self.views:
            view.check(sources[view.entity])
        map_concurrently(self._spark, write_view, self.views)

    def _for_all_views(self, features_df: DataFrame) -> dict[str, DataFrame]:
        return {view.entity: features_df for view in self.views}

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Bootstrap the store from external lookup tables, keyed by entity. The import is idempotent."""
        self._write(tables, _IMPORTED, partial(UpsertedTable.upsert, name="import"))

    def publish(self, features_df: DataFrame, overwrite: bool = False) -> None:
        """Upsert each entity's latest feature row, unless the store has one that is at least as recent.

        On a tie, only streamed rows are replaced. With ``overwrite``, the store's existing contents are replaced.
        """
        write_fn = UpsertedTable.replace if overwrite else UpsertedTable.upsert
        self._write(self._for_all_views(features_df), _PUBLISHED, write_fn)

    def upsert_streamed(self, features_df: DataFrame) -> None:
        """Upsert a batch of feature rows. The operation is idempotent and independent of batch order."""
        self._write(self._for_all_views(features_df), _STREAMED, UpsertedTable.upsert)

    def tables(self) -> dict[str, DataFrame]:
        """Return the current lookup table for each entity."""
        return {
            view.entity: self._table(view).read().drop("arrival", "click_id")
            for view in self.views
        }

    def tables_for(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Materialize lookup tables filtered to the entities in a materialized batch, reading only their buckets."""

        def read_matching(view: FeatureView) -> DataFrame:
            join_keys = [view.entity]
            ids_df = rows.select(view.entity).distinct()
            matched_df = lookup_join(
                self._table(view).read(near=ids_df),
                ids_df,
                join_keys,
                join_keys,
                "left_semi",
            )
            return materialize(matched_df.drop("arrival", "click_id"))

        return dict(
            zip(
                [view.entity for view in self.views],
                map_concurrently(self._spark, read_matching, self.views),
            )
        )

    def contents(self) -> DataFrame:
        """Return the whole store in long format, with one row per entity, id and feature."""
        tables = self.tables()
        unpivoted_dfs = [
            tables[view.entity]
            .unpivot(
                [view.entity, EVENT_TIME],
                list(view.features),
                "feature",
                "feature_value",
            )
            .withColumns(
                {"entity": F.lit(view.entity), "entity_id": F.col(view.entity)}
            )
            .select("entity", "entity_id", "feature", "feature_value", EVENT_TIME)
            for view in self.views
        ]
        return reduce(DataFrame.union, unpivoted_dfs)
