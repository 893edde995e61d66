"""Streaming jobs over feature rows: online store upserts and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME
from clicksieve.functions.time import utc_date
from clicksieve.operators.drift import column_counts, score_drift
from clicksieve.operators.features import FEATURE_TABLE_SCHEMA
from clicksieve.operators.online_store import OnlineStore
from clicksieve.sources.scratch import materialize
from clicksieve.sources.upserts import UpsertedTable, by_date, summed_by
from clicksieve.streaming.job import BATCH, StreamJob


class StoreUpsertJob(StreamJob):
    """Upserts feature rows into the online store; a late-arriving row never overwrites a newer one."""

    input_schema = FEATURE_TABLE_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str, store: OnlineStore) -> None:
        super().__init__(spark, job_dir)
        self._store = store

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.upsert_streamed(batch_df)

    def result(self) -> DataFrame:
        return self._store.contents()


class DriftMonitor(StreamJob):
    """Appends an updated drift report to ``history`` for every date in each micro-batch.

    Per-date value counts are aggregated incrementally across batches, so no row is read twice.
    """

    input_schema = FEATURE_TABLE_SCHEMA

    def __init__(
        self, spark: SparkSession, job_dir: str, reference_df: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        self._reference = materialize(column_counts(reference_df))
        merge = summed_by("column_name", "click_date", "value")
        self._counts = UpsertedTable(
            spark, self.path("counts"), merge, by_date(F.col("click_date"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = materialize(
            column_counts(
                batch_df.withColumn("click_date", utc_date(EVENT_TIME)),
                by=["click_date"],
            )
        )
        self._counts.upsert(counts, batch_id)
        total_counts = self._counts.read(near=counts)
        report = score_drift(
            self._reference, total_counts, ["click_date"]
        ).withColumnRenamed("current_rows", "clicks")
        self.append("history", report, batch_id)

    def result(self) -> DataFrame:
        reports = self.appended("history").withColumn(
            "last_batch", F.max(BATCH).over(Window.partitionBy("click_date"))
        )
        latest = reports.filter(F.col(BATCH) == F.col("last_batch"))
        return latest.select(
            "click_date", "column_name", "clicks", "score", "drifted", "dataset_drift"
        )
