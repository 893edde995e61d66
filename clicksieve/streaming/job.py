"""Base class for streaming jobs with a checkpoint and output directory and idempotent batch processing."""

from abc import ABC, abstractmethod
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve.sources import files
from clicksieve.sources.scratch import materialize, scratch_scope

BATCH = "batch"

# Order-independent backlogs are processed in batches of this size to limit the work lost on failure.
MAX_BATCH_BYTES = 16 << 30


class StreamJob(ABC):
    """A streaming query that writes to tables under a single directory.

    On restart, Spark replays the last batch with the same batch ID. :meth:`process` must be idempotent, which gives
    the job exactly-once semantics.
    """

    #: The required input columns, as a DDL string.
    input_schema: str
    input_format = "parquet"
    output_mode = "update"
    #: None for order-dependent jobs. Each batch then reads all available files, so no input chunk is ever split.
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = str(job_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run as native Structured Streaming operators."""
        return stream_df

    def side_streams(self, prepared_df: DataFrame) -> dict[str, DataFrame]:
        """Return named stateful aggregations of the prepared stream, passed to :meth:`process` as keyword arguments."""
        return {}

    @abstractmethod
    def process(
        self, batch_df: DataFrame, batch_id: int, **side_dfs: DataFrame
    ) -> None:
        """Write one materialized micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def is_idle(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Return whether a batch only maintains state. The first batch is never idle because it creates the tables."""
        return batch_id > 0 and batch_df.isEmpty()

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        output_df = self.prepare(stream_df)
        if side_dfs := self.side_streams(output_df):
            # A query has only one sink, so wrap each stream in its own struct column and union them.
            struct_dfs = [
                df.select(F.struct("*").alias(name))
                for name, df in {BATCH: output_df, **side_dfs}.items()
            ]
            output_df = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
            )
        writer = output_df.writeStream.outputMode(self.output_mode).foreachBatch(
            partial(self._on_batch, bool(side_dfs))
        )
        writer = writer.queryName(self.folder).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def read_inbox(
        self, input_dir: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream files from a directory, oldest first. With a size limit, a batch may end at any file boundary."""
        reader = self.spark.readStream.schema(self.input_schema).format(
            self.input_format
        )
        if limit := max_batch_bytes or self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", limit)
        return reader.load(files.require_path(self.spark, input_dir, "the inbox"))

    def catch_up(self, input_dir: str, max_batch_bytes: int | None = None) -> None:
        """Process the files added to a directory since the last run, then stop."""
        self.start(
            self.read_inbox(input_dir, max_batch_bytes), availableNow=True
        ).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return files.join(self.folder, name)

    def append(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its own table partition and read it back. A replayed batch overwrites its partition."""
        return files.write_table(df, files.join(self.path(name), f"{BATCH}={batch_id}"))

    def appended(self, name: str) -> DataFrame:
        """Read all rows appended to a table, with their batch ID in the ``batch`` column."""
        return self.spark.read.parquet(self.path(name))

    def _on_batch(
        self, has_side_streams: bool, output_df: DataFrame, batch_id: int
    ) -> None:
        """Materialize and process a batch. Stateful operators must run exactly once, but jobs reread the batch."""
        with scratch_scope():
            materialized_df = materialize(output_df, self.spark)
            stream_names = materialized_df.columns if has_side_streams else []
            side_dfs = {
                name: materialized_df.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in stream_names
            }
            batch_df = side_dfs.pop(BATCH, materialized_df)
            if not self.is_idle(batch_df, batch_id):
                self.process(batch_df, batch_id, **side_dfs)
