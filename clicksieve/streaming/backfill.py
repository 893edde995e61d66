"""Backfill a streaming job from an existing table."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicksieve.operators.ranking import RankIndex
from clicksieve.sources.scratch import create_scratch_folder, scratch_scope
from clicksieve.streaming.job import StreamJob

DEFAULT_NUM_CHUNKS = 3
MAX_CHUNK_ROWS = 500_000_000


def approx_chunk_ranges(
    df: DataFrame, order_col: str, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> list[Column]:
    """Return predicates that split a table into ascending, roughly equal-sized ranges of a non-null column.

    ``num_chunks`` is increased if needed to keep each chunk within about ``MAX_CHUNK_ROWS`` rows.
    """
    num_chunks = max(num_chunks, math.ceil(df.count() / MAX_CHUNK_ROWS))
    is_timestamp = dict(df.dtypes)[order_col] == "timestamp"
    sort_key = F.unix_micros(order_col) if is_timestamp else F.col(order_col)
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    bounds = sorted(
        set(
            (
                df.agg(
                    F.percentile_approx(sort_key, quantiles, 32 * num_chunks)
                ).first()[0]
                or []
            )[:-1]
        )
    )
    return [
        F.coalesce(sort_key > low, F.lit(True))
        & F.coalesce(sort_key <= high, F.lit(True))
        for low, high in zip([None, *bounds], [*bounds, None])
    ]


def exact_chunk_ranges(df: DataFrame, order_col: str, num_chunks: int) -> list[Column]:
    """Return predicates that assign the row with rank ``i`` of ``n`` to chunk ``num_chunks * i // n``.

    Rows are ranked by ``order_col``, which must be unique. Use this for jobs whose result depends on batch
    boundaries. A very small table may produce empty chunks.
    """
    index = RankIndex(df, [order_col])
    prefixes = index.first(
        *[{0: -(-index.size() * i // num_chunks)} for i in range(num_chunks + 1)]
    )
    return [current & ~previous for previous, current in zip(prefixes, prefixes[1:])]


def replay_ranges(job: StreamJob, df: DataFrame, ranges: Iterable[Column]) -> DataFrame:
    """Replay each range of rows, unchanged and in order, through a job and return the job's result.

    The job stops after each range and resumes from its checkpoint, as it does in scheduled runs. The staged
    input files are deleted at the end.
    """
    input_df = df.select(*StructType.fromDDL(job.input_schema).names)
    with scratch_scope():
        input_dir = create_scratch_folder(job.spark, "inbox")
        for predicate in ranges:
            input_df.filter(predicate).write.mode("append").parquet(input_dir)
            job.catch_up(input_dir)
    return job.result()


def backfill(
    job: StreamJob, df: DataFrame, order_col: str, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> DataFrame:
    """Run :func:`replay_ranges` over ascending ranges of ``order_col`` to limit the work lost on failure."""
    return replay_ranges(job, df, approx_chunk_ranges(df, order_col, num_chunks))
