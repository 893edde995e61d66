"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clicksieve.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HIGH_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "true"}

_scoped_folders: ContextVar[list | None] = ContextVar("scratch_folders", default=None)
# Per-session stack of previous setting values, with one entry for each active shuffles_freed block.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder accessible to all executors. It is deleted when its scope or the application exits."""
    folder = files.join(_get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    file_system, jvm_path = files.hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    if (tracked_folders := _scoped_folders.get()) is None:
        file_system.deleteOnExit(jvm_path)
    else:
        tracked_folders.append((file_system, jvm_path))
    return folder


def create_removable_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Return a new folder from :func:`create_scratch_folder` and a callback to delete it early."""
    folder = create_scratch_folder(spark, prefix)
    file_system, jvm_path = files.hadoop_path(spark, folder)
    return folder, lambda: file_system.delete(jvm_path, True)


def rolling_folders(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder for each state of an iterative computation, retaining only the latest two."""
    folders: list[str] = []
    while True:
        if len(folders) == 2:
            file_system, jvm_path = files.hadoop_path(spark, folders.pop(0))
            file_system.delete(jvm_path, True)
        folders.append(create_scratch_folder(spark, "state"))
        yield folders[-1]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in a block or decorated function so they do not accumulate.

    DataFrames that read those folders must not be used afterwards.
    """
    tracked_folders: list = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, jvm_path in tracked_folders:
            file_system.delete(jvm_path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each query finishes instead of waiting for garbage collection.

    Use this for steps that materialize their results. Fit Spark ML models outside the block, as they read shuffle
    files after the query finishes. The session setting is restored when the last overlapping block exits.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def _store(
    df: DataFrame, spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    # Dictionary encoding costs more than it saves for a table that is read only a few times.
    df.write.mode("append").option("parquet.enable.dictionary", False).options(
        **options
    ).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``spark``, which defaults to the DataFrame's session.

    This truncates the lineage and survives executor loss. Unlike with ``checkpoint()``, later reads benefit from
    column pruning, and the optimizer has accurate size statistics.
    """
    spark = spark or df.sparkSession
    return _store(df, spark, create_scratch_folder(spark, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build``, and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _store(build(), spark, folder)


def materialize_parts(
    spark: SparkSession, build: Callable[[], Iterable[DataFrame]]
) -> DataFrame:
    """Like :func:`materialize_result`, but write the table in one or more parts to limit peak disk usage.

    Only one part's shuffle files exist at a time, and the table uses stronger compression.
    """
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(), shuffles_freed(spark):
        return [
            _store(part, spark, folder, **_HIGH_COMPRESSION_OPTIONS) for part in build()
        ][-1]


class MultipartTable:
    """A table stored as in :func:`materialize_parts`, but whose parts can be read and deleted individually."""

    def __init__(self, spark: SparkSession, parts: Iterable[DataFrame]) -> None:
        self._spark = spark
        self._folders: list[tuple[str, Callable[[], None]]] = []
        self.parts: list[DataFrame] = []
        with shuffles_freed(spark):
            for part in parts:
                self._folders.append(create_removable_folder(spark, "table"))
                self.parts.append(
                    _store(
                        part, spark, self._folders[-1][0], **_HIGH_COMPRESSION_OPTIONS
                    )
                )

    def whole(self) -> DataFrame:
        """Read all parts in a single scan."""
        return self._spark.read.schema(self.parts[0].schema).parquet(
            *[folder for folder, _ in self._folders]
        )

    def remove(self, part_index: int) -> None:
        """Delete one part's files. Neither that part nor the full table can be read afterwards."""
        self._folders[part_index][1]()


def materialize_chain(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in order, materializing each result and deleting each intermediate table once it is consumed."""
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark, "table")
        with scratch_scope():
            df = _store(step(df), spark, folder)
        if previous_folder:
            file_system, jvm_path = files.hadoop_path(spark, previous_folder)
            file_system.delete(jvm_path, True)
        previous_folder = folder
    return df


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with fewer partitions than half the default parallelism; larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
