"""Path, JSON and table I/O helpers for any Hadoop-compatible file system."""

import bisect
import itertools
import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from clicksieve.concurrency import map_concurrently

# Parquet dictionary encoding would make these high-cardinality columns both larger and slower to write.
_ROW_IDS = ("click_id", "node_index", "src", "dst")


def join(folder: str, *names: object) -> str:
    """Append path segments to a folder or URI."""
    return "/".join([str(folder).rstrip("/"), *map(str, names)])


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and contains anything besides the hidden files that Spark ignores."""
    file_system, jvm_path = hadoop_path(spark, folder)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in entries
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    return path


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists; otherwise raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")
    return str(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a summary. Dates and times are serialized as strings."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(json.dumps(document, indent=1, default=str).encode())
    finally:
        stream.close()


class Journal:
    """An append-only log of sequentially numbered JSON files. Each entry is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, seq_num: int) -> str:
        return join(self._folder, f"{seq_num:012d}.json")

    def size(self) -> int:
        """Return the entry count (also the latest sequence number), using exponential search to avoid a listing."""

        def is_missing(seq_num: int) -> bool:
            return not exists(self._spark, self._path(seq_num))

        upper_bound = next(
            filter(is_missing, (2**exponent for exponent in itertools.count()))
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, seq_num: int) -> Any:
        """Read the entry with the given 1-based sequence number."""
        return read_json(
            self._spark,
            require_path(self._spark, self._path(seq_num), f"entry {seq_num}"),
        )

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        size = self.size()
        return self.read(size) if size else None

    def append(self, document: Any, seq_num: int | None = None) -> int:
        """Append an entry and return its sequence number. Raises ``FileExistsError`` on a write conflict."""
        seq_num = self.size() + 1 if seq_num is None else seq_num
        temp_path = join(self._folder, f".draft-{uuid.uuid4().hex}")
        write_json(self._spark, temp_path, document)
        file_system, target = hadoop_path(self._spark, self._path(seq_num))
        if file_system.exists(target) or not file_system.rename(
            hadoop_path(self._spark, temp_path)[1], target
        ):
            raise FileExistsError(
                f"another writer has already added {self._path(seq_num)}"
            )
        return seq_num


def _overwrite_writer(df: DataFrame, partition_mode: str) -> DataFrameWriter:
    encoding_options = {f"parquet.enable.dictionary#{name}": False for name in _ROW_IDS}
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=partition_mode, **encoding_options
    )


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it."""
    _overwrite_writer(df, "static").options(**options).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    _overwrite_writer(df, "dynamic").parquet(path, partitionBy=partition_by)


def write_tables(folder: str, tables: Mapping[str, DataFrame], **options: str) -> None:
    """Write tables concurrently, each to a subfolder with its name."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark,
        lambda name: write_table(tables[name], join(folder, name), **options),
        tables,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header and UTC timestamps, overwriting any previous output."""
    writer = df.write.mode("overwrite").option("timeZone", "UTC")
    writer.csv(path, header=True, timestampFormat="yyyy-MM-dd HH:mm:ss")


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the names, sizes and modification times of the files under a path without reading their contents."""
    if not exists(spark, path):
        return None
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"
