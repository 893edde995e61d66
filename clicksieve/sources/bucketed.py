"""Parquet tables bucketed and sorted by a key, so joins and aggregations on that key avoid a shuffle."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clicksieve.sources import files

_BUCKET_SPEC_FILE = "_buckets.json"


def _catalog_table_name(path: str, key: str, num_buckets: int) -> str:
    """Return a table name unique to the path and bucket spec.

    Spark tracks bucketing only in its catalog, and a unique name avoids overwriting another table's entry.
    """
    return f"by_{key}_{num_buckets}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a bucketed table, overwriting any previous output.

    There is no shuffle: each task sorts its own rows and writes one file per bucket, so hot keys do not cause skew.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    writer = (
        df.write.mode("overwrite")
        .format("parquet")
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(_catalog_table_name(path, key, num_buckets), path=path)
    files.write_json(
        spark,
        files.join(path, _BUCKET_SPEC_FILE),
        {"key": key, "buckets": num_buckets, "columns": df.schema.toDDL()},
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its bucketing metadata, registering it in this application's catalog if needed."""
    path = files.qualify_path(spark, path)
    bucket_spec = files.read_json(
        spark,
        files.require_path(
            spark, files.join(path, _BUCKET_SPEC_FILE), "the layout of a bucketed table"
        ),
    )
    key = bucket_spec["key"]
    num_buckets = bucket_spec["buckets"]
    table_name = _catalog_table_name(path, key, num_buckets)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({bucket_spec["columns"]}) USING parquet
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {{path}}""",
        path=path,
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
