"""Raw click ingestion: CSV loading, validation, quarantine, profiling and bucketing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.columns import ID_COLUMNS, LABEL
from clicksieve.concurrency import run_concurrently
from clicksieve.operators.group_stats import running_count
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.operators.profiling import profile_columns
from clicksieve.operators.training_sets import IP_BUCKETS, ip_bucket, union_with_origin
from clicksieve.operators.validation import RAW_CLICK_RULES
from clicksieve.sources import files
from clicksieve.sources.csv_clicks import (
    ACCEPTED,
    CSV_COLUMNS,
    QUARANTINED,
    SKIPPED,
    classify_lines,
    read_lines,
)
from clicksieve.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    repartition_small_scan,
)
from clicksieve.sources.tables import TABLES, read_as, read_table, table_path


def _with_click_ids_by_position(lines: DataFrame) -> DataFrame:
    """Assign ``click_id`` to materialized lines by file name and line position, regardless of input splits.

    ``serial`` is consecutive within an input split, so one offset per split converts it to a global line number.
    """
    lines = lines.withColumn("split", F.xxhash64("file_name", "offset"))
    splits = lines.groupBy("file_name", "offset", "split").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    lines_before = F.sum("n").over(Window.orderBy("file_name", "offset")) - F.col("n")
    id_offsets = materialize(
        splits.select("split", (lines_before - F.col("first")).alias("shift"))
    )
    return lookup_join(lines, id_offsets, ["split"], ["serial"]).withColumn(
        "click_id", F.col("serial") + F.col("shift")
    )


def _with_click_ids_by_content(clicks: DataFrame) -> DataFrame:
    """Assign ``click_id`` to materialized clicks ordered by time, ID columns and label. ``serial`` only breaks ties."""
    ranked_df = with_group_stats(
        clicks,
        [running_count("place", [])],
        ["click_time", *ID_COLUMNS, LABEL, "serial"],
    )
    return ranked_df.withColumn("click_id", F.col("place") - 1)


@scratch_scope()
def run_csv_ingestion(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    number_by_content: bool = False,
) -> dict[str, int]:
    """Load CSV click files into ``clicks`` and write invalid lines to ``quarantine`` with their text and reason.

    By default, ``click_id`` is the global line number across all files, sorted by name. With ``number_by_content``,
    it is the row index by time, ID columns and label, which costs one shuffle but is independent of input order.
    Returns the accepted, skipped and quarantined line counts, which sum to the input line count, and writes them to
    ``line_counts.json``.
    """
    raw_lines = read_lines(spark, input_folder).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    status = F.col("status")
    classified_df = classify_lines(raw_lines).withColumn(
        "line_text", F.when(status == QUARANTINED, F.col("line_text"))
    )
    lines = materialize(classified_df)
    if number_by_content:
        clicks = _with_click_ids_by_content(
            lines.filter(status == ACCEPTED).select(*CSV_COLUMNS, "serial")
        )
    else:
        clicks = _with_click_ids_by_position(lines).filter(status == ACCEPTED)
    quarantine = lines.filter(status == QUARANTINED).select(
        "file_name", "line_text", "reason"
    )
    *_, status_counts = run_concurrently(
        spark,
        lambda: files.write_table(
            clicks.select("click_id", *CSV_COLUMNS), files.join(output_folder, "clicks")
        ),
        lambda: files.write_table(quarantine, files.join(output_folder, "quarantine")),
        lines.groupBy("status").count().collect,
    )
    counts = {ACCEPTED: 0, SKIPPED: 0, QUARANTINED: 0, **dict(status_counts)}
    files.write_json(spark, files.join(output_folder, "line_counts.json"), counts)
    return counts


def restore_csv_files(archive: DataFrame, folder: str) -> None:
    """Write archived lines to a new folder as one file per ``file_name``, preserving line order."""
    sorted_lines = archive.repartition("file_name").sortWithinPartitions(
        "file_name", "line_id"
    )
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def ingest_click_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lines to CSV files, ingest them and return the accepted, typed clicks."""
    folder = create_scratch_folder(spark, "ingestion")
    archive = repartition_small_scan(
        read_table(spark, data_dir, "sample_csv_lines"), "line_id"
    )
    archive.select("line_text").write.text(files.join(folder, "csv"))
    run_csv_ingestion(spark, files.join(folder, "csv"), folder)
    return spark.read.parquet(files.join(folder, "clicks")).select(*CSV_COLUMNS)


def raw_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw log rows that violate each of the 14 validation rules."""
    return RAW_CLICK_RULES.report(read_table(spark, data_dir, "ad_clicks"))


def run_validation(
    spark: SparkSession, input_path: str, output_folder: str, strict: bool = False
) -> None:
    """Validate a raw log, writing valid rows to ``valid`` and invalid rows, with reasons, to ``rejected``.

    In strict mode, any violation fails the job before anything is written.
    """
    raw_df = read_as(spark, input_path, "ad_clicks")
    if strict:
        RAW_CLICK_RULES.enforce(raw_df)
    run_concurrently(
        spark,
        lambda: files.write_table(
            RAW_CLICK_RULES.accepted(raw_df), files.join(output_folder, "valid")
        ),
        lambda: files.write_table(
            RAW_CLICK_RULES.rejected(raw_df), files.join(output_folder, "rejected")
        ),
    )


def quarantine_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail validation, unchanged, with all rejection reasons."""
    folder = create_scratch_folder(spark, "validation")
    run_validation(spark, table_path(data_dir, "ad_clicks"), folder)
    return spark.read.parquet(files.join(folder, "rejected")).select(
        *TABLES["ad_clicks"], "reasons"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and exact cardinality of each raw log column, including invalid rows."""
    return profile_columns(
        repartition_small_scan(read_table(spark, data_dir, "ad_clicks"), "click_id")
    )


def run_bucketing(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_folder: str,
    buckets: int = IP_BUCKETS,
) -> DataFrame:
    """Write both raw logs to ``buckets``, partitioned by origin and IP bucket, and return that table.

    Each task writes its rows directly without a shuffle, so a bucket skewed by a gateway IP is not a bottleneck.
    """
    logs = union_with_origin(
        read_as(spark, labeled_path, "ad_clicks"),
        read_as(spark, unlabeled_path, "unlabeled_clicks"),
    )
    bucketed_df = logs.withColumn("bucket", ip_bucket(buckets))
    path = files.join(output_folder, "buckets")
    files.write_table(bucketed_df, path, "origin", "bucket")
    return spark.read.schema(bucketed_df.schema).parquet(path)


def bucket_clicks_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bucketed table, then read it back to count rows and distinct IPs per origin and bucket."""
    paths = table_path(data_dir, "ad_clicks"), table_path(data_dir, "unlabeled_clicks")
    bucketed_df = run_bucketing(
        spark, *paths, create_scratch_folder(spark, "bucketing")
    )
    return bucketed_df.groupBy("origin", "bucket").agg(
        F.count("*").alias("row_count"), F.count_distinct("ip").alias("ips")
    )
