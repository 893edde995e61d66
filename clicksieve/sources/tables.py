"""Input table schemas, schema validation and readers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, ID_COLUMNS, LABEL
from clicksieve.functions.time import ntz_to_utc, format_utc
from clicksieve.sources import files

_CLICK = {
    "click_id": "bigint",
    **dict.fromkeys(ID_COLUMNS, "bigint"),
    "click_time": "string",
}

# Required columns per table. Extra columns pass through; timestamps without a time zone are treated as UTC.
TABLES: Mapping[str, Mapping[str, str]] = {
    "ad_clicks": {**_CLICK, LABEL: "int"},
    "unlabeled_clicks": _CLICK,
    "sample_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "body": "string",
    },
    "inference_log": {
        "call_id": "bigint",
        "batch_id": "bigint",
        "served_at": "timestamp",
        "ip": "bigint",
        "model_version": "string",
        "raw_score": "double",
        "latency_ms": "double",
    },
    "holdout_scores": {
        "model_version": "string",
        "eval_set": "string",
        LABEL: "int",
        "score": "double",
    },
    "node_embeddings": {
        "click_id": "bigint",
        "teacher_emb": "array<double>",
        "student_emb": "array<double>",
        "teacher_logit": "double",
    },
    "run_metrics": {
        "run_id": "string",
        "metric": "string",
        "step": "int",
        "metric_value": "double",
        "logged_at": "timestamp",
    },
    "online_ip": {"ip": "bigint", EVENT_TIME: "timestamp"},
    "online_app": {"app": "bigint", EVENT_TIME: "timestamp"},
    "online_channel": {"channel": "bigint", EVENT_TIME: "timestamp"},
    "online_device": {"device": "bigint", EVENT_TIME: "timestamp"},
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any missing columns. Extra columns are allowed."""
    actual_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(required_columns) if name not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks the required columns: {', '.join(missing_columns)}"
        )


def _coerce(value: Column, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp":
        return ntz_to_utc(value.try_cast("timestamp_ntz"))
    if (source_type, target_type) == ("timestamp", "string"):
        return format_utc(value)
    cast_value = value.try_cast(target_type)
    if target_type in ("int", "bigint") and source_type.startswith(
        ("float", "double", "decimal")
    ):
        return F.when(cast_value == value, cast_value)
    return cast_value


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check the required columns and cast them to the table's schema. Values that cannot be cast become null."""
    schema = TABLES[table]
    require_columns(df, schema, table)
    casts = {
        name: _coerce(F.col(name), source_type, schema[name])
        for name, source_type in df.dtypes
        if schema.get(name, source_type) != source_type
    }
    return df.withColumns(casts) if casts else df


def table_schema(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return files.join(data_dir, f"{table}.parquet")


def read_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data and conform it to the named table's schema."""
    return conform(
        spark.read.parquet(files.require_path(spark, path, f"table {table}")), table
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_as(spark, table_path(data_dir, table), table)
