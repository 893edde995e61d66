"""Parse raw click CSV files. Every line is accounted for as accepted, skipped or quarantined."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import ID_COLUMNS, LABEL
from clicksieve.functions.time import parse_exact_time
from clicksieve.sources import files

CSV_COLUMNS = {
    **dict.fromkeys(ID_COLUMNS, "bigint"),
    "click_time": "timestamp",
    "attributed_time": "timestamp",
    LABEL: "int",
}
OPTIONAL_COLUMNS = ("attributed_time",)

ACCEPTED = "accepted"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

_NUMBER = r"\A(\d{1,18})(?:\.0)?\z"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "maxColumns": "1000000",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as ``line_text``, with each line's ``file_name`` and input split ``offset``."""
    reader = spark.read.schema("line_text string").option("recursiveFileLookup", True)
    lines = reader.text(files.require_path(spark, folder, "the CSV folder"))
    return lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS offset",
        "line_text",
    )


def _parse_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return parse_exact_time(raw_value)
    return F.regexp_extract(raw_value, _NUMBER, 1).try_cast(data_type)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the typed columns, a ``status`` and a ``reason`` listing the unparseable fields of a quarantined line.

    Fields are read as strings and then parsed strictly, because Spark's built-in casts would accept signs,
    exponents and partial dates. Extra fields are ignored.
    """
    # Replace tabs and other control characters, which the CSV parser would otherwise trim along with spaces.
    sanitized_line = F.regexp_replace("line_text", r"[\x00-\x1f]", "?")
    string_schema = ", ".join(f"{name} string" for name in CSV_COLUMNS)
    # Wrapping from_csv in a generator makes Catalyst parse each line once instead of once per field reference.
    fields_df = lines.withColumn(
        "fields",
        F.explode(F.array(F.from_csv(sanitized_line, string_schema, _CSV_OPTIONS))),
    )
    raw_values = {name: F.trim(F.col(f"fields.{name}")) for name in CSV_COLUMNS}
    values = {
        name: _parse_field(raw_values[name], data_type)
        for name, data_type in CSV_COLUMNS.items()
    }
    values[LABEL] = F.when(values[LABEL] <= 1, values[LABEL])
    errors = [
        F.when(F.col(name).isNull(), f"{name}:unreadable")
        for name in values
        if name not in OPTIONAL_COLUMNS
    ]
    is_header = reduce(
        operator.and_,
        (raw_value.eqNullSafe(name) for name, raw_value in raw_values.items()),
    )
    status = (
        F.when(F.col("reason") == "", ACCEPTED).when(
            (F.col("line_text") == "") | is_header, SKIPPED
        )
    ).otherwise(QUARANTINED)
    validated_df = fields_df.withColumns(values).withColumn(
        "reason", F.concat_ws(",", *errors)
    )
    return validated_df.withColumn("status", status).drop("fields")


def parse_accepted_clicks(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and return the accepted ones as typed clicks."""
    return classify_lines(lines).filter(F.col("reason") == "").select(*CSV_COLUMNS)
