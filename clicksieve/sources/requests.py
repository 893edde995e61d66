"""Parse JSON scoring requests into typed clicks. An invalid request is rejected in full, with a reason."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, ID_COLUMNS
from clicksieve.functions.time import parse_iso_time
from clicksieve.sources.scratch import repartition_small_scan

SINGLE_ENDPOINTS = ("/predict", "/predict/ad-click")
BATCH_ENDPOINT = "/batch-predict"

REQUEST_COLUMNS = ("request_id", "received_at", "endpoint", "body")
REQUEST_ORDER = ("request_id", "click_no")

# This setting keeps the last value of a duplicate JSON key; without it, the body would fail to parse.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Match a request line's scalar fields up to the "body" key; the rest, up to the closing brace, is the body.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_FIELD = rf'(?!"body"){_STRING}\s*+:\s*+(?:{_STRING}|[\w.+-]++)\s*+,\s*+'
_ENVELOPE = rf'\A\s*+\{{\s*+(?:{_PLAIN_FIELD})*+"body"\s*+:'


def _extract_json_fields(click: Column) -> Column:
    """Extract a click's fields as normalized JSON: strings stay quoted, and integral decimals drop their fraction."""
    fields = (*ID_COLUMNS, "click_time")
    return F.struct(
        *[
            F.to_json(F.try_variant_get(click, f"$.{name}", "variant")).alias(name)
            for name in fields
        ]
    )


def _parse_non_negative_int(text: Column) -> Column:
    """Parse a JSON number or digit string as a non-negative BIGINT, returning null if it is invalid."""
    number = text.try_cast("double")
    # Only numbers written in scientific notation are still floating point here.
    is_integral_double = (
        text.rlike(r"(\.0|E\d+)\z")
        & (number >= 0)
        & (number < 2.0**63)
        & (number == F.rint(number))
    )
    parsed_int = F.when(
        text.rlike(r'\A"?\d+"?\z'), F.btrim(text, F.lit('"')).try_cast("bigint")
    )
    return parsed_int.when(is_integral_double, number.try_cast("bigint"))


def _parse_click(texts: Column) -> Column:
    time_json = F.coalesce(texts["click_time"], F.lit("null"))
    return F.struct(
        *[_parse_non_negative_int(texts[name]).alias(name) for name in ID_COLUMNS],
        F.btrim(time_json, F.lit('"')).alias("click_time"),
        (time_json.startswith('"') | (time_json == "null")).alias("time_is_text"),
    )


def _is_valid(click: Column) -> Column:
    return reduce(
        operator.and_,
        (click[name].isNotNull() for name in ID_COLUMNS),
        click["time_is_text"],
    )


def _with_parsed_body(requests: DataFrame) -> tuple[DataFrame, Column]:
    """Add a ``parsed`` array starting with the body, and return a predicate that the body is a single JSON value.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect it, the body is wrapped
    in an array with its own hash as a sentinel, which is the second element only if the body is one complete value.
    """
    requests.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    sentinel = F.xxhash64("body")
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return (
        requests.withColumn("parsed", wrapped_body),
        F.try_variant_get("parsed", "$[1]", "bigint") == sentinel,
    )


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add the request columns, which are all null if the line is malformed.

    A line is a JSON object with ``request_id``, an ISO ``received_at`` in UTC, ``endpoint``, any other scalar fields
    and, last, ``body``. It is malformed if the ID or timestamp is unparseable or the body is not a single JSON value.
    The body is extracted as raw text, so it cannot inject fields into the envelope.
    """
    prefix = F.col("head")
    envelope_schema = "request_id bigint, received_at string, endpoint string"
    envelope_df = lines.withColumn(
        "head", F.regexp_extract("line", _ENVELOPE, 0)
    ).withColumns(
        {
            "envelope": F.from_json(F.concat(prefix, F.lit("null}")), envelope_schema),
            "body": F.regexp_extract(
                F.substr("line", F.length(prefix) + 1), r"(?s)\A(.*)\}\s*\z", 1
            ),
        }
    )
    parsed_df, is_single_value = _with_parsed_body(
        envelope_df.select("*", "envelope.*")
    )
    typed_df = parsed_df.withColumn("received_at", parse_iso_time(F.col("received_at")))
    is_well_formed = (
        is_single_value & F.isnotnull("request_id") & F.isnotnull("received_at")
    )
    request = F.when(is_well_formed, F.struct(*REQUEST_COLUMNS))
    return typed_df.select(*lines.columns, F.inline(F.array(request)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's typed ``clicks`` and a rejection ``reason``, which is null for valid requests."""
    parsed_df, is_single_value = _with_parsed_body(requests)
    parsed = F.col("parsed")
    endpoint = F.col("endpoint")
    is_object = F.col("body").rlike(r"\A[ \t\r\n]*\{") & is_single_value
    raw_clicks = F.when(
        endpoint == BATCH_ENDPOINT,
        F.try_variant_get(parsed, "$[0].clicks", "array<variant>"),
    ).otherwise(F.array(F.try_variant_get(parsed, "$[0]", "variant")))
    reason = (
        F.when(
            ~endpoint.isin(BATCH_ENDPOINT, *SINGLE_ENDPOINTS).eqNullSafe(True),
            "unknown_endpoint",
        )
        .when(~is_object.eqNullSafe(True), "malformed_body")
        .when(F.col("clicks").isNull(), "missing_clicks")
        .when(~F.forall("clicks", _is_valid), "invalid_click")
    )
    clicks = F.transform(F.transform(raw_clicks, _extract_json_fields), _parse_click)
    return parsed_df.withColumn("clicks", clicks).select(
        *requests.columns, "clicks", reason.alias("reason")
    )


def explode_accepted_clicks(
    validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode valid requests into one row per click, keeping each request's ``passthrough_columns``.

    The event time defaults to ``received_at`` if the click time is missing or unparseable.
    """
    exploded_clicks = F.posexplode(
        F.when(F.col("reason").isNull(), F.col("clicks"))
    ).alias("click_no", "click")
    click_time = parse_iso_time(F.col("click.click_time"))
    return validated_df.select(
        "request_id", "received_at", *passthrough_columns, exploded_clicks
    ).select(
        *REQUEST_ORDER,
        *[f"click.{name}" for name in ID_COLUMNS],
        "received_at",
        F.coalesce(click_time, "received_at").alias(EVENT_TIME),
        click_time.isNull().alias("time_defaulted"),
        *passthrough_columns,
    )


def filter_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests unchanged, with their ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *REQUEST_COLUMNS, "reason"
    )


def extract_request_clicks(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests in a request log and return the accepted clicks."""
    return explode_accepted_clicks(
        validate_requests(
            repartition_small_scan(
                requests.select(*REQUEST_COLUMNS), "request_id"
            ).distinct()
        )
    )
