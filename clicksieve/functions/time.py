"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_EXACT_TIME = rf"\A{_DATE} {_TIME_OF_DAY}\z"
_ISO_TIME = rf"\A({_DATE}[ T]{_TIME_OF_DAY}(?:\.\d{{1,6}})?)(?:Z|[+-]\d\d:\d\d)?\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC.

    A cast would use the session time zone and shift times that fall in a daylight saving gap.
    """
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("decimal(18, 6)"))


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), _epoch()).cast("string")


def is_exact_time(text: Column) -> Column:
    """Return whether the text is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format with ASCII digits."""
    return text.rlike(_EXACT_TIME) & text.try_cast("timestamp_ntz").isNotNull()


def parse_exact_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for any other input."""
    epoch_seconds = (text.try_cast("timestamp_ntz") - _epoch()).cast("bigint")
    return F.when(text.rlike(_EXACT_TIME), F.timestamp_seconds(epoch_seconds))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds as UTC. Any zone offset is accepted but ignored."""
    return ntz_to_utc(F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz"))


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` since the epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the day of the month in UTC."""
    return F.dayofmonth(utc_date(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS)) / HOUR_SECONDS).cast(
        "int"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)
