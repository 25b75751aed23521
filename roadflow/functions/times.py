"""Timestamp parsing and bucketing.

Timestamps are ``timestamp_ntz`` values in UTC. ``date_trunc`` and ``date_format`` would convert them through the
session time zone and shift the hour at DST transitions, so only time-zone-independent arithmetic is used.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    left,
    lit,
    lpad,
    octet_length,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
ISO_8601 = rf"\A{_DATE}(?:[T ]{_TIME}{_OFFSET}?)?\z"
RFC_3339 = rf"\A{_DATE}T{_TIME}{_OFFSET}\z"

# Midnight on a Monday that precedes all timestamps, so offsets from it are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class DayRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    def texts(self) -> tuple[str, str]:
        return self.first.isoformat(), self.last.isoformat()

    def names(self, text: Column) -> Column:
        """Check that ``text`` is a valid yyyy-MM-dd date within the range."""
        return text.between(*self.texts()) & (written_date(text).cast("string") == text)

    def holds(self, timestamp: Column) -> Column:
        return timestamp.cast("date").between(
            *(lit(text).cast("date") for text in self.texts())
        )


def duration(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds} SECONDS")


def timestamp_ntz_literal(utc_datetime: datetime) -> Column:
    """Create a literal from a naive UTC ``datetime``, which ``lit`` would interpret in the system time zone."""
    return lit(utc_datetime.isoformat()).cast("timestamp_ntz")


def parse_instant(text: Column, pattern: str = ISO_8601) -> Column:
    """Parse ``text`` to a UTC timestamp, or return null if it does not match ``pattern`` or is not a valid time.

    A missing offset defaults to UTC and a missing time to midnight. The pattern rejects input that Spark's lenient
    cast would accept, such as a bare year.
    """
    sign = substring(text, -6, 1)
    has_offset = (octet_length(text) > len("yyyy-MM-dd")) & sign.isin("+", "-")
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = (
        when(sign == "-", -offset_minutes)
        .otherwise(offset_minutes)
        .cast("interval minute")
    )
    local_time = left(text, octet_length(text) - len("+HH:mm")).try_cast(
        "timestamp_ntz"
    )
    utc_time = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return when(
        text.rlike(pattern), when(has_offset, local_time - offset).otherwise(utc_time)
    )


def is_rfc_3339(text: Column) -> Column:
    """Check that ``text`` is a valid timestamp with a ``T`` separator and an offset. Null input returns null."""
    return when(text.isNotNull(), parse_instant(text, RFC_3339).isNotNull())


def written_date(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, ignoring any UTC offset. Return null if there is no valid date."""
    return when(
        text.rlike(rf"\A{_DATE}"),
        substring(text, 1, len("yyyy-MM-dd")).try_cast("date"),
    )


def whole_seconds(timestamp: Column) -> Column:
    """Return the seconds since ``_ORIGIN``, truncating any fraction."""
    return (timestamp - expr(_ORIGIN)).cast("long")


def microseconds(timestamp: Column) -> Column:
    """Return the microseconds since ``_ORIGIN``, for use in time-based window frames."""
    return ((timestamp - expr(_ORIGIN)).cast("decimal(18,6)") * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def to_timestamp_ltz(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that supports watermarks."""
    return timestamp_micros(microseconds(timestamp_ntz) - microseconds(expr(_EPOCH)))


def to_timestamp_ntz(timestamp_ltz: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp_ltz)


def period_number(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return call_function("div", whole_seconds(timestamp), lit(bucket_seconds))


def period_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width time bucket that contains ``timestamp``."""
    return expr(_ORIGIN) + (
        period_number(timestamp, bucket_seconds) * bucket_seconds
    ).cast("interval second")


def hour_start(timestamp: Column) -> Column:
    return period_start(timestamp, HOUR)


def format_date(timestamp: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def format_hour(timestamp: Column) -> Column:
    """Format the hour as a zero-padded string, ``00`` to ``23``."""
    return lpad(hour(timestamp).cast("string"), 2, "0")


def day_type(day: Column) -> Column:
    """Return ``weekend`` for Saturday and Sunday, and ``weekday`` otherwise, including for null dates."""
    saturday = 5
    return when(weekday(day) >= saturday, "weekend").otherwise("weekday")
