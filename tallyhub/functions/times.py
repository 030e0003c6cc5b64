"""Parse and format dates and timestamps, independently of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to now. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    with_zone = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(text.rlike(rf"\A{_DAY}{_TIME}{_OFFSET}\z"), with_seconds)
        .when(text.rlike(rf"\A{_DAY}({_TIME})?\z"), with_zone)
        .try_cast("timestamp")
    )


def parse_local_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS`` as ``timestamp_ntz``; otherwise return null."""
    return F.when(
        text.rlike(rf"\A{_DAY}(T\d\d:\d\d:\d\d)?\z"), text.try_cast("timestamp_ntz")
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a string's leading ``YYYY-MM-DD`` date, or return null if there is none."""
    return F.regexp_extract(text, rf"\A{_DAY}", 0).try_cast("date")


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("+00:00"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
