"""Expressions for timezone-naive timestamps, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 formats: 2019-03-17[( |T)08:15[:00[.123456789]]] and 20190317T081500.
# Spark's cast alone would also accept time zone suffixes, padding and partial dates.
ISO_EXTENDED_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)?\z"
)
ISO_COMPACT_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z"

CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "weekday": F.weekday,
}


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as `timestamp_ntz`, truncated to microseconds. Invalid input returns null."""
    expanded = F.regexp_replace(text, ISO_COMPACT_PATTERN, "$1-$2-$3 $4:$5:$6")
    normalized = F.when(text.rlike(ISO_EXTENDED_PATTERN), text).when(
        text.rlike(ISO_COMPACT_PATTERN), expanded
    )
    return normalized.try_cast("timestamp_ntz")


def is_invalid_time(text: Column) -> Column:
    """Return true for non-null strings that cannot be parsed as a timestamp."""
    return text.isNotNull() & parse_time(text).isNull()


def extract_calendar_parts(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Return year, month, day, hour and weekday (Monday is 0) columns, keyed by `<prefix>_<part>`."""
    return {
        f"{prefix}_{part}": extract(timestamp)
        for part, extract in CALENDAR_PARTS.items()
    }


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from `start` to `end`, negative if `end` is earlier."""
    # Subtraction keeps both timestamps timezone-naive; timestamp_diff would apply the session time zone.
    seconds = (end - start).cast("decimal(18, 6)")
    return seconds.cast("double") / 60
