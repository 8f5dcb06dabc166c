"""Date and timestamp expressions that are independent of the session time zone.

The library stores timestamps as ``timestamp_ntz`` values in UTC. Several built-ins
(``date_trunc``, ``timestampdiff``, ``unix_micros``) first interpret such values in the session time
zone, which shifts timestamps that fall in a DST gap. These helpers avoid that implicit conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Accepted format: a date, optionally followed by a time with optional fraction and UTC offset.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def date_literal(day: date | None) -> Column:
    """Build a date literal. Plain ``lit`` fails on the very early years common in sentinel dates."""
    return F.lit(day and day.isoformat()).cast("date")


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def parse_time(text: Column) -> Column:
    """Parse an ISO-style string as a UTC timestamp; invalid values and other formats yield null."""
    text = F.trim(text)
    return F.when(
        text.rlike(rf"^{_DATE}(?:{_TIME_OF_DAY})?\z"), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(rf"^{_DATE}{_TIME_OF_DAY}{_OFFSET}\z"),
        instant_to_utc(text.try_cast("timestamp")),
    )


def to_utc_time(value: Column, data_type: DataType) -> Column:
    """Convert a string, date, timestamp (LTZ or NTZ) or epoch seconds to a UTC timestamp."""
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    if isinstance(data_type, (TimestampType, NumericType)):
        return instant_to_utc(value.try_cast("timestamp"))
    return parse_time(value.cast("string"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, both UTC timestamps."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def add_minutes(timestamp: Column, minutes: int) -> Column:
    """Add the given number of minutes to a UTC timestamp."""
    return timestamp + F.expr(f"INTERVAL {minutes} MINUTES")


def epoch_minute(timestamp: Column) -> Column:
    """Convert a UTC timestamp to minutes since the Unix epoch, rounded down."""
    hours = F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)
    return hours * 60 + F.minute(timestamp)


def time_bucket_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, which must not be null."""
    return F.window(timestamp, f"{minutes} minutes")["start"]


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1
