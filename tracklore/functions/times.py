"""Strict timestamp parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LOGGER_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DIARY_TIME = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d\z"


def parse_logger_time(date: Column, time: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date and an ``HH:mm:ss`` time as ``timestamp_ntz``, or null if invalid.

    The regex validates the format and the cast validates the calendar values. Together they are several times faster
    than a format-driven parser.
    """
    text = F.concat(date, F.lit(" "), time)
    return F.when(text.rlike(_LOGGER_TIME), text.try_cast("timestamp_ntz"))


def parse_diary_time(text: Column) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss``, with slashes or dashes, as ``timestamp_ntz``, or null if invalid."""
    return F.when(
        text.rlike(_DIARY_TIME), F.translate(text, "/", "-").try_cast("timestamp_ntz")
    )


def clock_seconds(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00:00."""
    return (ts_ntz - F.expr(_EPOCH)).cast("long")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``. This is the inverse of ``clock_seconds``."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def as_utc_instant(ts_ntz: Column) -> Column:
    """Interpret a whole-second ``timestamp_ntz`` as a UTC timestamp."""
    return F.timestamp_seconds(clock_seconds(ts_ntz))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def time_slot(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def explode_utc_days(start: Column, end: Column) -> Column:
    """Explode a time range into one start-of-day timestamp per UTC day it overlaps."""
    days = F.sequence(
        time_slot(start, SECONDS_PER_DAY), time_slot(end, SECONDS_PER_DAY)
    )
    return F.explode(
        F.transform(days, lambda day: F.timestamp_seconds(day * SECONDS_PER_DAY))
    )


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of a timestamp."""
    return F.pmod(time_slot(ts, SECONDS_PER_HOUR), 24).cast("int")


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(ts, SECONDS_PER_DAY).cast("int"))


def is_utc_weekend(ts: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(ts)) >= 5


def year_month(ts_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.year(ts_ntz), F.month(ts_ntz))
