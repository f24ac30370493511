"""Column expressions for dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second, with a four-digit year and optional zero-padding in the other fields.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def parse_time(text: Column) -> Column:
    """Parse a timestamp matching ``TIME_PATTERN``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Return the date part of ``parse_time(text)`` without building the timestamp."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("date"))


def week_end_date(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(day, 6 - F.weekday(day))


def elapsed_seconds(ts: str) -> Column:
    """Return the whole seconds from 0001-01-01 00:00:00 to a timezone-naive timestamp."""
    return F.expr(f"cast(`{ts}` - TIMESTAMP_NTZ '0001-01-01 00:00:00' as bigint)")


def time_bucket(ts: str, width: timedelta) -> Column:
    """Return the index of the tumbling window of duration ``width`` that contains the timestamp."""
    return F.floor(elapsed_seconds(ts) / width.total_seconds())
