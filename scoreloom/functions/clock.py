"""Time arithmetic on epoch milliseconds. Windows and dates are aligned to 1970-01-01 00:00 UTC."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MICROS_PER_MS = 1000

# The first and the last millisecond of the years 1 to 9999.
CALENDAR_FIRST_MS = -62_135_596_800_000
CALENDAR_LAST_MS = 253_402_300_799_999

_NUM_WEEK_PARTITIONS = 520
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round `value` down, toward negative infinity, to a multiple of `step`."""
    return _to_column(value) - pmod(value, lit(step))


def window_index(epoch_ms: Column | str, window_ms: int) -> Column:
    """Return the index of the tumbling window containing `epoch_ms`. Window 0 starts at the epoch."""
    return call_function("div", floor_to(epoch_ms, window_ms), lit(window_ms))


def week_partition(epoch_ms: Column | str) -> Column:
    """Return the partition key for windowed tables: a week index that wraps about every ten years.

    Wrapping bounds the partition count even when faulty clocks produce extreme timestamps.
    """
    return pmod(window_index(epoch_ms, WEEK_MS), lit(_NUM_WEEK_PARTITIONS))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(window_index(epoch_ms, DAY_MS).cast("int"))


def date_literal(day: dt.date | str) -> Column:
    """Build a date literal, casting from a string to avoid local time zone and calendar conversion."""
    return lit(str(day)).cast("date")


def midnight_ms(day: dt.date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def is_in_calendar_range(epoch_ms: Column | str) -> Column:
    """Check whether `epoch_ms` is in the years 1 to 9999, the range supported for windows and dates."""
    return _to_column(epoch_ms).between(CALENDAR_FIRST_MS, CALENDAR_LAST_MS)


def parse_datetime_ms(text: Column) -> Column:
    """Parse a UTC `yyyy-MM-dd HH:mm:ss.SSS` string into epoch milliseconds, or null if invalid."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(_DATETIME_PATTERN), unix_millis(timestamp))
