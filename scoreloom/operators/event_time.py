"""Event-time filtering, timestamp repair and fixed-window assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from scoreloom.functions.clock import MINUTE_MS, WEEK_MS, floor_to, is_in_calendar_range
from scoreloom.sources.tables import EVENT_COLUMNS

# Unset device clocks report 0 or 1, so by default only later timestamps are scored.
DEFAULT_START_MS = 1
# Maximum expected delay for late events from an offline device.
MAX_DELAY_MS = WEEK_MS


def _between_bounds(start_ms: int, stop_ms: int | None) -> Column:
    after_start = col("timestamp_ms") > start_ms
    return (
        after_start
        if stop_ms is None
        else after_start & (col("timestamp_ms") < stop_ms)
    )


def filter_time_range(
    events: DataFrame, start_ms: int = DEFAULT_START_MS, stop_ms: int | None = None
) -> DataFrame:
    """Keep events strictly after `start_ms` and strictly before `stop_ms`, if given."""
    return events.filter(_between_bounds(start_ms, stop_ms))


def is_in_time_range(
    start_ms: int = DEFAULT_START_MS, stop_ms: int | None = None
) -> Column:
    """Check whether `timestamp_ms` is within both the exclusive bounds and the supported calendar range."""
    return _between_bounds(start_ms, stop_ms) & is_in_calendar_range("timestamp_ms")


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user, team, score and timestamp."""
    return events.filter(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS))


def filter_valid_time_events(events: DataFrame) -> DataFrame:
    """Keep complete events valid for time-based scoring: the device clock was set and the year is before 10000."""
    return filter_complete_events(events).filter(is_in_time_range())


def is_plausible_time(timestamp_ms: Column, max_delay_ms: int = MAX_DELAY_MS) -> Column:
    """Check whether a timestamp is in `[received_at - max_delay_ms, received_at]`; false for null."""
    received_ms = unix_millis("received_at")
    return coalesce(
        timestamp_ms.between(received_ms - max_delay_ms, received_ms), lit(False)
    )


def repair_timestamps(events: DataFrame, max_delay_ms: int = MAX_DELAY_MS) -> DataFrame:
    """Replace implausible timestamps with the arrival time and flag those events as `repaired`.

    Events with a null user, team or score are dropped.
    """
    event_ms = col("timestamp_ms")
    is_plausible = is_plausible_time(event_ms, max_delay_ms)
    repairs = {
        "repaired": ~is_plausible,
        "timestamp_ms": when(is_plausible, event_ms).otherwise(
            unix_millis("received_at")
        ),
    }
    return events.dropna(subset=["user_name", "team_name", "score"]).withColumns(
        repairs
    )


def window_start(window_ms: int) -> Column:
    """Return `window_start_ms` for an event's epoch-aligned `[start, end)` window."""
    if window_ms <= 0:
        raise ValueError(f"the window length must be positive, not {window_ms}")
    return floor_to("timestamp_ms", window_ms).alias("window_start_ms")


def window_start_or_null(
    window_ms: int, start_ms: int = DEFAULT_START_MS, stop_ms: int | None = None
) -> Column:
    """Return `window_start_ms`, or null for out-of-range rows so that they can still be counted."""
    return when(is_in_time_range(start_ms, stop_ms), window_start(window_ms)).alias(
        "window_start_ms"
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the `event_time` timestamp column, dropping events outside the years 1 to 9999."""
    return events.filter(is_in_calendar_range("timestamp_ms")).withColumn(
        "event_time", timestamp_millis("timestamp_ms")
    )


def with_fixed_window(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Add `event_time`, `window_start_ms` and `window_end_ms`."""
    windowed = with_event_time(events).select("*", window_start(window_ms))
    return windowed.withColumn("window_end_ms", col("window_start_ms") + window_ms)
