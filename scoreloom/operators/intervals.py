"""Range join of events to time intervals, implemented as an equi-join on time buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from scoreloom.functions.clock import CALENDAR_FIRST_MS, CALENDAR_LAST_MS
from scoreloom.operators.joins import broadcast_if_small

# Time buckets are 2**bits ms wide, at three scales: about 70 minutes, 50 days and 139 years.
_SCALE_BITS = (22, 32, 42)
_MAX_BUCKETS = 1024


def _bucket(timestamp_ms: Column) -> Column:
    return call_function("shiftright", timestamp_ms, col("_scale"))


def join_intervals(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each event to every interval where `start_ms < timestamp_ms < stop_ms`.

    A null bound means unbounded, and timestamps outside the years 1 to 9999 never match. Each interval
    is exploded into the buckets it overlaps, at the finest scale that needs at most about `_MAX_BUCKETS`.
    Each event probes one bucket per scale in use, so it is only compared with nearby intervals.
    """
    low = greatest("start_ms", lit(CALENDAR_FIRST_MS - 1))
    high = least("stop_ms", lit(CALENDAR_LAST_MS + 1))
    length = when(low < high, high - low)
    scale = coalesce(
        *(when(length <= _MAX_BUCKETS << bits, bits) for bits in _SCALE_BITS)
    )
    bucketed_intervals = intervals.withColumn("_scale", scale).withColumn(
        "_bucket", explode(sequence(_bucket(low), _bucket(high)))
    )

    event_ms = col("timestamp_ms")
    scales = lit(intervals.agg(collect_set(scale)).first()[0]).cast("array<int>")
    bucketed_events = events.withColumn("_scale", explode(scales)).withColumn(
        "_bucket", _bucket(event_ms)
    )
    candidates = bucketed_events.join(
        broadcast_if_small(bucketed_intervals), ["_scale", "_bucket"]
    )
    return candidates.filter((low < event_ms) & (event_ms < high)).drop(
        "_scale", "_bucket"
    )
