"""Streaming sessionization with hourly session counts and durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from scoreloom.functions.clock import HOUR_MS, floor_to, week_partition
from scoreloom.operators.event_time import filter_valid_time_events
from scoreloom.operators.sessions import (
    SESSION_GAP_MS,
    merge_spans,
    aggregate_activity_spans,
)
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.streaming.job import LiveJob

_HOUR_KEYS = ("week", "window_start_ms")
_SPAN_COLUMNS = ("user_name", "first_ms", "last_ms")


class LiveSessions(LiveJob):
    """Maintains the count, mean duration and maximum duration of the sessions ending in each hour.

    Arbitrarily late events can extend or merge sessions. Spark's session windows only allow this up to
    a watermark, so sessions are stored in a table instead. Each micro-batch reads the hours near its events
    once, merges its players' sessions in those hours, and re-aggregates the hours that gain or lose a session.
    """

    sessions = Table(
        "sessions",
        "user_name string, first_ms bigint, last_ms bigint, window_start_ms bigint, week bigint",
        key=(*_HOUR_KEYS, *_SPAN_COLUMNS),
        partition="week",
        order="window_start_ms",
    )
    hours = Table(
        "session_hours",
        "window_start_ms bigint, session_count bigint, mean_length_ms double, max_length_ms bigint",
        key=("window_start_ms",),
    )

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS):
        super().__init__(spark, root)
        self.gap_ms = gap_ms

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_valid_time_events(events).select("user_name", "timestamp_ms")

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        spans = scratch.keep(aggregate_activity_spans(batch, self.gap_ms))
        nearby_sessions = scratch.keep(
            commit.lookup(self.sessions, self._hours_near(spans))
        )
        existing_sessions = nearby_sessions.join(
            spans.select("user_name").distinct(), "user_name", "left_semi"
        ).select(*_SPAN_COLUMNS)
        changes = scratch.keep(self._changes(spans, existing_sessions))
        commit.upsert(self.sessions, changes, delete=col("change") < 0)
        hourly_stats = commit.upsert(
            self.hours,
            _recompute_changed_hours(nearby_sessions, changes),
            delete=col("session_count") == 0,
        )
        commit.progress["longest_ms"] = max(
            self._longest_ms, hourly_stats.agg(F.max("max_length_ms")).first()[0] or 0
        )

    def result(self) -> DataFrame:
        return self.store.read(self.hours)

    @property
    def _longest_ms(self) -> int:
        return self.store.progress.get("longest_ms", 0)

    def _hours_near(self, spans: DataFrame) -> DataFrame:
        """Return the possible end hours of stored sessions that could merge with `spans`."""
        hour_ranges = spans.select(
            floor_to(col("first_ms") - self.gap_ms, HOUR_MS).alias("first_hour"),
            floor_to(col("last_ms") + self.gap_ms + self._longest_ms, HOUR_MS).alias(
                "last_hour"
            ),
        )
        hours = explode(sequence("first_hour", "last_hour", lit(HOUR_MS))).alias(
            "window_start_ms"
        )
        return (
            hour_ranges.distinct()
            .select(hours)
            .withColumn("week", week_partition("window_start_ms"))
        )

    def _changes(self, spans: DataFrame, existing_sessions: DataFrame) -> DataFrame:
        """Return the sessions to insert (`change` 1) and delete (`change` -1) after merging in the new spans."""
        merged_sessions = merge_spans(existing_sessions.unionByName(spans), self.gap_ms)
        combined = merged_sessions.withColumn("change", lit(1)).unionByName(
            existing_sessions.withColumn("change", lit(-1))
        )
        changes = (
            combined.groupBy(*_SPAN_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .filter(col("change") != 0)
        )
        return changes.withColumns(
            {
                "window_start_ms": floor_to("last_ms", HOUR_MS),
                "week": week_partition("last_ms"),
            }
        )


def _recompute_changed_hours(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute statistics for the hours affected by `changes`, given all their previous `sessions`."""
    combined = sessions.unionByName(changes, allowMissingColumns=True)
    length_counts = combined.groupBy(
        "window_start_ms", (col("last_ms") - col("first_ms")).alias("length")
    ).agg(
        F.sum(coalesce("change", lit(1))).alias("sessions"),
        count("change").alias("changes"),
    )
    hourly_stats = length_counts.groupBy("window_start_ms").agg(
        F.sum("sessions").alias("session_count"),
        try_divide(F.sum(col("sessions") * col("length")), F.sum("sessions")).alias(
            "mean_length_ms"
        ),
        F.max(when(col("sessions") > 0, col("length"))).alias("max_length_ms"),
        F.sum("changes").alias("changes"),
    )
    return hourly_stats.filter(col("changes") > 0)
