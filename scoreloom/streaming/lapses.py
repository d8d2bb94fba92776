"""Detect players who have become inactive and record when they return."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    timestamp_micros,
    unix_micros,
)

from scoreloom.functions.clock import DAY_MS, MICROS_PER_MS, window_index
from scoreloom.functions.sums import WIDE_INTEGER, finalize_sum, wide_sum
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.streaming.job import MIN_TIMESTAMP, OrderCheckedJob

_DAY_US = DAY_MS * MICROS_PER_MS


class LiveLapses(OrderCheckedJob):
    """Records a lapse once the stream's latest arrival time is more than `timeout_ms` after a player's last event.

    A player cannot lapse within a window of `timeout_ms`, so events are pre-aggregated per player and
    window before the shuffle. A player's last event in a micro-batch registers a timer in a table sorted
    by time, so each micro-batch reads state only for its own players and those whose timers expire.
    """

    # `last` is the last arrival time, in epoch microseconds.
    players = Table(
        "players",
        f"user_name string, last bigint, score {WIDE_INTEGER}",
        key=("user_name",),
        order="user_name",
    )
    timers = Table(
        "timers",
        "user_name string, last bigint, day bigint",
        partition="day",
        order="last",
    )
    lapses = Table(
        "lapses",
        "user_name string, last_seen_at timestamp_ltz, total_score bigint, returned_at timestamp_ltz",
        key=("user_name", "last_seen_at"),
    )

    def __init__(self, spark: SparkSession, root: str, timeout_ms: int = 3 * DAY_MS):
        super().__init__(spark, root)
        self.silence_us = timeout_ms * MICROS_PER_MS

    def transform(self, events_df: DataFrame) -> DataFrame:
        return filter_complete_events(events_df)

    def apply(self, batch_df: DataFrame, commit: Commit, scratch: Scratch) -> None:
        self.check_order(batch_df, commit)
        if "newest" not in commit.progress:
            return
        prev_cutoff = commit.progress.get("silent_before", MIN_TIMESTAMP)
        commit.progress["silent_before"] = cutoff = max(
            prev_cutoff, commit.progress["newest"] - self.silence_us
        )
        activity_df = scratch.keep(
            self._visits(
                batch_df, self._take_due(commit, prev_cutoff, cutoff), commit, scratch
            )
        )

        last_seen = col("last")
        next_seen = col("back")
        has_lapsed = coalesce(
            next_seen - last_seen > self.silence_us, last_seen < cutoff
        )
        lapse_columns = {
            "last_seen_at": timestamp_micros(last_seen),
            "total_score": finalize_sum(col("score")),
            "returned_at": timestamp_micros(next_seen),
        }
        commit.upsert(
            self.lapses, activity_df.filter(has_lapsed).withColumns(lapse_columns)
        )
        latest_df = commit.upsert(
            self.players, activity_df.filter(next_seen.isNull() & col("has_played"))
        )
        active_df = latest_df.filter(last_seen >= cutoff)
        commit.append(
            self.timers, active_df.withColumn("day", window_index(last_seen, _DAY_US))
        )

    def result(self) -> DataFrame:
        return self.store.read(self.lapses)

    def _take_due(self, commit: Commit, start_us: int, stop_us: int) -> DataFrame:
        """Return players with a timer in `[start_us, stop_us)`, and clear fully expired day partitions."""
        due_days = [
            day
            for day in map(int, commit.partitions(self.timers))
            if day * _DAY_US < stop_us
        ]
        expired_df = commit.read(self.timers, due_days).filter(
            (col("last") >= start_us) & (col("last") < stop_us)
        )
        commit.clear(
            self.timers, [day for day in due_days if (day + 1) * _DAY_US <= stop_us]
        )
        return expired_df.select("user_name")

    def _visits(
        self,
        batch_df: DataFrame,
        expired_df: DataFrame,
        commit: Commit,
        scratch: Scratch,
    ) -> DataFrame:
        """Return players' stored and per-window `last` arrivals, with the running `score` and next arrival (`back`)."""
        arrival = unix_micros("received_at")
        grouped = batch_df.groupBy(
            "user_name", window_index(arrival, self.silence_us).alias("period")
        )
        new_activity_df = scratch.keep(
            grouped.agg(
                F.min(arrival).alias("first"),
                F.max(arrival).alias("last"),
                wide_sum("score").alias("score"),
            )
        )
        stored_df = commit.lookup(
            self.players, new_activity_df.select("user_name").unionByName(expired_df)
        )
        player_window = Window.partitionBy("user_name")
        ordered_window = player_window.orderBy("last", "first")
        return stored_df.unionByName(new_activity_df, allowMissingColumns=True).select(
            "user_name",
            "last",
            F.sum("score").over(ordered_window).alias("score"),
            lead(coalesce("first", "last")).over(ordered_window).alias("back"),
            (count("first").over(player_window) > 0).alias("has_played"),
        )
