"""Streaming hourly team totals: with timestamp repair, with a late-event cutoff, or as a change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    timestamp_millis,
    unix_millis,
    when,
)

from scoreloom.analytics.team_windows import repaired_sums
from scoreloom.functions.clock import (
    HOUR_MS,
    MICROS_PER_MS,
    MINUTE_MS,
    floor_to,
    week_partition,
)
from scoreloom.functions.sums import (
    WIDE_INTEGER,
    finalize_sum,
    finalize_sum_columns,
    wide_sum,
)
from scoreloom.operators.event_time import (
    MAX_DELAY_MS,
    repair_timestamps,
    filter_valid_time_events,
    window_start,
)
from scoreloom.operators.merge import upsert_totals
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.sources.tables import SCHEMAS
from scoreloom.streaming.job import InOrderJob, LiveJob, OrderCheckedJob

_TEAM_HOUR_SCHEMA = "window_start_ms bigint, team_name string"
_KEY_COLUMNS = ("week", "window_start_ms", "team_name")


def _team_hours_table(value_schema: str) -> Table:
    return Table(
        "team_hours",
        f"{_TEAM_HOUR_SCHEMA}, {value_schema}, week bigint",
        _KEY_COLUMNS,
        partition="week",
        order="window_start_ms",
    )


class LiveRepairedTotals(LiveJob):
    """Maintains hourly team totals, using arrival time for events with an invalid timestamp.

    The totals are held in Spark's state store without a watermark, so no event is dropped because of
    its device or collector timestamp, and arrival order does not matter.
    """

    in_arrival_order = False
    totals = _team_hours_table(
        f"total_score {WIDE_INTEGER}, event_count bigint, repaired_events bigint"
    )

    def __init__(
        self, spark: SparkSession, root: str, max_delay_ms: int = MAX_DELAY_MS
    ):
        super().__init__(spark, root)
        self.max_delay_ms = max_delay_ms

    def transform(self, events: DataFrame) -> DataFrame:
        return repaired_sums(
            repair_timestamps(events, self.max_delay_ms), window_start(HOUR_MS)
        )

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        commit.upsert(
            self.totals, batch.withColumn("week", week_partition("window_start_ms"))
        )

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.totals)).drop("week")


class LiveFinalTotals(OrderCheckedJob):
    """Maintains hourly team totals that become final `grace_ms` after the hour ends; later events are quarantined.

    Lateness is based on each event's arrival time, not an event-time watermark. A future device timestamp
    therefore cannot close a window early, and an event arriving after the deadline cannot change a total.
    Nor can a delayed file: once later arrivals have finalized an hour, its events are quarantined too.
    """

    totals = _team_hours_table(
        f"on_time_score {WIDE_INTEGER}, late_score {WIDE_INTEGER}, total_score {WIDE_INTEGER}"
    )
    set_aside = Table("set_aside", SCHEMAS["game_events"])

    def __init__(self, spark: SparkSession, root: str, grace_ms: int = 2 * HOUR_MS):
        super().__init__(spark, root)
        self.grace_ms = grace_ms

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_valid_time_events(events).select(
            "*", window_start(HOUR_MS), week_partition("timestamp_ms").alias("week")
        )

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        arrival_ms = unix_millis("received_at")
        window_end_ms = col("window_start_ms") + HOUR_MS
        effective_arrival_ms = greatest(
            arrival_ms, lit(self.check_order(batch, commit) // MICROS_PER_MS)
        )
        is_final = effective_arrival_ms >= window_end_ms + self.grace_ms
        commit.append(self.set_aside, batch.filter(is_final))
        hourly_groups = batch.filter(~is_final).groupBy(*_KEY_COLUMNS)
        deltas = hourly_groups.agg(
            wide_sum(when(arrival_ms < window_end_ms, col("score"))).alias(
                "on_time_score"
            ),
            wide_sum(when(arrival_ms >= window_end_ms, col("score"))).alias(
                "late_score"
            ),
            wide_sum("score").alias("total_score"),
        )
        upsert_totals(commit, self.totals, scratch.keep(deltas))

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.totals)).drop("week")


class LiveUpdateFeed(InOrderJob):
    """Publishes the hourly team totals that changed in each `slot_ms` interval of arrival time.

    The feed is append-only: a slot's rows are written once, after the slot closes.
    """

    schema = f"{_TEAM_HOUR_SCHEMA}, received_at timestamp_ltz, score {WIDE_INTEGER}"
    totals = _team_hours_table("total_score bigint")
    feed = Table(
        "feed",
        f"{_TEAM_HOUR_SCHEMA}, slot_end_ms bigint, added_score bigint, total_score bigint, is_late boolean",
    )

    def __init__(self, spark: SparkSession, root: str, slot_ms: int = 5 * MINUTE_MS):
        super().__init__(spark, root)
        self.slot_ms = slot_ms

    def transform(self, events: DataFrame) -> DataFrame:
        slot_start = timestamp_millis(
            floor_to(unix_millis("received_at"), self.slot_ms)
        )
        return filter_valid_time_events(events).select(
            window_start(HOUR_MS), "team_name", slot_start.alias("received_at"), "score"
        )

    def take_in(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> DataFrame:
        return scratch.keep(_sum_by_slot(batch))

    def advance(self, rows: DataFrame, commit: Commit, scratch: Scratch) -> None:
        week = week_partition("window_start_ms").alias("week")
        slot_totals = _sum_by_slot(rows).select("*", week)
        previous_totals = commit.lookup(
            self.totals, rows.select(week, "window_start_ms", "team_name")
        )
        running_sum = F.sum("score").over(
            Window.partitionBy(*_KEY_COLUMNS).orderBy("received_at")
        )
        slot_end = unix_millis("received_at") + self.slot_ms
        updates = slot_totals.join(
            previous_totals, list(_KEY_COLUMNS), "left"
        ).withColumns(
            {
                "slot_end_ms": slot_end,
                "added_score": finalize_sum(col("score")),
                "total_score": finalize_sum(
                    running_sum + coalesce("total_score", lit(0))
                ),
                "is_late": slot_end > col("window_start_ms") + HOUR_MS,
            }
        )
        published = commit.append(self.feed, updates).groupBy(
            week, "window_start_ms", "team_name"
        )
        commit.upsert(
            self.totals,
            published.agg(max_by("total_score", "slot_end_ms").alias("total_score")),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.feed)


def _sum_by_slot(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start_ms", "team_name", "received_at").agg(
        wide_sum("score").alias("score")
    )
