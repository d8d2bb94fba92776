"""Streaming deduplication of events resent by devices."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from scoreloom.functions.clock import DAY_MS, MICROS_PER_MS, window_index
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, SCHEMAS
from scoreloom.streaming.job import MIN_TIMESTAMP, OrderCheckedJob


class LiveResendFilter(OrderCheckedJob):
    """Appends each event unless a duplicate, kept or dropped, arrived at most `memory_ms` before it.

    Events must arrive in `received_at` order. Spark's built-in deduplication is unsuitable: it expires
    state a fixed time after an event's first occurrence, and eviction depends on micro-batch boundaries.

    Arrival time is bucketed into periods of `memory_ms`. Only an event's first arrival in a period can
    be kept, and only its last arrival in the previous period can suppress it. Any number of duplicates
    therefore aggregate to one row before the shuffle, and the job retains only two periods of state.

    An out-of-order row is also dropped if an already processed duplicate has an arrival time at most
    `memory_ms` after its own. Rows from before the current period cannot be checked against the
    retained state and are quarantined in `set_aside`.
    """

    kept = Table("kept_events", SCHEMAS["game_events"])
    set_aside = Table("set_aside", SCHEMAS["game_events"])
    recent = Table(
        "recent_arrivals",
        f"{EVENT_SCHEMA}, first bigint, last bigint, period bigint",
        partition="period",
        order="timestamp_ms",
    )

    def __init__(self, spark: SparkSession, root: str, memory_ms: int = DAY_MS):
        super().__init__(spark, root)
        self.memory_ms = memory_ms

    def transform(self, events: DataFrame) -> DataFrame:
        period = window_index(unix_millis("received_at"), self.memory_ms)
        return filter_complete_events(events).withColumn("period", period)

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        watermark = commit.progress.get("frontier", MIN_TIMESTAMP)
        is_current = col("period") >= watermark // (self.memory_ms * MICROS_PER_MS)
        arrival_us = unix_micros("received_at")
        observation = Observation()
        arrival_bounds = (
            F.min(arrival_us).alias("first"),
            F.max(arrival_us).alias("last"),
        )
        event_groups = (
            batch.observe(observation, *arrival_bounds)
            .filter(is_current)
            .groupBy(*EVENT_COLUMNS, "period")
        )
        new_arrivals = commit.append(self.recent, event_groups.agg(*arrival_bounds))

        # Spark may discard observed metrics from a stage that produced no rows.
        is_ordered = (
            bool(new_arrivals.inputFiles()) and observation.get["first"] >= watermark
        )
        self.check_order(self._ends(**observation.get) if is_ordered else batch, commit)
        if commit.progress["out_of_order_rows"] > self.store.progress.get(
            "out_of_order_rows", 0
        ):
            commit.append(self.set_aside, batch.filter(~is_current))

        # A stored arrival can only suppress duplicates up to the period after its own.
        max_period = (
            max(map(int, self.store.partitions(self.recent)), default=MIN_TIMESTAMP) + 1
        )
        stored_arrivals = self.store.lookup(
            self.recent,
            new_arrivals.filter(col("period") <= max_period).select(*EVENT_COLUMNS),
        )
        commit.append(self.kept, self._without_resends(new_arrivals, stored_arrivals))
        commit.clear(self.recent, sorted(map(int, commit.partitions(self.recent)))[:-2])

    def result(self) -> DataFrame:
        return self.store.read(self.kept)

    def _ends(self, first: int, last: int) -> DataFrame:
        """Return the first and last arrival times, which are all `check_order` needs for an in-order micro-batch."""
        arrivals = self.spark.range(1, numPartitions=1).select(
            explode(lit([first, last])).alias("arrival")
        )
        return arrivals.select(timestamp_micros("arrival").alias("received_at"))

    def _without_resends(
        self, new_arrivals: DataFrame, stored_arrivals: DataFrame
    ) -> DataFrame:
        arrivals = new_arrivals.withColumn("is_new", lit(True)).unionByName(
            stored_arrivals.withColumn("is_new", lit(False))
        )
        event_window = Window.partitionBy(*EVENT_COLUMNS).orderBy(
            "first", "is_new", "last"
        )
        previous_us = F.max("last").over(
            event_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        stored_us = when(~col("is_new"), col("first"))
        next_stored_us = F.min(stored_us).over(
            event_window.rowsBetween(1, Window.unboundedFollowing)
        )
        min_gap_us = least(col("first") - previous_us, next_stored_us - col("first"))
        flagged = arrivals.withColumn(
            "is_resend", min_gap_us <= self.memory_ms * MICROS_PER_MS
        )
        return flagged.filter("is_new AND is_resend IS NOT TRUE").withColumn(
            "received_at", timestamp_micros("first")
        )
