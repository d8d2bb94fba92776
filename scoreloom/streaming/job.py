"""Base classes for streaming jobs, providing a checkpoint, a store and one commit per micro-batch."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.clock import HOUR_MS, MICROS_PER_MS, WEEK_MS, window_index
from scoreloom.sources.files import FileSystem
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Store, Table
from scoreloom.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Applied unless set on the session. State grows with the number of players, so it must stay off-heap.
# No-data micro-batches are disabled because no job emits output without new input.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Start queries one at a time so that each one picks up the defaults.
_QUERY_START_LOCK = threading.Lock()

# Sentinel that precedes any real arrival time, in epoch microseconds.
MIN_TIMESTAMP = -(1 << 63)

_BUFFER_PERIOD_US = HOUR_MS * MICROS_PER_MS
_MAX_TIME_JUMP_US = WEEK_MS * MICROS_PER_MS


class LiveJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`.

    Spark can replay the last micro-batch after a restart. The batch ID is committed atomically
    with the batch's changes, so a batch that has already been applied is skipped.
    """

    # Names of the input tables the job reads as streams.
    inputs: tuple[str, ...] = ("game_events",)
    # Whether a replay delivers the input in arrival order.
    in_arrival_order = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. For aggregations, each micro-batch contains only the updated groups."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit: Commit, scratch: Scratch) -> None:
        """Apply one micro-batch of `transform` output to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest commit."""

    def finish(self) -> None:
        """Signal the end of input. Call this after the query has stopped."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        after_batch: Callable[[], object] = lambda: None,
    ) -> StreamingQuery:
        """Start or resume the query, using `every` as the trigger interval or `availableNow` if it is unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._apply_once(batch_df, batch_id)
            after_batch()

        checkpoint = f"{self.store.root}/_checkpoint"
        if "batch_id" in self.store.progress and not FileSystem(
            self.spark, checkpoint
        ).exists(checkpoint):
            raise FileNotFoundError(
                f"without {checkpoint} it is unknown which input the store has taken in"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        with _QUERY_START_LOCK, _session_defaults(self.spark, STREAM_DEFAULTS):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.progress.get("batch_id", -1):
            # The batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with Scratch(self.spark) as scratch, self.store.commit() as commit:
            self.apply(batch_df, commit, scratch)
            for table in commit.tables.values():
                commit.compact(table)
            commit.progress["batch_id"] = batch_id
        log.info("%s committed %s", type(self).__name__, self.store.progress)


class OrderCheckedJob(LiveJob):
    """A job that expects events in `received_at` order and detects out-of-order rows.

    The watermark (`frontier`) tracks the latest arrival time of previous micro-batches. Older rows
    are counted in `out_of_order_rows` and copied to the `out_of_order` table.
    """

    out_of_order = Table("out_of_order", SCHEMAS["game_events"])

    def check_order(self, batch_df: DataFrame, commit: Commit) -> int:
        """Record a micro-batch's out-of-order rows and return the previous watermark, in epoch microseconds."""
        arrival = unix_micros("received_at")
        progress = commit.progress
        watermark = progress.get("frontier", MIN_TIMESTAMP)
        min_us, max_us, num_late = batch_df.agg(
            F.min(arrival), F.max(arrival), count_if(arrival < watermark)
        ).first()
        progress["out_of_order_rows"] = progress.get("out_of_order_rows", 0) + num_late
        if num_late:
            commit.append(self.out_of_order, batch_df.filter(arrival < watermark))
        if max_us is not None:
            # A large jump may be one bad timestamp, so it moves the watermark only once the next batch confirms it.
            baseline = progress.get("frontier", min_us)
            confirmed = min(max_us, progress.get("newest", min_us))
            progress["frontier"] = max(
                baseline,
                max_us if max_us - baseline <= _MAX_TIME_JUMP_US else confirmed,
            )
            progress["newest"] = max_us
        return watermark


class InOrderJob(LiveJob):
    """A job that buffers each row until no earlier row, or row to be processed with it, can still arrive.

    Input arrives in `received_at` order, but a micro-batch may end anywhere, even between rows with
    the same timestamp. Rows at or after the watermark (`frontier`) are appended once to a buffer
    table and released by a later micro-batch or by `finish`. Out-of-order rows are applied
    immediately and counted in `out_of_order_rows`.
    """

    # DDL schema of the job's input rows.
    schema: str

    @property
    def waiting(self) -> Table:
        return Table("waiting", f"{self.schema}, period bigint", partition="period")

    @abstractmethod
    def advance(self, rows: DataFrame, commit: Commit, scratch: Scratch) -> None:
        """Apply newly released rows, all of which arrived after the previously released ones."""

    def take_in(
        self, batch_df: DataFrame, commit: Commit, scratch: Scratch
    ) -> DataFrame:
        """Convert a micro-batch to rows matching `schema`."""
        return batch_df

    def take_and_measure(
        self,
        batch_df: DataFrame,
        commit: Commit,
        scratch: Scratch,
        *metric_exprs: Column,
    ) -> tuple[DataFrame, dict]:
        """Return the `take_in` rows and the values of `metric_exprs`, named aggregates over their `received_at`.

        Any extra values a subclass returns in the dict are passed to `advance` as keyword arguments.
        """
        rows = self.take_in(batch_df, commit, scratch)
        return rows, rows.agg(*metric_exprs).first().asDict()

    def frontier(self, max_arrival_us: int, commit: Commit) -> int:
        """Return the watermark: the arrival time before which the input is complete, in epoch microseconds."""
        return max_arrival_us

    def apply(self, batch_df: DataFrame, commit: Commit, scratch: Scratch) -> None:
        arrival = unix_micros("received_at")
        progress = commit.progress
        prev_watermark = progress.get("frontier", MIN_TIMESTAMP)
        max_arrival_expr = coalesce(F.max(arrival), lit(MIN_TIMESTAMP)).alias("newest")
        num_late_expr = count_if(arrival < prev_watermark).alias("out_of_order")
        rows, metrics = self.take_and_measure(
            batch_df, commit, scratch, max_arrival_expr, num_late_expr
        )
        max_arrival_us = metrics.pop("newest")
        num_late = metrics.pop("out_of_order")
        progress["out_of_order_rows"] = progress.get("out_of_order_rows", 0) + num_late
        progress["newest"] = max(max_arrival_us, progress.get("newest", MIN_TIMESTAMP))
        progress["frontier"] = watermark = max(
            prev_watermark, self.frontier(progress["newest"], commit)
        )

        periods = map(int, commit.partitions(self.waiting))
        due_periods = [
            period for period in periods if period * _BUFFER_PERIOD_US < watermark
        ]
        if watermark > prev_watermark or num_late:
            buffered_df = (
                commit.read(self.waiting, due_periods)
                .filter(arrival >= prev_watermark)
                .drop("period")
            )
            self.advance(
                buffered_df.unionByName(rows).filter(arrival < watermark),
                commit,
                scratch,
                **metrics,
            )
        commit.clear(
            self.waiting,
            [
                period
                for period in due_periods
                if (period + 1) * _BUFFER_PERIOD_US <= watermark
            ],
        )
        if max_arrival_us >= watermark:
            period = window_index(arrival, _BUFFER_PERIOD_US)
            commit.append(
                self.waiting,
                rows.filter(arrival >= watermark).withColumn("period", period),
            )

    def finish(self) -> None:
        if self.store.folders(self.waiting):
            with Scratch(self.spark) as scratch, self.store.commit() as commit:
                rows = commit.read(self.waiting).filter(
                    unix_micros("received_at") >= commit.progress["frontier"]
                )
                self.advance(rows.drop("period"), commit, scratch)
                commit.clear(self.waiting)


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts; the query keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
