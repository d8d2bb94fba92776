"""Sessionization of user events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from scoreloom.functions.clock import MINUTE_MS, floor_to
from scoreloom.functions.sums import finalize_sum, wide_sum
from scoreloom.operators.event_time import window_start

SESSION_GAP_MS = 5 * MINUTE_MS

_GAPS_PER_CHUNK = 1024
_SPAN_COLUMNS = ("user_name", "first_ms", "last_ms")


def aggregate_activity_spans(
    events: DataFrame, gap_ms: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate events to `(user_name, first_ms, last_ms)` and `agg_exprs` per user and `gap_ms` window.

    A user's events in one window always belong to the same session. Pre-aggregating them before
    the shuffle reduces even the most active user to one row per window.
    """
    bounds = (
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )
    return (
        events.groupBy("user_name", window_start(gap_ms))
        .agg(*bounds, *agg_exprs)
        .drop("window_start_ms")
    )


def merge_spans(spans: DataFrame, gap_ms: int, *sum_exprs: Column) -> DataFrame:
    """Merge each user's `[first_ms, last_ms]` spans that overlap or are at most `gap_ms` apart.

    `sum_exprs` sum additional columns per session; each must be aliased to its input column's name.

    Each user's timeline is split into chunks that are merged independently. Only sessions within
    `gap_ms` of a chunk boundary, at most two per chunk, are then merged across chunks.
    """
    chunk_ms = gap_ms * _GAPS_PER_CHUNK
    chunk = col("chunk")
    first_chunk = floor_to("first_ms", chunk_ms)
    chunk_starts = sequence(first_chunk, floor_to("last_ms", chunk_ms), lit(chunk_ms))
    # A span is replicated to every chunk it overlaps. Keep its metrics only in the first to avoid double counting.
    metrics = {
        name: when(chunk == first_chunk, col(name))
        for name in spans.columns
        if name not in _SPAN_COLUMNS
    }
    sessions = _merge_in_chunks(
        spans.withColumn("chunk", explode(chunk_starts)).withColumns(metrics),
        gap_ms,
        sum_exprs,
    )
    is_interior = (col("first_ms") - chunk >= gap_ms) & (
        chunk + chunk_ms - col("last_ms") > gap_ms
    )
    return _merge_in_chunks(
        sessions.withColumn("chunk", when(is_interior, chunk)), gap_ms, sum_exprs
    ).drop("chunk")


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return `(user_name, first_ms, last_ms, event_count, total_score)` per session of timestamped events.

    An inactivity gap longer than `gap_ms` ends a session.
    """
    score_sum = wide_sum("score").alias("score")
    spans = aggregate_activity_spans(
        events, gap_ms, count("*").alias("event_count"), score_sum
    )
    sessions = merge_spans(
        spans, gap_ms, F.sum("event_count").alias("event_count"), score_sum
    )
    return sessions.withColumn("total_score", finalize_sum(col("score"))).drop("score")


def _merge_in_chunks(
    spans: DataFrame, gap_ms: int, sum_exprs: Sequence[Column]
) -> DataFrame:
    chunk_window = Window.partitionBy("user_name", "chunk").orderBy(
        "first_ms", "last_ms"
    )
    max_preceding_end = F.max("last_ms").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("after_pause", col("first_ms") - max_preceding_end > gap_ms)
        .withColumn("session", count_if("after_pause").over(running_window))
        .groupBy("user_name", "chunk", "session")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *sum_exprs
        )
        .drop("session")
    )
