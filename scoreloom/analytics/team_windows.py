"""Team totals over time: multi-grain rollups, sliding windows, running totals and sums after timestamp repair."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from scoreloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from scoreloom.functions.sums import finalize_sum, wide_sum, total
from scoreloom.operators.event_time import window_start
from scoreloom.operators.windows import sum_of, with_preceding_aggregates

# Ordered from finest to coarsest; each window length is a multiple of the previous one.
GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def rollup(events: DataFrame) -> DataFrame:
    """Return `total_score`, `event_count` and the exact `user_count` per `grain`, window and team.

    Each grain is aggregated from the per-user sums of the next finer grain, so totals are consistent
    across grains and the events are scanned once.
    """
    member_totals = events.select(
        "timestamp_ms", "team_name", "user_name", "score", lit(1).alias("event_count")
    )
    rollups = []
    for grain, window_ms in GRAINS.items():
        member_totals = member_totals.groupBy(
            window_start(window_ms).alias("timestamp_ms"), "team_name", "user_name"
        ).agg(
            wide_sum("score").alias("score"), F.sum("event_count").alias("event_count")
        )
        team_totals = member_totals.groupBy(
            col("timestamp_ms").alias("window_start_ms"), "team_name"
        ).agg(
            total("score").alias("total_score"),
            F.sum("event_count").alias("event_count"),
            count("*").alias("user_count"),
        )
        rollups.append(team_totals.select(lit(grain).alias("grain"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def sliding_totals(
    events: DataFrame, window_ms: int = HOUR_MS, slide_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Return team totals over sliding windows of `window_ms` that start every `slide_ms`.

    Events are pre-aggregated per slide interval, so only partial sums are exploded into the overlapping windows.
    """
    if slide_ms <= 0 or window_ms <= 0 or window_ms % slide_ms:
        raise ValueError(
            f"the window length {window_ms} must be a positive multiple of the slide {slide_ms}"
        )
    slide_totals = events.groupBy(
        window_start(slide_ms).alias("slide"), "team_name"
    ).agg(wide_sum("score").alias("score"))
    window_starts = sequence(
        col("slide") + slide_ms - window_ms, "slide", lit(slide_ms)
    )
    windows = slide_totals.withColumn("window_start_ms", explode(window_starts))
    totals = windows.groupBy("window_start_ms", "team_name").agg(
        total("score").alias("total_score")
    )
    window_end = (col("window_start_ms") + window_ms).alias("window_end_ms")
    return totals.select("window_start_ms", window_end, "team_name", "total_score")


def running_totals(events: DataFrame) -> DataFrame:
    """Return each team's `minute_score` and cumulative `running_score` for every minute in which it scored."""
    minute_totals = events.groupBy("team_name", window_start(MINUTE_MS)).agg(
        wide_sum("score").alias("score")
    )
    with_prefix_sum = with_preceding_aggregates(
        minute_totals,
        ["team_name"],
        col("window_start_ms"),
        WEEK_MS,
        before=sum_of("score"),
    )
    return with_prefix_sum.select(
        "team_name",
        "window_start_ms",
        finalize_sum(col("score")).alias("minute_score"),
        finalize_sum(col("before") + col("score")).alias("running_score"),
    )


def repaired_sums(repaired_events: DataFrame, window: Column) -> DataFrame:
    """Aggregate `repair_timestamps` output per `window` and team.

    Return `total_score` as a wide integer, along with `event_count` and the `repaired_events` count.
    """
    return repaired_events.groupBy(window, "team_name").agg(
        wide_sum("score").alias("total_score"),
        count("*").alias("event_count"),
        count_if("repaired").alias("repaired_events"),
    )
