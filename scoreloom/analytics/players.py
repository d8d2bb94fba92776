"""Player high scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, explode, lit, struct

from scoreloom.functions.clock import MINUTE_MS, floor_to, utc_date
from scoreloom.functions.sums import finalize_sum, wide_sum

_SPANS_PER_CHUNK = 60


def best_rolling_score(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Return each user's `best_score` over rolling windows of `window_ms` that end at one of their events.

    Ties are broken by the earliest `end_ms`. Each user's timeline is split into independently processed chunks.
    Each chunk includes the last `window_ms` of the previous one, so windows that cross a boundary are complete.
    """
    chunk_ms = window_ms * _SPANS_PER_CHUNK
    event_ms = col("timestamp_ms")
    timestamp_totals = events.groupBy("user_name", event_ms).agg(
        count("*").alias("events"), wide_sum("score").alias("score")
    )
    chunk_start = floor_to(event_ms, chunk_ms)
    chunks = timestamp_totals.withColumn("ahead", explode(lit([0, 1]))).filter(
        (col("ahead") == 0) | (event_ms + window_ms > chunk_start + chunk_ms)
    )
    chunk_window = Window.partitionBy("user_name", "chunk").orderBy(event_ms)

    def rolling_sum(sum_expr: Column) -> Column:
        # Subtracting two cumulative sums takes linear time; a sliding frame is recomputed for every row.
        preceding_sum = sum_expr.over(
            chunk_window.rangeBetween(Window.unboundedPreceding, -window_ms)
        )
        return sum_expr.over(chunk_window) - coalesce(preceding_sum, lit(0))

    rolling_totals = (
        chunks.withColumn("chunk", chunk_start + col("ahead") * chunk_ms)
        .withColumns(
            {
                "span_score": rolling_sum(F.sum("score")),
                "event_count": rolling_sum(F.sum("events")),
            }
        )
        .filter(col("ahead") == 0)
    )
    candidate = struct(
        finalize_sum(col("span_score")).alias("score"),
        (-event_ms).alias("earliness"),
        "event_count",
    )
    best_scores = rolling_totals.groupBy("user_name").agg(
        F.max(candidate).alias("best")
    )
    end_ms = (-col("best.earliness")).alias("end_ms")
    return best_scores.select(
        "user_name", end_ms, col("best.score").alias("best_score"), "best.event_count"
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute user retention by `cohort_date` (first play date) and `day_offset` (days since that date).

    Both window functions process at most one row per calendar day in each partition.
    """
    user_days = events.select(
        "user_name", utc_date("timestamp_ms").alias("play_date")
    ).distinct()
    cohorts = user_days.withColumn(
        "cohort_date", F.min("play_date").over(Window.partitionBy("user_name"))
    )
    day_offset = datediff("play_date", "cohort_date").alias("day_offset")
    counts = cohorts.groupBy("cohort_date", day_offset).agg(
        count("*").alias("active_users")
    )
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_size")
    )
