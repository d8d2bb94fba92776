"""Score multiple contests, each with its own time range, key field and window, in one pass over the events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from scoreloom.functions.clock import floor_to
from scoreloom.functions.sums import total
from scoreloom.operators.event_time import DEFAULT_START_MS
from scoreloom.operators.intervals import join_intervals
from scoreloom.operators.totals import score_key
from scoreloom.operators.windows import top_n_per_group


def _join_contest_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    start_ms = coalesce("start_ms", lit(DEFAULT_START_MS)).alias("start_ms")
    period_configs = periods.select(
        "period_id", start_ms, "stop_ms", "key_field", "window_ms"
    )
    return join_intervals(events, period_configs).select(
        "*", score_key(col("key_field"))
    )


def contest_scores(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Return `total_score` per `period_id`, `window_start_ms` and `score_key`.

    A period without a positive `window_ms` is treated as a single window beginning at the period start.
    """
    window_ms = col("window_ms")
    window_start_ms = when(
        window_ms > 0, floor_to("timestamp_ms", window_ms)
    ).otherwise(col("start_ms"))
    group_keys = ("period_id", window_start_ms.alias("window_start_ms"), "score_key")
    return (
        _join_contest_periods(events, periods)
        .groupBy(*group_keys)
        .agg(total("score").alias("total_score"))
    )


def contest_winners(
    events: DataFrame, periods: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Rank keys by period total and return those with `place` up to `max_rank`. Ties share a rank and leave gaps.

    Ranks are computed on distinct totals and joined back, so any number of keys can tie.
    """
    totals = (
        _join_contest_periods(events, periods)
        .groupBy("period_id", "score_key")
        .agg(total("score").alias("total_score"))
    )
    score_counts = totals.groupBy("period_id", "total_score").agg(
        count("*").alias("ties")
    )
    sort_order = [desc("total_score")]
    cumulative_count = F.sum("ties").over(
        Window.partitionBy("period_id").orderBy(*sort_order)
    )
    top_scores = (
        top_n_per_group(score_counts, ["period_id"], sort_order, max_rank)
        .withColumn("place", cumulative_count - col("ties") + 1)
        .filter(col("place") <= max_rank)
    )
    winners = totals.join(top_scores, ["period_id", "total_score"])
    return winners.select(
        "period_id", "score_key", "total_score", col("place").cast("int")
    )
