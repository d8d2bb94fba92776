"""Concurrent user metrics.

Events are grouped into time buckets whose length equals the activity timeout. Concurrency in a bucket
depends only on events in that bucket and the previous one, so buckets are processed independently.
This avoids both a global sort and sorting a user's full history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, max_by, struct, when

from scoreloom.functions.clock import HOUR_MS, floor_to
from scoreloom.operators.sessions import SESSION_GAP_MS, aggregate_activity_spans


def hourly_concurrency(
    events: DataFrame, timeout_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return `peak_users`, its earliest time `peak_ms`, and `mean_users` for each hour with online users.

    A user is online for `timeout_ms` after each timestamped event. `timeout_ms` must divide an hour evenly.
    """
    if timeout_ms <= 0 or HOUR_MS % timeout_ms:
        raise ValueError(f"the time online, {timeout_ms}, must divide an hour")
    bucket_start = floor_to("ms", timeout_ms)
    deltas = (
        _concurrency_deltas(events, timeout_ms)
        .groupBy("ms")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = deltas.withColumn(
        "users", F.sum("change").over(Window.partitionBy(bucket_start).orderBy("ms"))
    )
    return concurrency.groupBy(floor_to("ms", HOUR_MS).alias("window_start_ms")).agg(
        F.max("users").alias("peak_users"),
        max_by("ms", struct("users", -col("ms"))).alias("peak_ms"),
        (
            F.sum(col("change") * (bucket_start + timeout_ms - col("ms"))) / HOUR_MS
        ).alias("mean_users"),
    )


def _concurrency_deltas(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Return `(ms, change)` deltas for each user, assuming the online count resets to zero in every bucket."""
    first_event = struct(col("first_ms").alias("ms"), lit(True).alias("comes"))
    expiry = struct(
        (col("last_ms") + timeout_ms).alias("ms"), lit(False).alias("comes")
    )
    bounds = aggregate_activity_spans(events, timeout_ms).select(
        "user_name", inline(array(first_event, expiry))
    )
    buckets = bounds.groupBy(
        "user_name", floor_to("ms", timeout_ms).alias("start")
    ).agg(
        F.max(when(col("comes"), col("ms"))).alias("since"),
        F.max(when(~col("comes"), col("ms"))).alias("until"),
    )
    start = col("start")
    since = col("since")
    until = col("until")

    def delta(ms: Column, change: int, condition: Column) -> Column:
        return when(condition, struct(ms.alias("ms"), lit(change).alias("change")))

    # If a user has another event before timing out, the -1 and +1 deltas share a timestamp and cancel out.
    carried_over = until > start
    has_events = since.isNotNull()
    deltas = (
        delta(start, 1, carried_over),
        delta(least(until, since), -1, carried_over),
        delta(since, 1, has_events),
    )
    return buckets.select(inline(array(*deltas))).dropna()
