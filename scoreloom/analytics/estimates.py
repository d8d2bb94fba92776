"""Approximate aggregates using mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    unix_millis,
    when,
)

from scoreloom.functions import sketches
from scoreloom.functions.clock import utc_date
from scoreloom.operators.totals import TEAM, USER, score_key, user_totals


def active_users(events: DataFrame) -> DataFrame:
    """Return the exact `event_count` and approximate daily and trailing 7-day active users per `play_date`."""
    partial_sketches = sketches.group_by_salted_keys(
        events, utc_date("timestamp_ms").alias("day")
    ).agg(
        count("*").alias("events"), sketches.distinct_sketch("user_name").alias("users")
    )
    exploded = partial_sketches.withColumn("days_later", explode(lit(list(range(7)))))
    is_same_day = col("days_later") == 0
    estimates = exploded.groupBy(date_add("day", "days_later").alias("play_date")).agg(
        F.sum(when(is_same_day, col("events"))).alias("event_count"),
        hll_sketch_estimate(hll_union_agg(when(is_same_day, col("users")))).alias(
            "daily_users"
        ),
        hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
    )
    return estimates.filter(isnotnull("event_count"))


def user_total_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of user totals as `(pct, cutoff_score)`. Return no rows if there are no users."""
    partial_sketches = sketches.group_by_salted_keys(user_totals(events)).agg(
        sketches.quantile_sketch("total_score").alias("totals")
    )
    quantiles = partial_sketches.agg(
        sketches.merged_quantiles("totals", [pct / 100 for pct in range(1, 100)]).alias(
            "cutoffs"
        )
    )
    exploded = quantiles.select(posexplode("cutoffs").alias("position", "cutoff_score"))
    return exploded.select((col("position") + 1).alias("pct"), "cutoff_score")


def arrival_delays(events: DataFrame) -> DataFrame:
    """Return the exact event count and maximum delay, and approximate p50, p95 and p99 delays per `arrival_date`."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    arrival_ms = unix_millis("received_at")
    delays = events.select(
        utc_date(arrival_ms).alias("arrival_date"),
        (arrival_ms - col("timestamp_ms")).alias("delay"),
    )
    partial_sketches = sketches.group_by_salted_keys(delays, "arrival_date").agg(
        count("*").alias("events"),
        F.max("delay").alias("longest"),
        sketches.quantile_sketch("delay").alias("delays"),
    )
    daily_stats = partial_sketches.groupBy("arrival_date").agg(
        F.sum("events").alias("event_count"),
        F.max("longest").alias("max_delay_ms"),
        sketches.merged_quantiles("delays", list(quantiles.values())).alias("cutoffs"),
    )
    return daily_stats.withColumns(
        {name: get("cutoffs", i) for i, name in enumerate(quantiles)}
    ).drop("cutoffs")


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return teams and users that account for at least `min_share` of all events, with their `estimated_events`.

    The estimation error is below 5% of the threshold, so there are no false negatives and no key
    with a share below `0.9 * min_share` is returned.
    """
    keyed_events = events.withColumn("key_field", explode(lit([TEAM, USER])))
    partial_sketches = sketches.group_by_salted_keys(keyed_events, "key_field").agg(
        count("*").alias("events"),
        sketches.frequency_sketch(score_key(col("key_field")), 0.9 * min_share).alias(
            "keys"
        ),
    )
    frequencies = partial_sketches.groupBy("key_field").agg(
        F.sum("events").alias("events"),
        sketches.merged_frequencies("keys", 0.9 * min_share).alias("keys"),
    )
    frequent_keys = frequencies.select("*", inline("keys")).filter(
        col("count") >= col("events") * (0.95 * min_share)
    )
    return frequent_keys.select(
        "key_field",
        col("item").alias("score_key"),
        col("count").alias("estimated_events"),
    )
