"""Score totals per key.

Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from scoreloom.functions.sums import wide_sum, total
from scoreloom.operators.event_time import with_fixed_window

TEAM = "team"
USER = "user"


def score_key(key_field: Column | str | None) -> Column:
    """Return the `score_key` column: the team name if `key_field` is exactly `team`, otherwise the user name."""
    if isinstance(key_field, Column):
        return (
            when(key_field == TEAM, col("team_name"))
            .otherwise(col("user_name"))
            .alias("score_key")
        )
    return col("team_name" if key_field == TEAM else "user_name").alias("score_key")


def to_key_score_pairs(events: DataFrame, key_field: str) -> DataFrame:
    """Return one `(score_key, score)` row per event."""
    return events.select(score_key(key_field), "score")


def sum_per_key(pairs: DataFrame) -> DataFrame:
    """Return `(score_key, total_score)` per key, ignoring pairs with a null key or score."""
    non_null_pairs = pairs.filter(isnotnull("score_key") & isnotnull("score"))
    return non_null_pairs.groupBy("score_key").agg(total("score").alias("total_score"))


def sum_by_field(events: DataFrame, key_field: str) -> DataFrame:
    """Return `(score_key, total_score)` per team or per user."""
    return sum_per_key(to_key_score_pairs(events, key_field))


def user_totals(events: DataFrame) -> DataFrame:
    """Return each user's all-time `(user_name, total_score)` across all teams."""
    return sum_by_field(events, USER).withColumnRenamed("score_key", "user_name")


def sum_by_fields(events: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Return `(key_field, score_key, total_score)` for multiple key fields in a single pass over the events."""
    subtotals = events.groupBy("user_name", "team_name").agg(
        wide_sum("score").alias("score")
    )
    exploded = subtotals.withColumn(
        "key_field", explode(lit(list(dict.fromkeys(key_fields))))
    )
    return exploded.groupBy("key_field", score_key(col("key_field"))).agg(
        total("score").alias("total_score")
    )


def windowed_totals(events: DataFrame, key_field: str, window_ms: int) -> DataFrame:
    """Return `(window_start_ms, window_end_ms, score_key, total_score)` for each window and key with events."""
    windowed = with_fixed_window(events, window_ms)
    totals = windowed.groupBy("window_start_ms", score_key(key_field)).agg(
        total("score").alias("total_score")
    )
    window_end = (col("window_start_ms") + window_ms).alias("window_end_ms")
    return totals.select("window_start_ms", window_end, "score_key", "total_score")


def team_window_totals(events: DataFrame, window_ms: int) -> DataFrame:
    """Return `windowed_totals` per team, with the key column renamed to `team_name`."""
    return windowed_totals(events, TEAM, window_ms).withColumnRenamed(
        "score_key", "team_name"
    )
