"""Player behaviour features. None is derived from the text of a name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    stddev,
    when,
)

from scoreloom.functions.clock import HOUR_MS, window_index
from scoreloom.operators.sessions import SESSION_GAP_MS

SCORE_LIMIT = 100


def clipped_score() -> Column:
    """Clip the score to plus or minus `SCORE_LIMIT`, so that an outlier cannot dominate a model."""
    return greatest(lit(-SCORE_LIMIT), least(lit(SCORE_LIMIT), "score"))


def build_player_profiles(events: DataFrame) -> DataFrame:
    """Return one row per user with `event_count` and these features, which are null if data is insufficient:

    - `mean_score`, `score_spread`: mean and standard deviation of the clipped score.
    - `pace`, `pace_spread`: mean and standard deviation of the log gaps between events within a session.
    - `session_size`: log of the number of events per session.
    - `hours_of_day`: number of distinct hours of the day in which the user is active.
    - `extreme_share`, `repeat_share`: fractions of events beyond the score limit and with a duplicate timestamp.

    Gaps are computed per user and hour, which reduces skew by spreading a busy user over many tasks. Each
    partition overlaps the end of the previous hour, so gaps that cross an hour boundary are still counted.
    """
    per_timestamp = events.groupBy("user_name", "timestamp_ms").agg(
        count("*").alias("events"),
        avg(clipped_score()).alias("score"),
        count_if(clipped_score() != col("score")).alias("extremes"),
    )
    prev_timestamp = lag("timestamp_ms").over(
        Window.partitionBy("user_name", "hour").orderBy("timestamp_ms")
    )
    hour, overlap_hour = (
        window_index(col("timestamp_ms") + offset, HOUR_MS)
        for offset in (0, SESSION_GAP_MS)
    )
    with_overlap = per_timestamp.withColumn(
        "hour", explode(sequence(hour, overlap_hour))
    )
    with_gaps = with_overlap.withColumn(
        "pause", col("timestamp_ms") - prev_timestamp
    ).filter(col("hour") == hour)
    log_gap = when(col("pause") <= SESSION_GAP_MS, log("pause"))
    hour_bit = call_function("shiftleft", lit(1), pmod("hour", lit(24)).cast("int"))
    return with_gaps.groupBy("user_name").agg(
        F.sum("events").alias("event_count"),
        avg("score").alias("mean_score"),
        stddev("score").alias("score_spread"),
        avg(log_gap).alias("pace"),
        stddev(log_gap).alias("pace_spread"),
        log(count("*") / count_if(log_gap.isNull())).alias("session_size"),
        bit_count(bit_or(hour_bit)).cast("double").alias("hours_of_day"),
        (F.sum("extremes") / F.sum("events")).alias("extreme_share"),
        (1 - count("*") / F.sum("events")).alias("repeat_share"),
    )
