"""Data quality audits for late-arriving events, duplicates and invalid timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    substring_index,
    try_multiply,
    unix_millis,
    when,
)

from scoreloom.functions.clock import HOUR_MS, MINUTE_MS, parse_datetime_ms, utc_date
from scoreloom.functions.sums import total, to_wide_integer
from scoreloom.functions.text import trim
from scoreloom.operators.event_time import DEFAULT_START_MS, is_plausible_time
from scoreloom.operators.parsing import LOG_LAYOUT
from scoreloom.sources.tables import EVENT_COLUMNS

# UTC offsets are multiples of 15 minutes, up to 14 hours.
ZONE_STEP_MS = 15 * MINUTE_MS
MAX_ZONE_OFFSET_MS = 14 * HOUR_MS


def late_arrivals_by_batch(events: DataFrame) -> DataFrame:
    """Return the event count, total score and share of the batch per `batch_date` and `days_late`."""
    days_late = datediff("batch_date", utc_date("timestamp_ms")).alias("days_late")
    lateness_stats = events.groupBy("batch_date", days_late).agg(
        count("*").alias("event_count"), total("score").alias("total_score")
    )
    batch_event_count = F.sum("event_count").over(Window.partitionBy("batch_date"))
    return lateness_stats.withColumn(
        "batch_share", col("event_count") / batch_event_count
    )


def duplicate_event_impact(events: DataFrame) -> DataFrame:
    """Return event counts and total scores before and after deduplication for users with duplicate events."""
    distinct_events = events.groupBy(*EVENT_COLUMNS).agg(count("*").alias("copies"))
    user_stats = distinct_events.groupBy("user_name").agg(
        F.sum("copies").alias("event_count"),
        total(to_wide_integer("score") * col("copies")).alias("total_score"),
        count("*").alias("distinct_events"),
        total("score").alias("distinct_score"),
    )
    return user_stats.filter(col("event_count") > col("distinct_events"))


def check_timestamp_consistency(events: DataFrame) -> DataFrame:
    """Compare the trailing datetime of each `line` with its epoch timestamp and count the results per `batch_date`.

    `verdict` is `equal`, `zone_offset` (differs by a plausible UTC offset), `different` or `unreadable`.
    """
    with_datetime = events.withColumn(
        "readable", trim(substring_index("line", LOG_LAYOUT.sep, -1))
    )
    with_offset = with_datetime.withColumn(
        "offset", parse_datetime_ms(col("readable")) - col("timestamp_ms")
    )
    offset = col("offset")
    verdict = (
        when(offset.isNull(), "unreadable")
        .when(offset == 0, "equal")
        .when(
            (offset % ZONE_STEP_MS == 0) & (F.abs(offset) <= MAX_ZONE_OFFSET_MS),
            "zone_offset",
        )
        .otherwise("different")
    )
    return with_offset.groupBy("batch_date", verdict.alias("verdict")).agg(
        count("*").alias("line_count")
    )


def timestamp_error_counts(events: DataFrame) -> DataFrame:
    """Count events and distinct users per `arrival_date` and `fault`. A spike suggests a bad client release.

    `fault` is `none` for plausible timestamps. Others are classified as `missing`, `unset`, `seconds` or
    `microseconds` (instead of milliseconds), or else `ahead` (after arrival) or `behind` (too long before arrival).
    """
    event_ms = col("timestamp_ms")
    arrival_ms = unix_millis("received_at")
    error_type = (
        when(is_plausible_time(event_ms), "none")
        .when(event_ms.isNull(), "missing")
        .when(event_ms <= DEFAULT_START_MS, "unset")
        .when(is_plausible_time(try_multiply(event_ms, lit(1000))), "seconds")
        .when(
            is_plausible_time(call_function("div", event_ms, lit(1000))), "microseconds"
        )
        .when(event_ms > arrival_ms, "ahead")
        .otherwise("behind")
    )
    return events.groupBy(
        utc_date(arrival_ms).alias("arrival_date"), error_type.alias("fault")
    ).agg(
        count("*").alias("event_count"), count_distinct("user_name").alias("user_count")
    )
