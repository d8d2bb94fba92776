"""Queries for individual scoring steps: filtering, windowing, key selection, aggregation and formatting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from scoreloom.functions.clock import MINUTE_MS, WEEK_MS, midnight_ms
from scoreloom.functions.formats import EVENT, TEAM_REPORT, USER_REPORT, render_template
from scoreloom.operators import event_time, totals
from scoreloom.operators.inspection import preview, trace_team_score
from scoreloom.plans.inputs import (
    load_live_events,
    load_logged_events,
    new_output_path,
    load_valid_time_live_events,
)
from scoreloom.sources.tables import EVENT_COLUMNS, load
from scoreloom.sources.text import read_lines, write_lines

ANALYSIS_START_MS = midnight_ms(dt.date(2024, 2, 26))
ANALYSIS_STOP_MS = ANALYSIS_START_MS + WEEK_MS


def _load_game_events(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "game_events").select(*EVENT_COLUMNS)


def filter_after_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events after the default start time, which excludes timestamps from uninitialized clocks."""
    return event_time.filter_time_range(_load_game_events(spark, sf_dir))


def filter_time_range(
    spark: SparkSession,
    sf_dir: str,
    start_ms: int = ANALYSIS_START_MS,
    stop_ms: int = ANALYSIS_STOP_MS,
) -> DataFrame:
    """Return events with an event time strictly between `start_ms` and `stop_ms`, regardless of arrival time."""
    return event_time.filter_time_range(
        _load_game_events(spark, sf_dir), start_ms, stop_ms
    )


def assign_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events in the supported date range, with their event time as a timestamp."""
    return event_time.with_event_time(_load_game_events(spark, sf_dir))


def assign_fixed_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events in the supported date range, with their timestamp and one-minute tumbling window."""
    return event_time.with_fixed_window(_load_game_events(spark, sf_dir), MINUTE_MS)


def select_key(
    spark: SparkSession, sf_dir: str, key_field: str = totals.TEAM
) -> DataFrame:
    """Return each event's user, team and the grouping key selected by `key_field`."""
    return load_live_events(spark, sf_dir).select(
        "user_name", "team_name", totals.score_key(key_field)
    )


def project_key_score(
    spark: SparkSession, sf_dir: str, key_field: str = totals.USER
) -> DataFrame:
    """Project each event to a (key, score) pair."""
    return totals.to_key_score_pairs(load_live_events(spark, sf_dir), key_field)


def sum_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's net bonus."""
    return totals.sum_per_key(load(spark, sf_dir, "bonus_scores"))


def sum_score_by_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum scores by the key fields `team`, `user` and `Team`. Matching is case-sensitive, so `Team` groups by user."""
    return totals.sum_by_fields(
        load_live_events(spark, sf_dir), ("team", "user", "Team")
    )


def sum_per_key_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-minute team totals from live events."""
    return totals.team_window_totals(
        load_valid_time_live_events(spark, sf_dir), MINUTE_MS
    )


def window_result_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-minute team totals with the window start as the result timestamp."""
    result_time = timestamp_millis("window_start_ms").alias("result_time")
    return sum_per_key_window(spark, sf_dir).select(
        result_time, "team_name", "total_score"
    )


def format_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each event as it appears in trace output."""
    return load_live_events(spark, sf_dir).select(render_template(EVENT).alias("line"))


def format_user_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format user totals from live events as report lines."""
    return totals.user_totals(load_live_events(spark, sf_dir)).select(
        render_template(USER_REPORT).alias("line")
    )


def format_team_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format per-minute team totals from live events as report lines."""
    return sum_per_key_window(spark, sf_dir).select(
        render_template(TEAM_REPORT).alias("line")
    )


def written_user_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the user report for live events to text files and read the lines back."""
    output_path = new_output_path(spark)
    write_lines(format_user_score(spark, sf_dir), col("line"), output_path)
    return read_lines(spark, output_path).select("line")


def trace_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a text trace of every record at each of the five stages of the per-minute team job."""
    return trace_team_score(load_logged_events(spark, sf_dir))


def head_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten arbitrary events that the team job would score, for spot-checking a large input."""
    return preview(load_logged_events(spark, sf_dir))
