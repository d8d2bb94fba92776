"""Queries that replay archived tables through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.inputs import new_output_path
from scoreloom.sources.tables import load
from scoreloom.streaming.lapses import LiveLapses
from scoreloom.streaming.logs import LiveIngest, LiveTeamMinutes, LiveUserTotals
from scoreloom.streaming.milestones import LiveMilestones
from scoreloom.streaming.players import (
    LiveActivity,
    LiveLeaderboard,
    LiveTotalsAfterBackfill,
)
from scoreloom.streaming.replay import replay
from scoreloom.streaming.resends import LiveResendFilter
from scoreloom.streaming.robots import LiveRobotWithholding
from scoreloom.streaming.sessions import LiveSessions
from scoreloom.streaming.team_hours import (
    LiveFinalTotals,
    LiveRepairedTotals,
    LiveUpdateFeed,
)


def stream_parse_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest log lines as a stream and return the combined event and quarantine tables."""
    return replay(LiveIngest(spark, new_output_path(spark)), sf_dir)


def stream_user_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update all-time user totals as log lines arrive."""
    return replay(LiveUserTotals(spark, new_output_path(spark)), sf_dir)


def stream_team_score_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update per-minute team totals with no limit on allowed lateness."""
    return replay(LiveTeamMinutes(spark, new_output_path(spark)), sf_dir)


def stream_user_score_after_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill user totals from the raw logs, then update them from live events."""
    job = LiveTotalsAfterBackfill(spark, new_output_path(spark))
    job.backfill(load(spark, sf_dir, "game_lines"))
    return replay(job, sf_dir)


def stream_team_score_repaired_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly team totals, repairing invalid timestamps instead of dropping the events."""
    return replay(LiveRepairedTotals(spark, new_output_path(spark)), sf_dir)


def stream_team_score_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly team totals, finalizing each window two hours after it ends."""
    return replay(LiveFinalTotals(spark, new_output_path(spark)), sf_dir)


def stream_team_score_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a change feed of hourly team totals at five-minute intervals of arrival time."""
    return replay(LiveUpdateFeed(spark, new_output_path(spark)), sf_dir)


def stream_drop_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop duplicate events that arrive within 24 hours of a previous occurrence."""
    return replay(LiveResendFilter(spark, new_output_path(spark)), sf_dir)


def stream_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a daily leaderboard of the top ten players."""
    return replay(LiveLeaderboard(spark, new_output_path(spark)), sf_dir)


def stream_session_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain session counts and durations, grouped by the hour in which each session ends."""
    return replay(LiveSessions(spark, new_output_path(spark)), sf_dir)


def stream_team_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one notification each time a team reaches a new multiple of 1000 points."""
    return replay(LiveMilestones(spark, new_output_path(spark)), sf_dir)


def stream_withhold_robots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain team totals, excluding points sent while a player is flagged as a robot."""
    return replay(LiveRobotWithholding(spark, new_output_path(spark)), sf_dir)


def stream_lapsed_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a notification when a player has been inactive for three days, and record when they return."""
    return replay(LiveLapses(spark, new_output_path(spark)), sf_dir)


def stream_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain approximate counts of active players and teams per hour."""
    return replay(LiveActivity(spark, new_output_path(spark)), sf_dir)
