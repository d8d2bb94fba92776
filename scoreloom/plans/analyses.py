"""Analytical queries for contests, teams, players and log data quality."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.analytics import (
    audits,
    concurrency,
    contests,
    estimates,
    membership,
    players,
    rankings,
    team_windows,
)
from scoreloom.functions.clock import HOUR_MS
from scoreloom.functions.sums import finalize_sum_columns
from scoreloom.operators.event_time import repair_timestamps, window_start
from scoreloom.operators.sessions import sessionize
from scoreloom.plans.inputs import (
    load_live_events,
    load_logged_events,
    load_valid_time_live_events,
    load_valid_time_logged_events,
)
from scoreloom.sources.tables import load


def period_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate scores for each contest using its time range, key field and window length."""
    return contests.contest_scores(
        load_live_events(spark, sf_dir), load(spark, sf_dir, "score_periods")
    )


def period_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the teams or users in the top three ranks of each contest, including ties."""
    return contests.contest_winners(
        load_live_events(spark, sf_dir), load(spark, sf_dir, "score_periods")
    )


def user_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's all-time rank and score gap to the next rank from the raw logs."""
    return rankings.leaderboard(load_logged_events(spark, sf_dir))


def top_teams_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten teams per hour, with each team's top player."""
    return rankings.top_teams(load_valid_time_live_events(spark, sf_dir))


def team_daily_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standings at the end of each play day, with each team's previous rank."""
    return rankings.daily_standings(load_valid_time_live_events(spark, sf_dir))


def team_score_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum team scores over one-hour windows that slide every ten minutes."""
    return team_windows.sliding_totals(load_valid_time_live_events(spark, sf_dir))


def team_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's cumulative score by minute."""
    return team_windows.running_totals(load_valid_time_live_events(spark, sf_dir))


def team_score_repaired_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly team totals, falling back to arrival time when the event time is missing or invalid."""
    repaired_df = repair_timestamps(load(spark, sf_dir, "game_events"))
    return finalize_sum_columns(
        team_windows.repaired_sums(repaired_df, window_start(HOUR_MS))
    )


def team_member_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's contribution to each team, for allocating team rewards."""
    return membership.member_shares(load_live_events(spark, sf_dir))


def team_membership_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time intervals during which each player scored for each team."""
    return membership.stints(load_valid_time_live_events(spark, sf_dir))


def linked_team_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of teams linked by shared players, which may indicate collusion."""
    return membership.connected_team_components(load_live_events(spark, sf_dir))


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each player's score per session. A gap of more than five minutes ends a session."""
    return sessionize(load_valid_time_live_events(spark, sf_dir))


def user_best_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's highest score in any rolling 60-second window."""
    return players.best_rolling_score(load_valid_time_live_events(spark, sf_dir))


def player_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each daily cohort of new players, count those who scored again on each later day."""
    return players.retention(load_valid_time_live_events(spark, sf_dir))


def peak_concurrent_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute peak and mean concurrent players per hour, for server capacity planning."""
    return concurrency.hourly_concurrency(load_valid_time_live_events(spark, sf_dir))


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each daily batch belongs to other days, to decide how many batches a daily report needs."""
    return audits.late_arrivals_by_batch(load_valid_time_logged_events(spark, sf_dir))


def repeated_event_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the impact of duplicate events on each user's total, since scoring does not deduplicate."""
    return audits.duplicate_event_impact(load_logged_events(spark, sf_dir))


def readable_time_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the consistency of human-readable and epoch timestamps in each batch."""
    return audits.check_timestamp_consistency(
        load_valid_time_logged_events(spark, sf_dir)
    )


def clock_fault_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count affected events and players by arrival date and timestamp error type."""
    return audits.timestamp_error_counts(load(spark, sf_dir, "game_events"))


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active player counts."""
    return estimates.active_users(load_valid_time_live_events(spark, sf_dir))


def approx_user_total_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of all-time player scores, for setting reward tiers."""
    return estimates.user_total_percentiles(load_logged_events(spark, sf_dir))


def approx_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival delays per day, for tuning allowed lateness."""
    return estimates.arrival_delays(load_valid_time_live_events(spark, sf_dir))


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the teams and users that each account for at least 1% of all events."""
    return estimates.heavy_hitters(load_live_events(spark, sf_dir))
