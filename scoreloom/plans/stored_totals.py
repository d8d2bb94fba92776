"""Queries that run a batch job end to end against an empty store and return its stored output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from scoreloom.functions.clock import date_literal
from scoreloom.functions.sums import finalize_sum_columns
from scoreloom.jobs import corrections, incremental, retention, team_tables, warehouse
from scoreloom.jobs.comparison import write_report_changes
from scoreloom.jobs.daily_reports import DAILY_REPORT, backfill_daily_reports
from scoreloom.jobs.reconciliation import write_reconciled_reports
from scoreloom.jobs.reports import write_user_report
from scoreloom.plans.inputs import new_output_path, new_store
from scoreloom.sources.tables import load


def score_reports_reconciled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish both reports and the quarantined lines together, and return their control totals."""
    return write_reconciled_reports(
        spark, load(spark, sf_dir, "game_lines"), new_output_path(spark)
    )


def team_score_daily_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each day's hourly team report from that day's batch and the next."""
    store = new_store(spark)
    backfill_daily_reports(store, load(spark, sf_dir, "game_lines"))
    return store.read(DAILY_REPORT)


def user_totals_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge the daily batches into the all-time user totals."""
    store = new_store(spark)
    incremental.merge_user_totals(store, load(spark, sf_dir, "game_lines"))
    return finalize_sum_columns(store.read(incremental.USER_TOTALS))


def team_totals_late_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge the daily batches into the hourly team totals, and return the revision log."""
    store = new_store(spark)
    incremental.merge_hourly_totals(store, load(spark, sf_dir, "game_lines"))
    return store.read(incremental.REVISIONS)


def user_totals_with_bonuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store user totals from game events, then merge in bonuses and penalties."""
    store = new_store(spark)
    corrections.load_user_balances(store, load(spark, sf_dir, "game_events"))
    corrections.merge_bonuses(
        store, load(spark, sf_dir, "bonus_scores"), delivery_id="bonus_scores"
    )
    return store.read(corrections.USER_BALANCES)


def purge_robot_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the events and team totals, purge confirmed robots, and return the deductions per team."""
    store = new_store(spark)
    corrections.load_team_totals(store, load(spark, sf_dir, "game_events"))
    return corrections.purge_robots(store, load(spark, sf_dir, "player_reviews"))


def team_score_all_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hourly team totals across the main logs and all external feeds."""
    source_dfs = (
        load(spark, sf_dir, name)
        for name in ("game_lines", "feed_lines", "feed_layouts")
    )
    return team_tables.store_feed_totals(new_store(spark), *source_dfs)


def team_score_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store consistent rollups of team totals by minute, hour and day."""
    return team_tables.store_rollup(
        new_store(spark), load(spark, sf_dir, "game_events")
    )


def team_score_without_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store outlier users who score above 2.5 times the hourly mean, and return team totals excluding them."""
    return team_tables.store_fair_totals(
        new_store(spark), load(spark, sf_dir, "game_events")
    )


def expire_old_events(
    spark: SparkSession, sf_dir: str, as_of: dt.date = dt.date(2024, 3, 11)
) -> DataFrame:
    """Store the events, apply one-week retention a week before `as_of` and again on `as_of`, and sum both tables."""
    store = new_store(spark)
    retention.add_events(
        store, load(spark, sf_dir, "game_events"), delivery_id="game_events"
    )
    for run_date in (as_of - dt.timedelta(weeks=1), as_of):
        retention.expire_events(store, run_date)
    return retention.read_daily_totals(store)


def load_score_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load daily batches into user and team dimensions and an event fact table, and return member totals per batch."""
    store = new_store(spark)
    warehouse.load_batches(store, load(spark, sf_dir, "game_lines"))
    return warehouse.read_daily_member_totals(store)


def compare_user_reports(
    spark: SparkSession, sf_dir: str, last_day: dt.date = dt.date(2024, 3, 4)
) -> DataFrame:
    """Publish and compare user reports for the seven-day batch ranges ending on `last_day` and the day before."""
    lines_df = load(spark, sf_dir, "game_lines").withColumn(
        "line", regexp_replace("line", r"[\r\n]", " ")
    )
    report_paths = []
    for end_date in (last_day - dt.timedelta(days=1), last_day):
        in_week = col("batch_date").between(
            date_literal(end_date - dt.timedelta(days=6)), date_literal(end_date)
        )
        write_user_report(
            spark, lines_df.filter(in_week), output_path := new_output_path(spark)
        )
        report_paths.append(f"{output_path}/report")
    return write_report_changes(spark, *report_paths, new_output_path(spark))
