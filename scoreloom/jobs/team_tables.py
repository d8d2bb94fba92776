"""Materialized team totals for dashboards. Each run fully overwrites its tables."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, isnotnull, lit

from scoreloom.analytics.outliers import (
    OUTLIER_FACTOR,
    find_outlier_users,
    member_scores,
    team_totals_excluding_outliers,
)
from scoreloom.analytics.team_windows import rollup
from scoreloom.functions.clock import HOUR_MS
from scoreloom.functions.sums import total
from scoreloom.operators.event_time import (
    filter_valid_time_events,
    window_start_or_null,
)
from scoreloom.operators.feeds import validate_feed_lines, is_valid_layout
from scoreloom.operators.parsing import validate_lines
from scoreloom.operators.tally import LineAggregates
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Store, Table
from scoreloom.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_TEAM_WINDOW = "window_start_ms bigint, team_name string, total_score bigint"

ROLLUP = Table(
    "rollup",
    f"grain string, {_TEAM_WINDOW}, event_count bigint, user_count bigint",
    partition="grain",
)
FAIR_TOTALS = Table(
    "fair_totals", f"{_TEAM_WINDOW}, removed_score bigint, flagged_users bigint"
)
FLAGGED_USERS = Table(
    "flagged_users", "window_start_ms bigint, user_name string, total_score bigint"
)
FEED_TOTALS = Table("feed_totals", f"{_TEAM_WINDOW}, source_count bigint")
FEED_QUARANTINE = Table(
    "feed_quarantine",
    "source string, source_file string, line string, outcome string, errors array<string>",
)
FEED_ERRORS = Table(
    "feed_errors",
    "source string, input_lines bigint, rejected_lines bigint, parse_errors bigint",
)
INVALID_LAYOUTS = Table("unusable_layouts", SCHEMAS["feed_layouts"])


def store_rollup(store: Store, events_df: DataFrame) -> DataFrame:
    """Store the team totals per minute, hour and day in one commit, and return them."""
    with store.commit() as commit:
        return commit.replace(ROLLUP, rollup(filter_valid_time_events(events_df)))


def store_fair_totals(
    store: Store, events_df: DataFrame, outlier_factor: Fraction = OUTLIER_FACTOR
) -> DataFrame:
    """Store hourly outlier users and the team totals excluding them, and return those totals."""
    with Scratch(store.spark) as scratch, store.commit() as commit:
        member_scores_df = scratch.keep(
            member_scores(filter_valid_time_events(events_df))
        )
        outliers_df = commit.replace(
            FLAGGED_USERS, find_outlier_users(member_scores_df, outlier_factor)
        )
        return commit.replace(
            FAIR_TOTALS, team_totals_excluding_outliers(member_scores_df, outliers_df)
        )


def store_feed_totals(
    store: Store, log_lines_df: DataFrame, feed_lines_df: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Store hourly team totals across the main logs and all other feeds, and return them.

    Invalid layouts are recorded. Their lines are quarantined, along with invalid lines and lines
    from unknown feeds. Line and error counts are stored per `source`, which is `logs`,
    `feed <id>` or `feed unknown`.
    """
    feed_name = concat(
        lit("feed "), coalesce(col("feed_id").cast("string"), lit("unknown"))
    )
    validated_logs_df = validate_lines(
        log_lines_df.select("line", "source_file")
    ).withColumn("source", lit("logs"))
    validated_feeds_df = validate_feed_lines(feed_lines_df, layouts).withColumn(
        "source", feed_name
    )
    validated_df = validated_logs_df.unionByName(
        validated_feeds_df, allowMissingColumns=True
    )

    with Scratch(store.spark) as scratch, store.commit() as commit:
        commit.replace(INVALID_LAYOUTS, layouts.filter(~is_valid_layout()))
        aggregates = LineAggregates(
            validated_df,
            [window_start_or_null(HOUR_MS), "team_name", "source"],
            scratch,
        )
        commit.replace(FEED_QUARANTINE, aggregates.rejects())
        error_counts_df = commit.replace(FEED_ERRORS, aggregates.counts("source"))
        for row in error_counts_df.filter(col("parse_errors") > 0).toLocalIterator():
            log.info(
                "%s: %d parse errors in %d lines",
                row.source,
                row.parse_errors,
                row.input_lines,
            )
        grouped_scores = (
            aggregates.scores()
            .filter(isnotnull("window_start_ms"))
            .groupBy("window_start_ms", "team_name")
        )
        totals_df = grouped_scores.agg(
            total("score").alias("total_score"), count("*").alias("source_count")
        )
        return commit.replace(FEED_TOTALS, totals_df)
