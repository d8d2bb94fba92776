"""Streaming jobs over raw log lines. Their results do not depend on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scoreloom.functions.clock import MINUTE_MS, week_partition
from scoreloom.functions.sums import WIDE_INTEGER, finalize_sum_columns
from scoreloom.jobs.ingest import EVENTS, QUARANTINE, append_lines
from scoreloom.operators.event_time import window_start_or_null
from scoreloom.operators.parsing import OK, validate_lines
from scoreloom.operators.tally import aggregate_lines
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.sources.tables import EVENT_COLUMNS
from scoreloom.streaming.job import LiveJob


class LogJob(LiveJob):
    """A streaming job that parses log lines and counts parse errors."""

    inputs = ("game_lines",)
    in_arrival_order = False

    @property
    def parse_errors(self) -> int:
        """The cumulative parse error count. Each error is counted exactly once, even across restarts."""
        return self.store.progress.get("parse_errors", 0)


class LiveIngest(LogJob):
    """Appends valid lines to the events table and all other lines to the quarantine table."""

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def apply(self, batch_df: DataFrame, commit: Commit, scratch: Scratch) -> None:
        commit.progress["parse_errors"] = self.parse_errors + append_lines(
            commit, batch_df
        )

    def result(self) -> DataFrame:
        """Return the union of the events and quarantine tables, with one row per ingested line."""
        events_df = self.store.read(EVENTS).select(
            "source_file", lit(OK).alias("outcome"), *EVENT_COLUMNS
        )
        rejected_df = self.store.read(QUARANTINE).select(
            "source_file", "outcome", col("line").alias("rejected_line")
        )
        return events_df.unionByName(rejected_df, allowMissingColumns=True)


class LogTotalsJob(LogJob):
    """A job that keeps the `aggregate_lines` totals in Spark's state store and upserts those that change.

    There is no watermark because late data is always accepted, and a micro-batch touches only its own keys.
    Rejected lines are aggregated under the null key, which gives the running error count.
    """

    totals: Table

    def apply(self, batch_df: DataFrame, commit: Commit, scratch: Scratch) -> None:
        totals_df = scratch.keep(
            batch_df.withColumnsRenamed(
                {"score": "total_score", "line_count": "event_count"}
            )
        )
        commit.upsert(self.totals, totals_df.dropna(subset=self.totals.key))
        commit.progress["parse_errors"] = (
            totals_df.agg(F.sum("parse_errors")).first()[0] or self.parse_errors
        )

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.totals)).drop("week")


class LiveUserTotals(LogTotalsJob):
    """Maintains each user's all-time total score and event count."""

    totals = Table(
        "user_totals",
        f"user_name string, total_score {WIDE_INTEGER}, event_count bigint",
        ("user_name",),
    )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return aggregate_lines(validate_lines(lines_df), "user_name")


class LiveTeamMinutes(LogTotalsJob):
    """Maintains each team's total score per minute, updating it when late data arrives."""

    totals = Table(
        "team_minutes",
        f"window_start_ms bigint, team_name string, total_score {WIDE_INTEGER}, week bigint",
        key=("week", "window_start_ms", "team_name"),
        partition="week",
    )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        minute_totals_df = aggregate_lines(
            validate_lines(lines_df), window_start_or_null(MINUTE_MS), "team_name"
        )
        return minute_totals_df.withColumn("week", week_partition("window_start_ms"))
