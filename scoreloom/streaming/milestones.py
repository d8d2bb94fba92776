"""Announce when a team's running total reaches a new score milestone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    min_by,
    unix_micros,
    unix_millis,
)

from scoreloom.functions.clock import MINUTE_MS, floor_to, window_index
from scoreloom.functions.sketches import group_by_salted_keys, quantile_sketch
from scoreloom.functions.sums import (
    GREATEST_TOTAL,
    LEAST_TOTAL,
    added,
    finalize_sum,
    wide_sum,
)
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.operators.windows import (
    RANK_SPAN,
    min_of,
    with_even_slices,
    with_preceding_aggregates,
)
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.streaming.job import MIN_TIMESTAMP, InOrderJob

_CHUNK_MS = 5 * MINUTE_MS
_CHUNK_KEYS = ("team_name", "chunk")


class LiveMilestones(InOrderJob):
    """Announces the highest multiple of `step` a team has reached whenever it exceeds the team's previous best.

    Events are applied in arrival order, and those with the same timestamp are applied together. They
    are pre-aggregated into five-minute chunks (shorter during bursts), so that only events in chunks
    that could contain a milestone need to be sorted.
    """

    schema = "team_name string, received_at timestamp_ltz, score bigint"
    standings = Table(
        "standings",
        "team_name string, total_score bigint, milestone bigint",
        key=("team_name",),
        order="team_name",
    )
    announcements = Table(
        "announcements",
        "team_name string, milestone bigint, reached_at timestamp_ltz, total_score bigint",
    )

    def __init__(self, spark: SparkSession, root: str, step: int = 1000):
        super().__init__(spark, root)
        self.step = step

    def transform(self, events_df: DataFrame) -> DataFrame:
        return filter_complete_events(events_df).select(
            "team_name", "received_at", "score"
        )

    def take_and_measure(
        self,
        batch_df: DataFrame,
        commit: Commit,
        scratch: Scratch,
        *metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Build arrival-time quantile sketches in the same pass. Buffered rows share one timestamp, so need none."""
        rows = self.take_in(batch_df, commit, scratch)
        salted_groups = group_by_salted_keys(
            rows.withColumn("order", unix_micros("received_at"))
        )
        sketches = scratch.keep(
            salted_groups.agg(*metric_exprs, quantile_sketch("order").alias("orders"))
        )
        partial_metrics = sketches.drop("orders").collect()
        return rows, {
            "newest": max(
                (row.newest for row in partial_metrics), default=MIN_TIMESTAMP
            ),
            "out_of_order": sum(row.out_of_order for row in partial_metrics),
            "sketches": sketches,
        }

    def advance(
        self,
        rows: DataFrame,
        commit: Commit,
        scratch: Scratch,
        sketches: DataFrame | None = None,
    ) -> None:
        sliced_df = with_even_slices(rows, unix_micros("received_at"), sketches)
        events_df = sliced_df.withColumn(
            "chunk", window_index(unix_millis("received_at"), _CHUNK_MS) + col("slice")
        )
        sum_exprs = (
            wide_sum("score").alias("gain"),
            wide_sum(greatest("score", lit(0))).alias("wins"),
        )
        chunks_df = scratch.keep(events_df.groupBy(*_CHUNK_KEYS).agg(*sum_exprs))
        gains_df = scratch.keep(
            chunks_df.groupBy("team_name").agg(F.sum("gain").alias("gain"))
        )
        stored_df = scratch.keep(
            commit.lookup(self.standings, gains_df.select("team_name"))
        )
        chunks_df = chunks_df.join(stored_df, "team_name", "left").fillna(
            0, self.standings.values
        )

        milestones_df = scratch.keep(
            self._first_times_at_levels(events_df, self._promising(chunks_df))
        )
        announced_df = commit.append(
            self.announcements, self._records(milestones_df)
        ).select("team_name", "milestone")
        delta_df = gains_df.unionByName(announced_df, allowMissingColumns=True)
        by_team = (
            stored_df.unionByName(delta_df, allowMissingColumns=True)
            .fillna(0, "milestone")
            .groupBy("team_name")
        )
        total_score = added(F.max("total_score"), F.sum("gain")).alias("total_score")
        commit.upsert(
            self.standings,
            by_team.agg(total_score, F.max("milestone").alias("milestone")),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.announcements)

    def _promising(self, chunks_df: DataFrame) -> DataFrame:
        """Return chunks whose positive scores could raise the `opening` total to a milestone above the known `peak`.

        Also includes chunks where the running total could overflow 64 bits, since an overflow must fail the job.
        """
        upper_bound = col("opening") + col("wins")
        lower_bound = col("opening") + col("gain") - col("wins")
        may_overflow = (lower_bound < LEAST_TOTAL) | (upper_bound > GREATEST_TOTAL)
        team_window = Window.partitionBy("team_name").orderBy("chunk")
        return (
            chunks_df.withColumn(
                "opening",
                col("total_score") + F.sum("gain").over(team_window) - col("gain"),
            )
            .withColumn(
                "peak", greatest("milestone", F.max("opening").over(team_window))
            )
            .filter((floor_to(upper_bound, self.step) > col("peak")) | may_overflow)
            .select(*_CHUNK_KEYS, "opening", "peak")
        )

    def _first_times_at_levels(
        self, events_df: DataFrame, chunks_df: DataFrame
    ) -> DataFrame:
        """Return the first time each team's running total rounded down to each `milestone` above the known peak."""
        # Grouping by the join keys would prevent Spark from splitting a skewed chunk in the join.
        grouped = events_df.join(chunks_df, list(_CHUNK_KEYS)).groupBy(
            "team_name", "received_at", "opening", "peak"
        )
        scores_df = grouped.agg(
            F.min("chunk").alias("chunk"), wide_sum("score").alias("score")
        )
        running_sum = F.sum("score").over(
            Window.partitionBy(*_CHUNK_KEYS).orderBy("received_at")
        )
        return (
            scores_df.withColumn(
                "total_score", finalize_sum(col("opening") + running_sum)
            )
            .withColumn(
                "milestone", floor_to(greatest("total_score", lit(0)), self.step)
            )
            .filter(col("milestone") > col("peak"))
            .groupBy("team_name", "milestone")
            .agg(
                F.min("received_at").alias("reached_at"),
                min_by("total_score", "received_at").alias("total_score"),
            )
        )

    def _records(self, milestones_df: DataFrame) -> DataFrame:
        """Keep only the milestones a team reached before any higher one."""
        span = RANK_SPAN * self.step
        compared_df = with_preceding_aggregates(
            milestones_df,
            ["team_name"],
            -col("milestone"),
            span,
            topped_at=min_of("reached_at"),
        )
        return compared_df.filter(
            isnull("topped_at") | (col("reached_at") < col("topped_at"))
        )
