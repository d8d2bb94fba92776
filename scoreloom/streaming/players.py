"""Streaming player metrics: backfilled totals, daily leaderboards and hourly activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, hll_sketch_estimate, lit

from scoreloom.functions.clock import HOUR_MS, utc_date, week_partition
from scoreloom.functions.sketches import distinct_sketch
from scoreloom.functions.sums import (
    LEAST_TOTAL,
    WIDE_INTEGER,
    finalize_sum_columns,
    plus,
    wide_sum,
)
from scoreloom.operators.event_time import (
    filter_complete_events,
    filter_valid_time_events,
    window_start,
)
from scoreloom.operators.parsing import parse_events
from scoreloom.operators.windows import top_n_per_group
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.streaming.job import LiveJob


class LiveTotalsAfterBackfill(LiveJob):
    """Maintains user totals, backfilled from archived logs and updated from streaming events.

    The stored backfill totals are the stream's first input, so all running totals are held in
    Spark's state store and a micro-batch updates only the users it contains.
    """

    in_arrival_order = False
    archived = Table("backfill", f"user_name string, backfill_score {WIDE_INTEGER}")
    totals = Table(
        "user_totals",
        f"{archived.schema}, live_score {WIDE_INTEGER}, total_score {WIDE_INTEGER}",
        key=("user_name",),
    )

    def backfill(self, log_lines: DataFrame) -> None:
        """Write user totals from archived log lines, unless the backfill has already run."""
        if not self.store.progress.get("backfilled"):
            user_totals = (
                parse_events(log_lines)
                .groupBy("user_name")
                .agg(wide_sum("score").alias("backfill_score"))
            )
            initial_scores = {
                "live_score": lit(0),
                "total_score": col("backfill_score"),
            }
            with self.store.commit() as commit:
                commit.replace(
                    self.totals,
                    commit.replace(self.archived, user_totals).withColumns(
                        initial_scores
                    ),
                )
                commit.progress["backfilled"] = True

    def transform(self, events: DataFrame) -> DataFrame:
        if not self.store.progress.get("backfilled"):
            raise RuntimeError("the backfill has to be stored before the stream starts")
        scores = filter_complete_events(events).select(
            "user_name", "score", lit(0).alias("backfill_score")
        )
        for folder in self.store.folders(self.archived):
            backfill_stream = self.spark.readStream.schema(
                self.archived.schema
            ).parquet(folder)
            scores = scores.unionByName(backfill_stream, allowMissingColumns=True)
        agg_exprs = (
            wide_sum("backfill_score").alias("backfill_score"),
            wide_sum("score").alias("live_score"),
        )
        user_totals = scores.groupBy("user_name").agg(*agg_exprs)
        return user_totals.withColumn(
            "total_score", plus(col("backfill_score"), col("live_score"))
        )

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        commit.upsert(self.totals, batch)

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.totals))


class LiveLeaderboard(LiveJob):
    """Maintains the top players per day; late events update earlier days.

    If no score on a day's leaderboard decreases, only its current players and those who just scored
    need ranking. Otherwise any player may move up, so all of that day's stored totals are re-ranked.
    """

    totals = Table(
        "daily_totals",
        f"play_date date, user_name string, total_score {WIDE_INTEGER}, week bigint",
        key=("week", "play_date", "user_name"),
        partition="week",
    )
    board = Table(
        "board",
        f"play_date date, place int, user_name string, total_score {WIDE_INTEGER}",
    )

    def __init__(self, spark: SparkSession, root: str, places: int = 10):
        super().__init__(spark, root)
        self.places = places

    def transform(self, events: DataFrame) -> DataFrame:
        date_cols = (
            week_partition("timestamp_ms").alias("week"),
            utc_date("timestamp_ms").alias("play_date"),
        )
        return (
            filter_valid_time_events(events)
            .groupBy(*date_cols, "user_name")
            .agg(wide_sum("score").alias("total_score"))
        )

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        join_keys = ["play_date", "user_name"]
        updates = commit.upsert(self.totals, batch)
        leaders = commit.read(self.board)
        updated_leaders = updates.join(
            leaders.withColumnRenamed("total_score", "shown"), join_keys
        )
        score_drops = updated_leaders.filter(
            (col("total_score") < col("shown")) | (col("shown") < LEAST_TOTAL)
        )
        days_to_rerank = scratch.keep(score_drops.select("week", "play_date"))

        merged_totals = (
            leaders.join(updates, join_keys, "left_anti")
            .drop("place")
            .unionByName(updates.drop("week"))
        )
        full_day_totals = commit.lookup(self.totals, days_to_rerank).drop("week")
        candidates = merged_totals.join(
            days_to_rerank, "play_date", "left_anti"
        ).unionByName(full_day_totals)
        sort_order = [desc("total_score"), "user_name"]
        # Rank totals below the 64-bit minimum separately, so the result keeps failing while they are out of range.
        flagged = candidates.withColumn("is_too_low", col("total_score") < LEAST_TOTAL)
        commit.replace(
            self.board,
            top_n_per_group(
                flagged, ["play_date", "is_too_low"], sort_order, self.places
            ),
        )

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.board))


class LiveActivity(LiveJob):
    """Maintains exact event counts and approximate distinct player and team counts per hour.

    The state holds two HyperLogLog sketches per hour, regardless of the number of players.
    """

    activity = Table(
        "activity",
        "window_start_ms bigint, event_count bigint, active_users bigint, active_teams bigint",
        key=("window_start_ms",),
    )

    def transform(self, events: DataFrame) -> DataFrame:
        hourly_groups = filter_valid_time_events(events).groupBy(window_start(HOUR_MS))
        return hourly_groups.agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(distinct_sketch("user_name")).alias("active_users"),
            hll_sketch_estimate(distinct_sketch("team_name")).alias("active_teams"),
        )

    def apply(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> None:
        commit.upsert(self.activity, batch)

    def result(self) -> DataFrame:
        return self.store.read(self.activity)
