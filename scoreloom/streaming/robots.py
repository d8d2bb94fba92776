"""Streaming team totals that withhold players' scores while they are flagged as robots."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, unix_micros

from scoreloom.functions.clock import MICROS_PER_MS
from scoreloom.functions.sums import WIDE_INTEGER, finalize_sum_columns, wide_sum
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.operators.merge import upsert_totals
from scoreloom.operators.verdicts import filter_decided_reviews, select_robot_events
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Table
from scoreloom.sources.tables import EVENT_COLUMNS, SCHEMAS
from scoreloom.streaming.job import MIN_TIMESTAMP, InOrderJob


class LiveRobotWithholding(InOrderJob):
    """Counts or withholds each event based on its player's latest review at or before the event's arrival.

    The two streams may advance at different rates, so an event is buffered until a later review confirms
    that all earlier reviews have arrived. A row without a player or a verdict also confirms this, so the
    review stream can send such rows as heartbeats to keep totals current while moderators are idle. If
    reviews are known to lag events by at most `max_review_lag_ms`, events that old are released without either.
    """

    inputs = ("game_events", "player_reviews")
    schema = SCHEMAS["game_events"]
    reviews = Table("reviews", SCHEMAS["player_reviews"], order="user_name")
    withheld = Table("withheld_events", SCHEMAS["game_events"])
    totals = Table(
        "team_totals",
        f"team_name string, counted_score {WIDE_INTEGER}, withheld_score {WIDE_INTEGER}, withheld_events bigint",
        key=("team_name",),
        order="team_name",
    )

    def __init__(
        self, spark: SparkSession, root: str, max_review_lag_ms: int | None = None
    ):
        super().__init__(spark, root)
        self.max_review_lag_ms = max_review_lag_ms

    def transform(self, events: DataFrame, reviews: DataFrame) -> DataFrame:
        return filter_complete_events(events).unionByName(
            reviews, allowMissingColumns=True
        )

    def take_in(self, batch: DataFrame, commit: Commit, scratch: Scratch) -> DataFrame:
        return batch.filter(isnotnull("received_at")).select(
            *EVENT_COLUMNS, "received_at"
        )

    def take_and_measure(
        self, batch: DataFrame, commit: Commit, scratch: Scratch, *metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Also store the micro-batch's reviews, collecting metrics for both streams in the pass that extracts them.

        That pass has no shuffle, so a retried task is counted only once.
        """
        observation = Observation()
        observed_batch = batch.observe(
            observation,
            unix_micros(F.max("reviewed_at")).alias("reviewed"),
            *metric_exprs,
        )
        reviews = scratch.keep(
            filter_decided_reviews(observed_batch).select(*self.reviews.columns)
        )
        metrics = observation.get
        if (latest_review_us := metrics.pop("reviewed")) is not None:
            commit.append(self.reviews, reviews)
            commit.progress["reviewed"] = max(
                latest_review_us, commit.progress.get("reviewed", MIN_TIMESTAMP)
            )
        return self.take_in(batch, commit, scratch), metrics

    def frontier(self, latest_arrival_us: int, commit: Commit) -> int:
        review_watermark = min(
            latest_arrival_us, commit.progress.get("reviewed", MIN_TIMESTAMP)
        )
        if self.max_review_lag_ms is None:
            return review_watermark
        return max(
            review_watermark, latest_arrival_us - self.max_review_lag_ms * MICROS_PER_MS
        )

    def advance(self, rows: DataFrame, commit: Commit, scratch: Scratch) -> None:
        # Reuse this aggregate for the review lookup and the totals, so neither rescans the events.
        user_scores = scratch.keep(
            rows.groupBy("user_name", "team_name").agg(wide_sum("score").alias("score"))
        )
        reviews = scratch.keep(
            commit.lookup(self.reviews, user_scores.select("user_name"))
        )
        withheld_events = commit.append(
            self.withheld, select_robot_events(rows, reviews, scratch)
        )
        withheld_scores = withheld_events.select(
            "team_name", col("score").alias("held")
        )
        scores = user_scores.select("team_name", "score").unionByName(
            withheld_scores, allowMissingColumns=True
        )
        deltas = scores.groupBy("team_name").agg(
            (wide_sum("score") - coalesce(wide_sum("held"), lit(0))).alias(
                "counted_score"
            ),
            wide_sum("held").alias("withheld_score"),
            count("held").alias("withheld_events"),
        )
        upsert_totals(commit, self.totals, scratch.keep(deltas))

    def result(self) -> DataFrame:
        return finalize_sum_columns(self.store.read(self.totals))
