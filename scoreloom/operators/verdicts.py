"""Moderator verdicts on players. The latest review takes precedence, with ties broken by the highest id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.windows import (
    max_of,
    with_even_slices,
    with_preceding_aggregates,
)
from scoreloom.sources.scratch import Scratch


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null user and verdict."""
    return reviews.filter(isnotnull("user_name") & isnotnull("is_robot"))


def _review_struct() -> Column:
    return struct("reviewed_at", "review_id", "is_robot").alias("review")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `(user_name, is_robot, reviewed_at)` from each player's latest decided review."""
    latest = (
        filter_decided_reviews(reviews)
        .groupBy("user_name")
        .agg(F.max(_review_struct()).alias("review"))
    )
    return latest.select("user_name", "review.is_robot", "review.reviewed_at")


def select_robot_events(
    events: DataFrame, reviews: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return events whose player was flagged as a robot by the latest review at or before `received_at`.

    Events before a player's first robot verdict, or at or after their last review, are resolved directly.
    The rest use an as-of join: they are unioned with the reviews into a per-player timeline and the latest
    review is forward-filled. This avoids a many-to-many join, so a player may have any number of both.
    """
    reviews = filter_decided_reviews(reviews)
    received_at = col("received_at")
    joined = events.join(
        broadcast_if_small(_summarise_flagged_players(reviews)), "user_name"
    )
    since_first_flag = joined.filter(
        received_at >= coalesce("_accused_at", received_at)
    )
    verdict = when(received_at < col("_last_reviewed_at"), "open").when(
        col("_is_robot"), "robot"
    )
    labelled = since_first_flag.select(
        *events.columns, verdict.alias("verdict")
    ).filter(isnotnull("verdict"))
    candidates = scratch.keep(labelled, partition_by="verdict")
    unresolved = candidates.filter("verdict = 'open'")

    join_keys = ["user_name", "received_at"]
    order = unix_micros("received_at")
    review_rows = reviews.select(
        "user_name", col("reviewed_at").alias("received_at"), _review_struct()
    )
    bucketed = with_even_slices(
        review_rows.unionByName(
            unresolved.select(*join_keys), allowMissingColumns=True
        ),
        order,
    )
    timeline = bucketed.groupBy(*join_keys, "slice").agg(
        F.max("review").alias("review")
    )
    forward_filled = with_preceding_aggregates(
        timeline, ["user_name"], order, col("slice"), earlier=max_of("review")
    )
    robot_keys = forward_filled.filter(
        greatest("earlier", "review")["is_robot"]
    ).select(*join_keys)
    matched = unresolved.join(robot_keys, join_keys, "left_semi")
    return (
        candidates.filter("verdict = 'robot'")
        .unionByName(matched)
        .select(*events.columns)
    )


def _summarise_flagged_players(reviews: DataFrame) -> DataFrame:
    """For each player ever flagged as a robot, return the first flag time and the last review's time and verdict."""
    first_flag = F.min(when(col("is_robot"), _review_struct()))
    players = reviews.groupBy("user_name").agg(
        first_flag.alias("first"), F.max(_review_struct()).alias("last")
    )
    return players.filter(isnotnull("first")).select(
        "user_name",
        col("first.reviewed_at").alias("_accused_at"),
        col("last.reviewed_at").alias("_last_reviewed_at"),
        col("last.is_robot").alias("_is_robot"),
    )
