"""Adjustments to stored scores from outside gameplay: bonuses, penalties and robot purges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nvl2,
    unix_millis,
    when,
)

from scoreloom.functions.clock import week_partition
from scoreloom.functions.sums import finalize_sum, wide_sum, total
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.merge import upsert_totals
from scoreloom.operators.totals import sum_per_key, user_totals
from scoreloom.operators.verdicts import get_latest_verdicts
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Store, Table, partition_values
from scoreloom.sources.tables import SCHEMAS

USER_BALANCES = Table(
    "user_balances",
    "user_name string, play_score bigint, bonus_score bigint, total_score bigint, merge_action string",
    key=("user_name",),
)
SCORED_EVENTS = Table(
    "scored_events",
    f"{SCHEMAS['game_events']}, arrival_week bigint",
    partition="arrival_week",
)
TEAM_TOTALS = Table(
    "team_totals",
    "team_name string, total_score bigint, event_count bigint",
    key=("team_name",),
)
PURGES = Table(
    "purges",
    "team_name string, removed_users bigint, removed_events bigint, score_before bigint, score_after bigint",
)


def load_user_balances(store: Store, events_df: DataFrame) -> None:
    """Rebuild user balances from game events only. Any bonuses must be merged again."""
    initial_columns = {
        "play_score": col("total_score"),
        "bonus_score": lit(0),
        "merge_action": lit("kept"),
    }
    with store.commit() as commit:
        commit.replace(
            USER_BALANCES,
            user_totals(filter_complete_events(events_df)).withColumns(initial_columns),
        )
        commit.progress["bonus_deliveries"] = []


def merge_bonuses(store: Store, bonuses_df: DataFrame, delivery_id: str) -> bool:
    """Upsert a delivery of bonuses and penalties into the balances. Return False if it was already applied.

    Identical rows are separate adjustments, so `delivery_id` serves as the idempotency key.
    `merge_action` records the last action on each row: `kept`, `updated` or `inserted`.
    """
    if delivery_id in store.progress.get("bonus_deliveries", ()):
        return False
    bonus_totals_df = sum_per_key(bonuses_df).withColumnRenamed(
        "score_key", "user_name"
    )
    balance_columns = {
        "play_score": lit(0),
        "bonus_score": col("total_score"),
        "merge_action": lit("inserted"),
    }
    with Scratch(store.spark) as scratch, store.commit() as commit:
        deltas_df = scratch.keep(bonus_totals_df).withColumns(balance_columns)
        upsert_totals(
            commit,
            USER_BALANCES,
            deltas_df,
            merge_action=lambda old, new: nvl2(old, lit("updated"), new),
        )
        commit.progress.setdefault("bonus_deliveries", []).append(delivery_id)
    return True


def load_team_totals(store: Store, events_df: DataFrame) -> None:
    """Overwrite the stored events and team totals using the complete events in `events_df`."""
    complete_events_df = filter_complete_events(events_df).withColumn(
        "arrival_week", week_partition(unix_millis("received_at"))
    )
    with store.commit() as commit:
        events_by_team = commit.replace(SCORED_EVENTS, complete_events_df).groupBy(
            "team_name"
        )
        commit.replace(
            TEAM_TOTALS,
            events_by_team.agg(
                total("score").alias("total_score"), count("*").alias("event_count")
            ),
        )


def purge_robots(store: Store, reviews_df: DataFrame) -> DataFrame:
    """Delete the events of players whose latest verdict is robot, and correct the team totals.

    Returns the rows appended to the purge log, one per affected team. Teams with no remaining
    events are deleted. Only week partitions containing robot events are rewritten; if there are
    none, as on a rerun, this is a no-op.
    """
    with Scratch(store.spark) as scratch:
        robots_df = broadcast_if_small(
            scratch.keep(
                get_latest_verdicts(reviews_df).filter("is_robot").select("user_name")
            )
        )
        robot_totals_df = scratch.keep(
            store.read(SCORED_EVENTS)
            .groupBy("arrival_week", "team_name", "user_name")
            .agg(count("*").alias("events"), wide_sum("score").alias("score"))
            .join(robots_df, "user_name", "left_semi")
        )
        affected_weeks = partition_values(robot_totals_df, "arrival_week")
        if not affected_weeks:
            return store.read(PURGES).limit(0)

        purge_log_df = scratch.keep(_compute_purge_log(store, robot_totals_df))
        with store.commit() as commit:
            remaining_events_df = commit.read(SCORED_EVENTS, affected_weeks).join(
                robots_df, "user_name", "left_anti"
            )
            commit.replace(SCORED_EVENTS, remaining_events_df, affected_weeks)
            corrected_totals_df = purge_log_df.withColumn(
                "total_score", col("score_after")
            )
            commit.upsert(
                TEAM_TOTALS, corrected_totals_df, delete=col("event_count") == 0
            )
            return commit.append(PURGES, purge_log_df)


def _compute_purge_log(store: Store, robot_totals_df: DataFrame) -> DataFrame:
    """Compute the purge log rows, along with each team's remaining `event_count`."""
    removed_totals_df = robot_totals_df.groupBy("team_name").agg(
        count_distinct("user_name").alias("removed_users"),
        F.sum("events").alias("removed_events"),
        wide_sum("score").alias("removed_score"),
    )
    remaining_count = col("event_count") - col("removed_events")
    return removed_totals_df.join(store.read(TEAM_TOTALS), "team_name").select(
        "team_name",
        "removed_users",
        "removed_events",
        col("total_score").alias("score_before"),
        when(
            remaining_count > 0, finalize_sum(col("total_score") - col("removed_score"))
        ).alias("score_after"),
        remaining_count.alias("event_count"),
    )
