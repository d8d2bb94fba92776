"""Leaderboards and league standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from scoreloom.functions.clock import HOUR_MS, utc_date
from scoreloom.functions.sums import finalize_sum, wide_sum, total, to_wide_integer
from scoreloom.operators.event_time import window_start
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.totals import user_totals
from scoreloom.operators.windows import top_n_per_group, with_rank
from scoreloom.sources.scratch import materialize


def leaderboard(events: DataFrame) -> DataFrame:
    """Return each user's `total_score`, `user_rank` and `points_behind` (the gap to the next higher total)."""
    ranked = with_rank(user_totals(events), [], "total_score")
    score_gap = when(
        isnotnull("next_score"),
        finalize_sum(to_wide_integer("next_score") - col("total_score")),
    )
    return ranked.select(
        "user_name",
        "total_score",
        col("rank").alias("user_rank"),
        score_gap.alias("points_behind"),
    )


def top_teams(
    events: DataFrame, window_ms: int = HOUR_MS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` teams per window, each with its top scorer. Ties are broken by name, ascending."""
    member_totals = events.groupBy(
        window_start(window_ms), "team_name", "user_name"
    ).agg(wide_sum("score").alias("score"))
    team_totals = member_totals.groupBy("window_start_ms", "team_name").agg(
        total("score").alias("total_score"),
        F.min(struct((-col("score")).alias("negated_score"), "user_name")).alias(
            "best"
        ),
    )
    return top_n_per_group(
        team_totals, ["window_start_ms"], [desc("total_score"), "team_name"], top_n
    ).select(
        "window_start_ms",
        "place",
        "team_name",
        "total_score",
        col("best.user_name").alias("top_user"),
        finalize_sum(-col("best.negated_score")).alias("top_user_score"),
    )


def daily_standings(events: DataFrame) -> DataFrame:
    """Return cumulative standings for each date with events, including each team's rank on the previous play date.

    A team appears on every play date from its first event onward, even if it was inactive that day.
    """
    daily_scores = materialize(
        events.groupBy(utc_date("timestamp_ms").alias("play_date"), "team_name").agg(
            total("score").alias("score")
        )
    )
    calendar = _number_play_dates(daily_scores)
    team_window = Window.partitionBy("team_name").orderBy("day")

    # Forward-fill each team's total over the inactive days before its next active day.
    fill_end_day = coalesce(lead("day").over(team_window) - 1, "last_day")
    day_ranges = daily_scores.join(calendar, "play_date").select(
        "team_name",
        "score",
        finalize_sum(wide_sum("score").over(team_window)).alias("total_score"),
        sequence("day", fill_end_day).alias("days"),
    )
    day_score = (
        when(col("idle_days") == 0, col("score")).otherwise(0).alias("day_score")
    )
    team_days = day_ranges.select("*", posexplode("days").alias("idle_days", "day"))
    # Hint a sort-merge join: Spark's size estimate ignores the exploded rows and could trigger a broadcast.
    standings = team_days.select("day", "team_name", day_score, "total_score").hint(
        "merge"
    )

    ranked = with_rank(standings, ["day"], "total_score").withColumn(
        "previous_rank", lag("rank").over(team_window)
    )
    return ranked.join(calendar, "day").select(
        "play_date",
        "team_name",
        "day_score",
        "total_score",
        col("rank").alias("team_rank"),
        "previous_rank",
    )


def _number_play_dates(daily_scores: DataFrame) -> DataFrame:
    """Return `(play_date, day, last_day)`. The unpartitioned window is safe because there is one row per date."""
    date_window = Window.orderBy("play_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates = daily_scores.select("play_date").distinct()
    numbered = dates.withColumns(
        {
            "day": row_number().over(date_window),
            "last_day": count("*").over(full_window),
        }
    )
    return broadcast_if_small(numbered)
