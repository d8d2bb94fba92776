"""Team membership analytics. Membership comes from each event's team and is never inferred from the user name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    try_divide,
    when,
)

from scoreloom.functions.clock import HOUR_MS, floor_to
from scoreloom.functions.sums import finalize_sum, wide_sum, total, to_wide_integer
from scoreloom.operators.components import find_connected_components
from scoreloom.operators.windows import (
    min_of,
    row_count,
    sum_of,
    with_group_aggregates,
    with_rank,
)
from scoreloom.sources.scratch import materialize


def member_shares(events: DataFrame) -> DataFrame:
    """Return each user's `user_score`, `score_share` and `member_rank` in every team they scored for."""
    member_totals = events.groupBy("team_name", "user_name").agg(
        total("score").alias("user_score")
    )
    with_team_score = materialize(
        with_group_aggregates(
            member_totals,
            ["team_name"],
            "user_name",
            team_score=sum_of(to_wide_integer("user_score")),
        )
    )
    ranked = with_rank(with_team_score, ["team_name"], "user_score").withColumn(
        "team_score", finalize_sum(col("team_score"))
    )
    share = try_divide("user_score", "team_score").alias("score_share")
    rank = col("rank").alias("member_rank")
    return ranked.select(
        "team_name", "user_name", "user_score", "team_score", share, rank
    )


def stints(events: DataFrame) -> DataFrame:
    """Group each user's consecutive events for one team into a numbered `stint`, valid from `from_ms` to `to_ms`.

    Timestamp ties are broken by team name. Runs are first detected within each hour (gaps and islands).
    Only the first and last run of an hour can cross an hour boundary, so only those are merged across
    the user's history. This avoids sorting all of a user's events in a single task.
    """
    runs = materialize(_hourly_team_runs(events))
    is_first_run = col("run") == 1
    is_last_run = isnull("to_ms")

    user_window = Window.partitionBy("user_name").orderBy("hour", "run")
    team_changed = ~col("team_name").eqNullSafe(lag("team_name").over(user_window))
    boundary_runs = (
        runs.filter(is_first_run | is_last_run)
        .withColumn(
            "new_stints",
            when(is_first_run, team_changed.cast("int")).otherwise(col("run") - 1),
        )
        .withColumn("stint", F.sum("new_stints").over(user_window))
    )
    merged_runs = boundary_runs.groupBy("user_name", "stint", "team_name").agg(
        F.min("from_ms").alias("from_ms"),
        F.max("to_ms").alias("to_ms"),
        F.sum("event_count").alias("event_count"),
        wide_sum("score").alias("score"),
    )
    next_start = lead("from_ms").over(Window.partitionBy("user_name").orderBy("stint"))
    boundary_stints = merged_runs.withColumn("to_ms", coalesce("to_ms", next_start))

    first_stints = boundary_runs.filter(is_first_run & ~is_last_run).select(
        "user_name", "hour", "stint"
    )
    interior_runs = runs.filter(~is_first_run & ~is_last_run).join(
        first_stints, ["user_name", "hour"]
    )
    interior_stints = interior_runs.withColumn(
        "stint", col("stint") + col("run") - 1
    ).select(*boundary_stints.columns)
    return (
        boundary_stints.union(interior_stints)
        .withColumn("total_score", finalize_sum(col("score")))
        .drop("score")
    )


def _hourly_team_runs(events: DataFrame) -> DataFrame:
    """Return same-team event runs per user and `hour`. `run` is 1-based, and the last run has a null `to_ms`."""
    timestamp_totals = events.groupBy("user_name", "timestamp_ms", "team_name").agg(
        count("*").alias("event_count"), wide_sum("score").alias("score")
    )
    user_hour_window = Window.partitionBy("user_name", "hour").orderBy(
        "timestamp_ms", "team_name"
    )
    next_team, next_time = (
        lead(name).over(user_hour_window) for name in ("team_name", "timestamp_ms")
    )
    return (
        timestamp_totals.withColumn("hour", floor_to("timestamp_ms", HOUR_MS))
        .withColumn("to_ms", when(next_team != col("team_name"), next_time))
        .withColumn(
            "run",
            1
            + count("to_ms").over(
                user_hour_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("user_name", "hour", "run", "team_name")
        .agg(
            F.min("timestamp_ms").alias("from_ms"),
            F.max("to_ms").alias("to_ms"),
            F.sum("event_count").alias("event_count"),
            wide_sum("score").alias("score"),
        )
    )


def connected_team_components(events: DataFrame) -> DataFrame:
    """Return each team's connected component via shared users: its minimum team name, team count and user count.

    Empty names are not valid identifiers and create no edges. Each user's teams are linked to their minimum
    team name rather than pairwise, which yields the same components with one edge per membership.
    """
    valid_events = events.filter((col("user_name") != "") & (col("team_name") != ""))
    memberships = materialize(valid_events.select("user_name", "team_name").distinct())
    with_min_team = with_group_aggregates(
        memberships, ["user_name"], "team_name", home=min_of("team_name")
    )
    edges = materialize(
        with_min_team.groupBy("team_name", "home").agg(count("*").alias("users"))
    )

    # Count each user only under their minimum team name to avoid double counting within a component.
    min_team_users = when(col("team_name") == col("home"), col("users"))
    teams = edges.groupBy("team_name").agg(F.sum(min_team_users).alias("users"))
    roots = find_connected_components(
        edges.select("team_name", "home")
    ).withColumnRenamed("node", "team_name")
    components = teams.join(roots, "team_name", "left").withColumn(
        "group_name", coalesce("root", "team_name")
    )
    with_counts = with_group_aggregates(
        components,
        ["group_name"],
        "team_name",
        group_teams=row_count(),
        group_users=sum_of("users"),
    )
    return with_counts.select("team_name", "group_name", "group_teams", "group_users")
