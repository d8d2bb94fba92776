"""Detect high-scoring outlier users per window and compute team totals that exclude them."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from scoreloom.functions.clock import HOUR_MS
from scoreloom.functions.sums import finalize_sum, wide_sum, total
from scoreloom.operators.event_time import window_start
from scoreloom.operators.windows import row_count, sum_of, with_group_aggregates

OUTLIER_FACTOR = Fraction(5, 2)


def member_scores(events: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Sum `score` as a wide integer per window, user and team, as input for outlier detection and team totals."""
    return events.groupBy(window_start(window_ms), "user_name", "team_name").agg(
        wide_sum("score").alias("score")
    )


def find_outlier_users(
    member_totals: DataFrame, factor: Fraction = OUTLIER_FACTOR
) -> DataFrame:
    """Return `(window_start_ms, user_name, total_score)` for users above `factor` times a positive window mean."""
    user_scores = member_totals.groupBy("window_start_ms", "user_name").agg(
        wide_sum("score").alias("score")
    )
    with_window_stats = with_group_aggregates(
        user_scores,
        ["window_start_ms"],
        "user_name",
        all_scores=sum_of("score"),
        users=row_count(),
    )
    # Cross-multiply to keep the comparison exact.
    exceeds_threshold = (
        col("score") * col("users") * factor.denominator
        > col("all_scores") * factor.numerator
    )
    outliers = with_window_stats.filter((col("all_scores") > 0) & exceeds_threshold)
    return outliers.select(
        "window_start_ms", "user_name", finalize_sum(col("score")).alias("total_score")
    )


def team_totals_excluding_outliers(
    member_totals: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Return `total_score` excluding outliers, `removed_score` and the `flagged_users` count per window and team."""
    join_keys = ["window_start_ms", "user_name"]
    with_flag = member_totals.join(
        outliers.select(*join_keys, lit(True).alias("flagged")), join_keys, "left"
    )
    return with_flag.groupBy("window_start_ms", "team_name").agg(
        total(when(isnull("flagged"), col("score"))).alias("total_score"),
        total(when(col("flagged"), col("score"))).alias("removed_score"),
        count("flagged").alias("flagged_users"),
    )
