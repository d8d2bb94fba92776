"""Skill ratings adjusted for the difficulty of each hour.

The clipped score is modelled as the global mean plus a user effect plus an hour effect, fitted by
ridge regression. Given the hour effects, each user effect is a shrunken mean. Substituting it back
leaves a symmetric positive definite system in the hour effects alone, which is solved by conjugate
gradients. The solver is matrix-free, since building the matrix would require a self-join of each
user's hours. Each iteration instead makes one pass over the (user, hour) aggregates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt

from scoreloom.functions.clock import HOUR_MS
from scoreloom.models.features import clipped_score
from scoreloom.operators.event_time import window_start
from scoreloom.operators.joins import broadcast_if_small, is_broadcastable
from scoreloom.sources.scratch import Scratch

MAX_ITERATIONS = 1000


def rate_players(
    events: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each user's `event_count` and `rating` (global mean plus user effect), accurate to within `tolerance`."""
    scratch = Scratch(events.sparkSession)
    user_hours = scratch.keep(
        events.groupBy("user_name", window_start(HOUR_MS).alias("hour")).agg(
            count("*").alias("events"), F.sum(clipped_score()).alias("score")
        )
    )
    mean = user_hours.agg(F.sum("score") / F.sum("events")).first()[0]
    if mean is None:
        return user_hours.select(
            "user_name", col("events").alias("event_count"), lit(0.0).alias("rating")
        )

    user_hours = user_hours.withColumn(
        "surplus", col("score") - col("events") * mean
    ).drop("score")
    # AQE does not coalesce cached partitions, so reuse the partition count Spark chose when writing the aggregates.
    by_user = (
        user_hours.repartition(len(user_hours.inputFiles()), "user_name")
        .sortWithinPartitions("user_name")
        .persist()
    )
    try:
        hour_effects = _solve_hour_effects(by_user, penalty, tolerance, scratch)
    finally:
        by_user.unpersist()

    user_effect = F.sum(col("surplus") - col("events") * col("effect")) / (
        F.sum("events") + penalty
    )
    users = user_hours.join(broadcast_if_small(hour_effects), "hour").groupBy(
        "user_name"
    )
    return users.agg(
        F.sum("events").alias("event_count"), (mean + user_effect).alias("rating")
    )


def _compute_hourly_residuals(
    user_hours: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Return each hour's `events` and the residual (`unexplained`) of `target` after fitting user effects."""
    user_window = Window.partitionBy("user_name")
    user_effect = F.sum(target).over(user_window) / (
        F.sum("events").over(user_window) + penalty
    )
    residuals = user_hours.select(
        "hour", "events", (target - col("events") * user_effect).alias("rest")
    )
    return residuals.groupBy("hour").agg(
        F.sum("events").alias("events"), F.sum("rest").alias("unexplained")
    )


def _solve_hour_effects(
    user_hours: DataFrame, penalty: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Return the `(hour, effect)` values that minimise the ridge loss."""
    rhs = _compute_hourly_residuals(
        user_hours, col("surplus"), penalty
    ).withColumnRenamed("unexplained", "residual")
    hours = scratch.keep(
        rhs.select("hour", (col("events") + penalty).alias("scale"), "residual")
    )
    join_strategy = "broadcast" if is_broadcastable(hours) else "merge"

    def apply_matrix(state: DataFrame) -> DataFrame:
        joined = user_hours.join(
            state.select("hour", "trial").hint(join_strategy), "hour"
        )
        hourly_residuals = _compute_hourly_residuals(
            joined, col("events") * col("trial"), penalty
        )
        matvec = col("unexplained") + penalty * col("trial")
        return hourly_residuals.join(state, "hour").select(
            *state.columns, matvec.alias("image")
        )

    # Every eigenvalue of the system is at least `penalty`, so this residual threshold bounds the error.
    return _solve_conjugate_gradient(
        hours, apply_matrix, tolerance * penalty, scratch
    ).select("hour", "effect")


def _solve_conjugate_gradient(
    system: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    max_residual: float,
    scratch: Scratch,
) -> DataFrame:
    """Solve for `effect`, given the right-hand side in `residual` and a diagonal preconditioner in `scale`.

    `apply_matrix` adds `image`, the product of the matrix and `trial`. Uses the Chronopoulos and Gear
    (1989) variant, so all inner products can be computed while writing each iteration's state.
    """
    residual = col("residual")
    preconditioned = col("trial")
    matvec = col("image")
    state = system.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), lit(0.0))
    )
    prev_rho, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        metrics = Observation()
        products = (
            F.sum(residual * preconditioned).alias("descent"),
            F.sum(matvec * preconditioned).alias("curvature"),
        )
        state = apply_matrix(state.withColumn("trial", residual / col("scale")))
        state = scratch.keep(
            state.observe(
                metrics, *products, sqrt(F.sum(residual * residual)).alias("residual")
            )
        )
        if metrics.get["residual"] <= max_residual:
            return state

        rho = metrics.get["descent"]
        beta = rho / prev_rho
        step_size = rho / (metrics.get["curvature"] - beta * rho / step_size)
        prev_rho = rho
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        ).drop("image")
    raise ArithmeticError(f"the ratings did not converge in {MAX_ITERATIONS} steps")
