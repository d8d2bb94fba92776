"""Forecasts for the week starting on a given date, trained only on events that arrived before it."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    unix_millis,
    when,
)

from scoreloom.functions.clock import date_literal, utc_date
from scoreloom.models.classifier import fit_probability
from scoreloom.models.features import clipped_score
from scoreloom.sources.scratch import materialize

WEEK_DAYS = 7

# Half-lives of the exponential decay used to weight past days.
TEAM_HALF_LIFE_DAYS = 7
PLAYER_HALF_LIFE_DAYS = 3

_RETURN_FEATURES = ("absence", "recent_days", "recent_events")


def _arrival_day(week_start: dt.date) -> Column:
    """Return the arrival `day` relative to `week_start`: 0 to 6 in the forecast week, negative before it."""
    return datediff(
        utc_date(unix_millis("received_at")), date_literal(week_start)
    ).alias("day")


def forecast_team_scores(events: DataFrame, week_start: dt.date) -> DataFrame:
    """Return `forecast_score` and `actual_score` for each `forecast_date` and each team in the history.

    The forecast is the team's recency-weighted share of total volume, times the mean total volume for
    that weekday. Pooling weekly seasonality across teams suppresses the noise from small teams.
    """
    day = col("day")
    daily = materialize(
        events.groupBy("team_name", _arrival_day(week_start)).agg(
            F.sum(clipped_score()).alias("score")
        )
    )
    volumes = dict(
        daily.filter(day < 0).groupBy(day).agg(F.sum(F.abs("score"))).collect()
    )
    weighted_volume = sum(
        volume * 2 ** (offset / TEAM_HALF_LIFE_DAYS)
        for offset, volume in sorted(volumes.items())
    )
    weekday_factors = [
        volume / (weighted_volume or 1.0) for volume in _mean_weekday_volumes(volumes)
    ]

    teams = daily.groupBy("team_name").agg(
        F.sum(when(day < 0, col("score") * F.pow(2, day / TEAM_HALF_LIFE_DAYS))).alias(
            "weighted_score"
        ),
        array(
            *(F.sum(when(day == offset, col("score"))) for offset in range(WEEK_DAYS))
        ).alias("week"),
    )
    team_days = teams.filter(isnotnull("weighted_score")).select(
        "*", posexplode("week").alias("day", "actual")
    )
    return team_days.select(
        "team_name",
        date_add(date_literal(week_start), day).alias("forecast_date"),
        coalesce("actual", lit(0)).alias("actual_score"),
        (col("weighted_score") * get(lit(weekday_factors), day)).alias(
            "forecast_score"
        ),
    )


def _mean_weekday_volumes(volumes: dict[int, int]) -> list[float]:
    """Return the mean daily volume per weekday, falling back to the overall mean for weekdays with no data."""
    by_weekday = [
        [v for day, v in volumes.items() if day % WEEK_DAYS == weekday]
        for weekday in range(WEEK_DAYS)
    ]
    samples = (sample or list(volumes.values()) or [0] for sample in by_weekday)
    return [sum(sample) / len(sample) for sample in samples]


def forecast_returns(events: DataFrame, week_start: dt.date) -> DataFrame:
    """Return the week's `return_probability` and actual outcome, `came_back`, for each user in the history.

    The model is trained with the cutoff shifted back one week, so its labels come from the history.
    """
    daily = events.groupBy("user_name", _arrival_day(week_start)).agg(
        count("*").alias("events")
    )
    examples = materialize(
        _build_return_examples(
            daily.withColumn("asked_on", explode(lit([-WEEK_DAYS, 0])))
        )
    )
    probability = fit_probability(
        examples.filter(col("asked_on") < 0), _RETURN_FEATURES, "came_back"
    )
    players = examples.filter(col("asked_on") == 0)
    return players.select(
        "user_name", "came_back", probability.alias("return_probability")
    )


def _build_return_examples(daily: DataFrame) -> DataFrame:
    """Build per-user features from before the cutoff `asked_on`, labelled by activity in the week starting then."""
    age = col("asked_on") - col("day")
    weight = when(age > 0, F.pow(2, -age / PLAYER_HALF_LIFE_DAYS))
    users = daily.groupBy("user_name", "asked_on").agg(
        log(F.min(when(age > 0, age))).alias("absence"),
        log1p(F.sum(weight)).alias("recent_days"),
        log1p(F.sum(weight * col("events"))).alias("recent_events"),
        bool_or(age.between(1 - WEEK_DAYS, 0)).alias("came_back"),
    )
    return users.filter(isnotnull("absence"))
