"""Queries that fit a model and apply it to every player or team."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scoreloom.models.forecasts import forecast_returns, forecast_team_scores
from scoreloom.models.ratings import rate_players
from scoreloom.models.robots import classify_robots, rank_anomalous_players
from scoreloom.models.segments import segment_players
from scoreloom.plans.inputs import load_valid_time_live_events
from scoreloom.sources.tables import load

# Default train/test split: models train on data available before this date and are evaluated on the rest.
CUTOFF = dt.date(2024, 3, 4)


def player_skill_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate each player by points per event, adjusted for the difficulty of the hours they played."""
    return rate_players(load_valid_time_live_events(spark, sf_dir))


def player_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster players into five segments by play volume, frequency and performance."""
    return segment_players(load_valid_time_live_events(spark, sf_dir))


def robot_classifier(
    spark: SparkSession, sf_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each player's probability of being a robot, training on review labels from before `cutoff`."""
    return classify_robots(
        load_valid_time_live_events(spark, sf_dir),
        load(spark, sf_dir, "player_reviews"),
        cutoff,
    ).players


def unusual_play_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all players using unsupervised anomaly detection on their scores and event timing."""
    return rank_anomalous_players(load_valid_time_live_events(spark, sf_dir))


def team_score_forecast(
    spark: SparkSession, sf_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return each team's predicted and actual scores for the seven days starting at `cutoff`."""
    return forecast_team_scores(load_valid_time_live_events(spark, sf_dir), cutoff)


def player_return_forecast(
    spark: SparkSession, sf_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each known player's probability of scoring again in the week starting at `cutoff`."""
    return forecast_returns(load_valid_time_live_events(spark, sf_dir), cutoff)
