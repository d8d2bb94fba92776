"""Robot detection: a classifier trained on moderator verdicts, and unsupervised anomaly ranking."""

import datetime as dt
import logging
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    unix_millis,
)

from scoreloom.functions.clock import midnight_ms
from scoreloom.models.classifier import area_under_roc, fit_probability
from scoreloom.models.features import build_player_profiles
from scoreloom.operators.verdicts import get_latest_verdicts
from scoreloom.operators.windows import with_rank
from scoreloom.sources.scratch import materialize

log = logging.getLogger(__name__)

ROBOT_FEATURES = ("mean_score", "score_spread", "pace", "pace_spread", "session_size")
ANOMALY_FEATURES = (*ROBOT_FEATURES, "hours_of_day", "extreme_share", "repeat_share")

# Z-scores are shrunk towards zero; a player with this many events gets a weight of 0.5.
_SHRINKAGE_PRIOR_EVENTS = 20
# Fraction of players trimmed from each tail when estimating a feature's spread.
_TAIL_FRACTION = 0.02
_TAIL_Z_SCORE = NormalDist().inv_cdf(1 - _TAIL_FRACTION)
# Lower bound on the spread, so that tiny differences in a near-constant feature do not get large z-scores.
_MIN_SPREAD = 0.05
_RANK_STEPS_PER_UNIT = 1_000_000


@dataclass(frozen=True)
class RobotScores:
    """Per-player robot probabilities and the holdout ROC AUC (None unless the holdout set has both classes)."""

    players: DataFrame
    held_out_auc: float | None


def classify_robots(
    events: DataFrame, reviews: DataFrame, holdout_start: dt.date
) -> RobotScores:
    """Predict each player's `robot_probability` and return it with their `verdict` and `held_out` flag.

    Players whose latest verdict is on or after `holdout_start` are excluded from training and
    used to evaluate the model.
    """
    is_held_out = coalesce(
        unix_millis("reviewed_at") >= midnight_ms(holdout_start), lit(False)
    )
    labelled = build_player_profiles(events).join(
        get_latest_verdicts(reviews), "user_name", "left"
    )
    players = materialize(
        labelled.withColumn("held_out", is_held_out).withColumnRenamed(
            "is_robot", "verdict"
        )
    )

    probability = fit_probability(
        players.filter(isnotnull("verdict") & ~col("held_out")),
        ROBOT_FEATURES,
        "verdict",
    )
    scored = players.select(
        "user_name", "verdict", "held_out", probability.alias("robot_probability")
    )
    auc = area_under_roc(scored.filter("held_out"), "robot_probability", "verdict")
    log.info("area under the ROC curve on held-out players: %s", auc)
    return RobotScores(scored, auc)


def rank_anomalous_players(events: DataFrame) -> DataFrame:
    """Rank players by anomaly score (`unusualness`), with their top feature (`main_trait`) and its `deviation`.

    A deviation is a feature's signed robust z-score, shrunk towards zero for players with few
    events. The anomaly score is the L2 norm of a player's deviations.
    """
    profiles = materialize(build_player_profiles(events))
    weight = col("event_count") / (col("event_count") + _SHRINKAGE_PRIOR_EVENTS)
    deviations = profiles.withColumns(
        {name: z_score * weight for name, z_score in _robust_z_scores(profiles).items()}
    )
    top_feature = greatest(
        *(
            struct(F.abs(c).alias("size"), lit(c).alias("trait"), col(c).alias("value"))
            for c in ANOMALY_FEATURES
        )
    )
    scored = deviations.select(
        "user_name",
        "event_count",
        sqrt(sum(col(feature) ** 2 for feature in ANOMALY_FEATURES)).alias(
            "unusualness"
        ),
        top_feature["trait"].alias("main_trait"),
        top_feature["value"].alias("deviation"),
    )
    ranked = with_rank(
        scored.withColumn("level", floor(col("unusualness") * _RANK_STEPS_PER_UNIT)),
        [],
        "level",
    )
    return ranked.select(*scored.columns, col("rank").alias("unusual_rank"))


def _robust_z_scores(profiles: DataFrame) -> dict[str, Column]:
    """Return a z-score per feature, centred on the median and scaled by the wider side of its trimmed range.

    Rare cheaters do not affect that range, whereas a common artefact, such as a low-resolution clock, widens it.
    """
    ranges = profiles.agg(
        *(
            percentile_approx(c, [_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION])
            for c in ANOMALY_FEATURES
        )
    )
    z_scores = {}
    for feature, quantiles in zip(ANOMALY_FEATURES, ranges.first()):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        spread = max(median - low, high - median) / _TAIL_Z_SCORE
        z_scores[feature] = coalesce(
            (col(feature) - median) / max(spread, _MIN_SPREAD), lit(0.0)
        )
    return z_scores
