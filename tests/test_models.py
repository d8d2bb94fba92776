"""Test models against a closed-form solution and held-out data, and check for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, reverse, unix_millis

from scoreloom.functions.clock import HOUR_MS, midnight_ms
from scoreloom.models.features import build_player_profiles
from scoreloom.models.forecasts import forecast_returns, forecast_team_scores
from scoreloom.models.robots import classify_robots, rank_anomalous_players
from scoreloom.operators import joins
from scoreloom.operators.verdicts import get_latest_verdicts
from scoreloom.plans import predictions
from scoreloom.plans.inputs import load_valid_time_live_events
from scoreloom.plans.predictions import CUTOFF
from scoreloom.plans.sql import with_shared_views
from scoreloom.sources.tables import load
from tests.compare import connect_duckdb
from tests.samples import T0, make_event, make_input_df, write_tables

CLIPPED_EVENTS_SQL = with_shared_views(f"""
    SELECT user_name, team_name, hour_ms, play_date, greatest(-100, least(100, score)) AS score,
           make_timestamp(epoch_us(received_at))::DATE - DATE '{CUTOFF}' AS day
    FROM timed_live_events""")


def load_clipped_events(folder) -> pd.DataFrame:
    return connect_duckdb(folder).sql(CLIPPED_EVENTS_SQL).df()


def pairwise_auc(labels, scores) -> float:
    margins = np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    return float(np.mean((np.sign(margins) + 1) / 2))


@pytest.mark.parametrize(
    "tables, broadcast",
    [("sample_dir", True), ("awkward_dir", True), ("awkward_dir", False)],
)
def test_ratings_match_closed_form_ridge_solution(
    spark, request, monkeypatch, tables, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    folder = request.getfixturevalue(tables)
    events_pdf = load_clipped_events(folder)
    counts = pd.crosstab(events_pdf.user_name, events_pdf.hour_ms)
    centered_scores = events_pdf.score - events_pdf.score.mean()
    gram_matrix = np.block(
        [
            [np.diag(counts.sum(axis=1)), counts.to_numpy()],
            [counts.to_numpy().T, np.diag(counts.sum())],
        ]
    )
    rhs = np.concatenate(
        [
            centered_scores.groupby(events_pdf.user_name).sum(),
            centered_scores.groupby(events_pdf.hour_ms).sum(),
        ]
    )
    effects = np.linalg.solve(gram_matrix + 10 * np.eye(len(gram_matrix)), rhs)

    ratings_pdf = (
        predictions.player_skill_ratings(spark, folder)
        .toPandas()
        .set_index("user_name")
    )
    assert ratings_pdf.event_count.to_dict() == counts.sum(axis=1).to_dict()
    expected = dict(zip(counts.index, events_pdf.score.mean() + effects))
    assert ratings_pdf.rating.to_dict() == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_have_low_inertia_and_assign_players_to_nearest_centroid(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    players_pdf = (
        predictions.player_segments(spark, folder)
        .toPandas()
        .set_index("user_name")
        .sort_index()
    )
    events_by_user = load_clipped_events(folder).groupby("user_name")
    assert players_pdf.event_count.to_dict() == events_by_user.size().to_dict()
    assert (
        players_pdf.active_days.to_dict()
        == events_by_user.play_date.nunique().to_dict()
    )
    assert players_pdf.mean_score.to_dict() == pytest.approx(
        events_by_user.score.mean().to_dict()
    )

    features = np.column_stack(
        [
            np.log(players_pdf.event_count),
            players_pdf.active_days,
            players_pdf.mean_score,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(players_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[players_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == players_pdf.segment) >= 0.95
    assert ((features - centroids[players_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "tables, least_auc", [("sample_dir", 0.7), ("large_dir", 0.85)]
)
def test_robot_classifier_meets_min_auc_on_held_out_players(
    spark, request, tables, least_auc
):
    folder = request.getfixturevalue(tables)
    result = classify_robots(
        load_valid_time_live_events(spark, folder),
        load(spark, folder, "player_reviews"),
        CUTOFF,
    )
    players_pdf = result.players.toPandas()
    assert sorted(players_pdf.user_name) == sorted(
        set(load_clipped_events(folder).user_name)
    )
    assert players_pdf.robot_probability.between(0, 1).all()
    held_out_pdf = players_pdf[players_pdf.held_out]
    assert result.held_out_auc == pytest.approx(
        pairwise_auc(held_out_pdf.verdict.astype(bool), held_out_pdf.robot_probability)
    )
    assert result.held_out_auc >= least_auc


def test_robot_probabilities_ignore_user_names_and_held_out_labels(spark, sample_dir):
    events_df = load_valid_time_live_events(spark, sample_dir)
    reviews_df = load(spark, sample_dir, "player_reviews")
    reversed_names = {"user_name": reverse("user_name")}
    flipped_labels = {
        "is_robot": col("is_robot")
        != (unix_millis("reviewed_at") >= midnight_ms(CUTOFF))
    }
    baseline_df = classify_robots(events_df, reviews_df, CUTOFF).players.withColumns(
        reversed_names
    )
    perturbed_df = classify_robots(
        events_df.withColumns(reversed_names),
        reviews_df.withColumns(reversed_names | flipped_labels),
        CUTOFF,
    ).players
    expected, actual = (
        dict(df.select("user_name", "robot_probability").collect())
        for df in (baseline_df, perturbed_df)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_team_forecasts_outperform_zero_and_seasonal_naive_baselines(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    daily_totals = (
        load_clipped_events(folder).groupby(["team_name", "day"]).score.sum().to_dict()
    )
    rows = predictions.team_score_forecast(spark, folder).collect()
    actual = {
        (row.team_name, (row.forecast_date - CUTOFF).days): row.actual_score
        for row in rows
    }
    assert actual == {
        (team, horizon): daily_totals.get((team, horizon), 0)
        for team, day in daily_totals
        if day < 0
        for horizon in range(7)
    }

    total_abs_error = sum(abs(row.actual_score - row.forecast_score) for row in rows)
    assert total_abs_error < sum(map(abs, actual.values()))
    assert total_abs_error < sum(
        abs(score - daily_totals.get((team, day - 7), 0))
        for (team, day), score in actual.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_player_return_forecast_meets_min_auc(spark, request, tables):
    folder = request.getfixturevalue(tables)
    events_pdf = load_clipped_events(folder)
    players_pdf = (
        predictions.player_return_forecast(spark, folder)
        .toPandas()
        .set_index("user_name")
    )
    returning_users = set(events_pdf.user_name[events_pdf.day.between(0, 6)])
    assert players_pdf.came_back.to_dict() == {
        user: user in returning_users
        for user in events_pdf.user_name[events_pdf.day < 0]
    }
    assert players_pdf.return_probability.between(0, 1).all()
    assert pairwise_auc(players_pdf.came_back, players_pdf.return_probability) >= 0.8


@pytest.mark.parametrize("forecast", [forecast_team_scores, forecast_returns])
def test_post_cutoff_events_do_not_leak_into_forecasts(spark, sample_dir, forecast):
    events_df = load_valid_time_live_events(spark, sample_dir)
    history_df = events_df.where(unix_millis("received_at") < midnight_ms(CUTOFF))
    full_data_forecasts, history_only_forecasts = (
        {row[:-2]: row[-1] for row in forecast(df, CUTOFF).collect()}
        for df in (events_df, history_df)
    )
    assert history_only_forecasts == pytest.approx(full_data_forecasts, abs=1e-9)


def test_session_features_are_unaffected_by_hour_boundaries(spark):
    session_starts = {"inside": T0, "across": T0 - 3000, "at the limit": T0 - 7001}
    events = [
        make_event(user, time=start + offset_ms)
        for user, start in session_starts.items()
        for offset_ms in (0, 2000, 7000, 307_000)
    ]
    profiles_df = build_player_profiles(
        make_input_df(spark, "game_events", events)
    ).select("event_count", "pace", "session_size")
    assert (
        profiles_df.collect()
        == [pytest.approx((4, np.log([2000, 5000, 300_000]).mean(), np.log(4)))] * 3
    )


def test_synthetic_cheaters_rank_as_most_anomalous(spark):
    rng = random.Random(5)

    def make_player_events(
        name,
        sample_score=lambda: rng.randrange(20),
        sample_gap_ms=lambda: int(rng.lognormvariate(10, 0.8)),
    ):
        event_ms = T0 + rng.randrange(100) * HOUR_MS
        return [
            make_event(
                name,
                score=sample_score(),
                time=(event_ms := event_ms + sample_gap_ms()),
            )
            for _ in range(rng.randrange(40, 80))
        ]

    events = [row for i in range(80) for row in make_player_events(f"fair{i}")]
    events += make_player_events(
        "rapid", sample_gap_ms=lambda: int(rng.lognormvariate(5, 0.8))
    )
    events += make_player_events("lucky", sample_score=lambda: 70 + rng.randrange(20))
    events += make_player_events("metronome", sample_gap_ms=lambda: 22_000)
    ranked_players = (
        rank_anomalous_players(make_input_df(spark, "game_events", events))
        .orderBy("unusual_rank")
        .collect()
    )
    assert len(ranked_players) == 83
    top_feature_by_user = {row.user_name: row.main_trait for row in ranked_players[:3]}
    assert top_feature_by_user == {
        "rapid": "pace",
        "lucky": "mean_score",
        "metronome": "pace_spread",
    }


def test_top_anomalous_players_are_mostly_labeled_as_robots(spark, large_dir):
    verdicts_df = get_latest_verdicts(load(spark, large_dir, "player_reviews"))
    players_pdf = (
        predictions.unusual_play_ranking(spark, large_dir)
        .join(verdicts_df, "user_name")
        .toPandas()
    )
    assert (
        players_pdf.is_robot.mean()
        < 0.25
        < 0.5
        < players_pdf.is_robot[players_pdf.unusual_rank <= 200].mean()
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.player_skill_ratings,
        predictions.player_segments,
        predictions.robot_classifier,
        predictions.unusual_play_ranking,
        predictions.team_score_forecast,
        predictions.player_return_forecast,
    ],
)
def test_model_outputs_are_finite_for_single_event_and_edge_case_inputs(
    spark, tmp_path, awkward_dir, query
):
    for folder in (
        write_tables(tmp_path, game_events=[make_event(score=0)]),
        awkward_dir,
    ):
        outputs = [row[-1] for row in query(spark, folder).collect()]
        assert outputs and np.isfinite(outputs).all()
