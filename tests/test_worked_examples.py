"""Edge-case tests for the queries, using small inputs and hand-computed expected results."""

import pytest

from scoreloom.cli import QUERIES
from scoreloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from tests.compare import as_multiset
from tests.samples import T0, to_datetime, day, make_event, make_log_row, write_tables


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: as_multiset(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def test_period_bounds_are_exclusive_and_windows_floor_negative_timestamps(result):
    events = [
        make_event(score=score, time=time)
        for score, time in [(1, -10), (2, -1), (4, 0), (8, 1), (16, 2), (32, 10)]
    ]
    periods = [
        (1, None, -10, 10, "team", 7),
        (2, None, None, None, "Team", 0),
        (3, None, 5, 3, "team", None),
    ]
    assert result(
        "period_scores", game_events=events, score_periods=periods
    ) == as_multiset([(1, -7, "Owls", 2), (1, 0, "Owls", 28), (2, 1, "ada", 48)])


def test_period_winners_include_ties_and_skip_ranks_after_ties(result):
    scores = {"a": 9, "b": 8, "c": 5, "d": 5, "e": 4}
    events = [make_event(user, score=score) for user, score in scores.items()] + [
        make_event("c", score=3, time=T0 + 1)
    ]
    periods = [(1, None, None, T0 + 1, "user", 1), (2, None, None, None, "user", 1)]
    assert result(
        "period_winners", game_events=events, score_periods=periods
    ) == as_multiset(
        [
            (1, "a", 9, 1),
            (1, "b", 8, 2),
            (1, "c", 5, 3),
            (1, "d", 5, 3),
            (2, "a", 9, 1),
            (2, "b", 8, 2),
            (2, "c", 8, 2),
        ]
    )


def test_tied_users_share_rank_and_gap_to_next_higher_total(result):
    lines = [
        make_log_row("a", score=7),
        make_log_row(" a", score=3),
        make_log_row("b", score=4),
        make_log_row("c", score=4),
        make_log_row("", score=-1),
    ]
    assert result("user_leaderboard", game_lines=lines) == as_multiset(
        [("a", 10, 1, None), ("b", 4, 2, 6), ("c", 4, 2, 6), ("", -1, 4, 5)]
    )


def test_top_teams_per_hour_breaks_ties_by_name(result):
    events = [make_event(team=team, score=0) for team in "aJIHGFEDCB"] + [
        make_event(user, "A", 2) for user in ("bo", "Cy")
    ]
    tied_rows = [
        (T0, rank, team, 0, "ada", 0) for rank, team in enumerate("BCDEFGHIJ", 2)
    ]
    assert result("top_teams_per_hour", game_events=events) == as_multiset(
        [(T0, 1, "A", 4, "Cy", 2), *tied_rows]
    )


def test_daily_standings_carry_forward_inactive_teams(result):
    day_2_ms = T0 + 2 * DAY_MS
    events = [
        make_event(team="A", score=5),
        make_event(team="B", score=3),
        make_event("ada", "B", 4, day_2_ms),
        make_event("ada", "C", 5, day_2_ms),
    ]
    assert result("team_daily_standings", game_events=events) == as_multiset(
        [(day(0), "A", 5, 5, 1, None), (day(0), "B", 3, 3, 2, None)]
        + [
            (day(2), "B", 4, 7, 1, 2),
            (day(2), "A", 0, 5, 2, 1),
            (day(2), "C", 5, 5, 2, None),
        ]
    )


def test_sliding_windows_include_their_start_and_exclude_their_end(result):
    events = [make_event(score=1, time=T0 - 1), make_event(score=2)]
    totals = {-60: 1, -50: 3, -40: 3, -30: 3, -20: 3, -10: 3, 0: 2}
    assert result("team_score_sliding", game_events=events) == as_multiset(
        (T0 + minute * MINUTE_MS, T0 + (minute + 60) * MINUTE_MS, "Owls", score)
        for minute, score in totals.items()
    )


def test_running_total_can_decrease_and_carries_across_weeks(result):
    events = [
        make_event(score=s, time=T0 + ms)
        for s, ms in [(5, 0), (1, 59_999), (-6, 60_000), (2, 3 * WEEK_MS)]
    ]
    assert result(
        "team_running_totals",
        game_events=[*events, make_event(score=9, time=T0 - WEEK_MS)],
    ) == as_multiset(
        [
            ("Owls", T0 - WEEK_MS, 9, 9),
            ("Owls", T0, 6, 15),
            ("Owls", T0 + 60_000, -6, 9),
        ]
        + [("Owls", T0 + 3 * WEEK_MS, 2, 11)]
    )


def test_rollup_sums_scores_and_counts_distinct_users(result):
    events = [
        make_event(),
        make_event(score=2, time=T0 + MINUTE_MS),
        make_event("bo", score=4, time=T0 + HOUR_MS),
    ]
    expected = [
        ("minute", 0, 1, 1, 1),
        ("minute", MINUTE_MS, 2, 1, 1),
        ("minute", HOUR_MS, 4, 1, 1),
    ]
    expected += [("hour", 0, 3, 2, 1), ("hour", HOUR_MS, 4, 1, 1), ("day", 0, 7, 3, 2)]
    assert result("team_score_rollup", game_events=events) == as_multiset(
        (grain, T0 + ms, "Owls", *metrics) for grain, ms, *metrics in expected
    )


def test_event_time_is_valid_from_one_week_before_arrival_to_arrival_inclusive(result):
    time_by_score = {1: T0 - WEEK_MS, 2: T0 - WEEK_MS - 1, 4: T0, 8: T0 + 1, 16: None}
    events = [
        ("ada", "Owls", score, time, to_datetime(T0, 999))
        for score, time in time_by_score.items()
    ]
    assert result("team_score_repaired_clocks", game_events=events) == as_multiset(
        [(T0 - WEEK_MS, "Owls", 1, 1, 0), (T0, "Owls", 30, 4, 3)]
    )


def test_member_shares_are_null_when_team_total_is_zero(result):
    events = [
        make_event("a", "X", 3),
        make_event("b", "X", -3),
        make_event("a", "Y", 3),
        make_event("b", "Y", 3),
        make_event("c", "Y", -4),
    ]
    assert result("team_member_shares", game_events=events) == as_multiset(
        [("X", "a", 3, 0, None, 1), ("X", "b", -3, 0, None, 2)]
        + [
            ("Y", "a", 3, 2, 1.5, 1),
            ("Y", "b", 3, 2, 1.5, 1),
            ("Y", "c", -4, 2, -2.0, 3),
        ]
    )


def test_rejoining_team_starts_new_membership_interval(result):
    events = [
        make_event("ada", *event_args)
        for event_args in [("Y", 1, 10), ("Y", 2, 20), ("X", 4, 20), ("Y", 8, 30)]
    ]
    assert result("team_membership_history", game_events=events) == as_multiset(
        [
            ("ada", 1, "Y", 10, 20, 1, 1),
            ("ada", 2, "X", 20, 20, 1, 4),
            ("ada", 3, "Y", 20, None, 2, 10),
        ]
    )


def test_teams_are_linked_transitively_ignoring_empty_names(result):
    memberships = [
        ("a", "B"),
        ("a", "C"),
        ("b", "C"),
        ("b", "A"),
        ("c", "D"),
        ("", "D"),
        ("", "A"),
        ("c", ""),
        ("a", ""),
    ]
    assert result(
        "linked_team_groups",
        game_events=[make_event(*membership) for membership in memberships],
    ) == as_multiset(
        [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1)]
    )


def test_gap_of_exactly_five_minutes_does_not_end_session(result):
    events = [
        make_event(score=s, time=T0 + ms)
        for s, ms in [(1, -1), (2, -1), (4, 299_999), (8, 600_000)]
    ]
    assert result("user_sessions", game_events=events) == as_multiset(
        [("ada", T0 - 1, T0 + 299_999, 3, 7), ("ada", T0 + 600_000, T0 + 600_000, 1, 8)]
    )


def test_best_minute_excludes_window_start_and_breaks_ties_by_earliest_time(result):
    event_specs = [
        ("ada", 5, -1),
        ("ada", 5, 59_999),
        ("bo", 5, -1),
        ("bo", 5, 59_998),
        ("cy", -2, 0),
        ("cy", -1, 0),
    ]
    assert result(
        "user_best_minute",
        game_events=[
            make_event(user, "Owls", s, T0 + ms) for user, s, ms in event_specs
        ],
    ) == as_multiset(
        [("ada", T0 - 1, 5, 1), ("bo", T0 + 59_998, 10, 2), ("cy", T0, -3, 2)]
    )


def test_retention_counts_distinct_players_per_cohort_and_day_offset(result):
    event_specs = [
        ("a", 0),
        ("b", DAY_MS - 1),
        ("a", 3 * DAY_MS),
        ("a", 3 * DAY_MS),
        ("c", DAY_MS),
    ]
    assert result(
        "player_retention",
        game_events=[make_event(user, time=T0 + ms) for user, ms in event_specs],
    ) == as_multiset(
        [(day(0), 0, 2, 2, 1.0), (day(0), 3, 1, 2, 0.5), (day(1), 0, 1, 1, 1.0)]
    )


def test_lateness_uses_calendar_days_and_excludes_unset_timestamps(result):
    lines = [
        make_log_row(score=s, time=ms)
        for s, ms in [
            (1, T0 - 1),
            (2, T0),
            (4, T0 + DAY_MS - 1),
            (8, T0 + DAY_MS),
            (9, 1),
        ]
    ]
    assert result("late_arrival_profile", game_lines=lines) == as_multiset(
        [(day(0), 1, 1, 1, 0.25), (day(0), 0, 2, 6, 0.5), (day(0), -1, 1, 8, 0.25)]
    )


def test_duplicates_are_detected_by_parsed_values_across_batches(result):
    lines = [
        make_log_row(score=5),
        make_log_row(" ada", score="+05", batch=1),
        make_log_row(score=5, time=T0 + 1),
        make_log_row("Ada", score=5),
    ]
    assert result("repeated_event_impact", game_lines=lines) == as_multiset(
        [("ada", 3, 15, 2, 10)]
    )


def test_readable_time_audit_detects_quarter_hour_zone_offsets_up_to_14_hours(result):
    status_by_text = {
        " 2024-02-26 00:00:00.000": "equal",
        "2024-02-26 14:00:00.000": "zone_offset",
        "2024-02-25 23:45:00.000": "zone_offset",
        "2024-02-26 14:15:00.000": "different",
        "2024-02-26 00:15:00.001": "different",
        "2024-02-30 00:00:00.000": "unreadable",
        "2024-02-25 24:00:00.000": "unreadable",
    }
    lines = [
        (f"ada,Owls,1,{T0},{text}", day(n), "a.txt")
        for n, text in enumerate(status_by_text)
    ]
    expected = [(day(n), status, 1) for n, status in enumerate(status_by_text.values())]
    assert result("readable_time_audit", game_lines=lines) == as_multiset(expected)


def test_clock_fault_audit_classifies_each_fault_type(result):
    faults = {
        T0 - WEEK_MS: "none",
        None: "missing",
        1: "unset",
        T0 // 1000: "seconds",
        T0 * 1000: "microseconds",
    }
    faults |= {T0 + 1: "ahead", T0 - WEEK_MS - 1: "behind"}
    events = [make_event(time=time, arrival=T0) for time in faults] * 2
    assert result("clock_fault_audit", game_events=events) == as_multiset(
        (day(0), fault, 2, 1) for fault in faults.values()
    )


def test_very_late_event_updates_its_minute_window(result):
    last_minute = 253_402_300_740_000
    event_specs = [
        (1, T0 + 59_999, 0),
        (2, last_minute + 59_999, 0),
        (4, last_minute + 60_000, 1),
        (8, 1, 1),
        (-1, T0, 90),
    ]
    lines = [
        make_log_row(score=score, time=time, batch=batch)
        for score, time, batch in event_specs
    ]
    assert result("stream_team_score_minute", game_lines=lines) == as_multiset(
        [(T0, "Owls", 0), (last_minute, "Owls", 2)]
    )


def test_update_emitted_at_window_end_is_not_late(result):
    events = [
        make_event(score=s, arrival=T0 + ms)
        for s, ms in [(3, 0), (-3, 299_999), (2, HOUR_MS - 1), (4, HOUR_MS)]
    ]
    assert result("stream_team_score_updates", game_events=events) == as_multiset(
        [
            (T0, "Owls", T0 + 300_000, 0, 0, False),
            (T0, "Owls", T0 + HOUR_MS, 2, 2, False),
        ]
        + [(T0, "Owls", T0 + HOUR_MS + 300_000, 4, 6, True)]
    )


def test_event_and_trace_formatting(result):
    assert result("format_event", game_events=[make_event(" a%s", "", -3, 1)]) == {
        ("{User: a%s Team: Score:-3 Timestamp:1}",): 1
    }
    assert result(
        "trace_stages",
        game_lines=[make_log_row(" ada ", score="+07", time=60_001)] * 2
        + [make_log_row(time=1)],
    ) == {
        ("parsed", "{User:ada Team:Owls Score:1 Timestamp:1}"): 1,
        ("parsed", "{User:ada Team:Owls Score:7 Timestamp:60001}"): 2,
        ("timestamped", "ts--- {User:ada Team:Owls Score:7 Timestamp:60001}"): 2,
        ("windowed", "{User:ada Team:Owls Score:7 Timestamp:60001}"): 2,
        ("summed", "teamscore++++ (Owls,14)"): 1,
        ("formatted", "formatted==== start: 60000, team: Owls, total_score: 14"): 1,
    }


def test_online_time_spans_hour_boundary_and_expires_after_exactly_five_minutes(result):
    event_specs = [
        ("a", -120_000),
        ("a", -60_000),
        ("b", -180_000),
        ("c", 240_000),
        ("d", 2 * HOUR_MS - 300_000),
    ]
    assert result(
        "peak_concurrent_players",
        game_events=[make_event(user, time=T0 + ms) for user, ms in event_specs],
    ) == as_multiset(
        [(T0 - HOUR_MS, 2, T0 - 120_000, 5 / 60), (T0, 2, T0, 11 / 60)]
        + [(T0 + HOUR_MS, 1, T0 + 2 * HOUR_MS - 300_000, 5 / 60)]
    )


def test_name_normalization_uses_full_case_folding_and_preserves_accents_and_widths(
    result,
):
    composed = "\N{LATIN CAPITAL LETTER E WITH ACUTE}"
    decomposed = "e\N{COMBINING ACUTE ACCENT}"
    names = [
        "Maß",
        "MASS\xa0",
        "Maß",
        composed,
        decomposed,
        "e",
        "\N{FULLWIDTH LATIN SMALL LETTER E}",
        "",
        " ",
        "a b",
        "ab",
    ]
    events = [
        make_event(name, "Owls" if n else " owls", 2**n) for n, name in enumerate(names)
    ]
    assert result("name_spelling_audit", game_events=events) == as_multiset(
        [("user", "Maß", 2, 5, "Maß", 7), ("user", "MASS\xa0", 1, 2, "Maß", 7)]
        + [
            ("user", composed, 1, 8, decomposed, 24),
            ("user", decomposed, 1, 16, decomposed, 24),
        ]
        + [
            ("team", "Owls", 10, 2046, "Owls", 2047),
            ("team", " owls", 1, 1, "Owls", 2047),
        ]
    )
