import pytest
from pyspark.sql.functions import unix_millis

from scoreloom.functions.clock import (
    CALENDAR_FIRST_MS,
    CALENDAR_LAST_MS,
    HOUR_MS,
    MINUTE_MS,
)
from scoreloom.operators.event_time import (
    filter_time_range,
    window_start,
    with_fixed_window,
)
from scoreloom.operators.totals import sum_by_field, sum_per_key, team_window_totals
from scoreloom.plans.inputs import (
    load_valid_time_live_events,
    load_valid_time_logged_events,
)
from scoreloom.plans.scoring import head_events
from scoreloom.sources.tables import EVENT_COLUMNS
from tests.compare import as_multiset, settings
from tests.samples import INT64_MAX, INT64_MIN, T0, make_event, make_input_df


@pytest.mark.parametrize(
    "stop_ms, expected",
    [(None, {0: 24, 60000: 96, 120000: 128}), (120000, {0: 24, 60000: 96}), (1, {})],
)
def test_bounds_are_exclusive_and_windows_half_open(spark, stop_ms, expected):
    times = [-1, 0, 1, 2, 59999, 60000, 119999, 120000]
    events = make_input_df(
        spark,
        "game_events",
        [make_event(score=2**i, time=time) for i, time in enumerate(times)],
    )
    totals = team_window_totals(filter_time_range(events, stop_ms=stop_ms), MINUTE_MS)
    assert dict(totals.select("window_start_ms", "total_score").collect()) == expected


def test_fixed_windows_floor_negative_and_drop_out_of_range_timestamps(spark):
    times = [
        -1,
        CALENDAR_FIRST_MS,
        CALENDAR_LAST_MS,
        CALENDAR_FIRST_MS - 1,
        CALENDAR_LAST_MS + 1,
        INT64_MIN,
        None,
    ]
    windowed_df = with_fixed_window(
        make_input_df(
            spark, "game_events", [make_event(time=time, arrival=T0) for time in times]
        )
    )
    assert dict(
        windowed_df.select(unix_millis("event_time"), "window_start_ms").collect()
    ) == {
        -1: -MINUTE_MS,
        CALENDAR_FIRST_MS: CALENDAR_FIRST_MS,
        CALENDAR_LAST_MS: CALENDAR_LAST_MS + 1 - MINUTE_MS,
    }


def test_window_duration_must_be_positive(spark):
    with pytest.raises(ValueError):
        window_start(0)


@pytest.mark.parametrize(
    "key_field, key",
    [("team", "Owls"), ("user", "ada"), ("Team", "ada"), (None, "ada")],
)
def test_sum_by_field_groups_by_user_unless_key_field_is_exactly_team(
    spark, key_field, key
):
    assert as_multiset(
        sum_by_field(
            make_input_df(spark, "game_events", [make_event(), make_event()]), key_field
        )
    ) == as_multiset([(key, 2)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_raises_only_when_final_total_overflows_int64(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        intermediate_overflow_df = make_input_df(
            spark, "bonus_scores", [("a", INT64_MAX), ("a", 5), ("a", -5)]
        ).coalesce(1)
        assert as_multiset(sum_per_key(intermediate_overflow_df)) == as_multiset(
            [("a", INT64_MAX)]
        )
        with pytest.raises(Exception, match="does not fit a 64-bit integer"):
            sum_per_key(
                make_input_df(spark, "bonus_scores", [("a", INT64_MIN), ("a", -1)])
            ).collect()


def test_minute_totals_roll_up_to_hourly_totals(spark, sample_dir):
    events = load_valid_time_live_events(spark, sample_dir)
    column_mapping = {"window_start_ms": "timestamp_ms", "total_score": "score"}
    minute_totals = team_window_totals(events, MINUTE_MS).withColumnsRenamed(
        column_mapping
    )
    assert as_multiset(team_window_totals(minute_totals, HOUR_MS)) == as_multiset(
        team_window_totals(events, HOUR_MS)
    )


def test_head_events_returns_ten_valid_events(spark, awkward_dir):
    preview = as_multiset(head_events(spark, awkward_dir))
    assert preview.total() == 10
    assert preview <= as_multiset(
        load_valid_time_logged_events(spark, awkward_dir).select(*EVENT_COLUMNS)
    )
