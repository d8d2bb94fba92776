"""Test that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, when

from scoreloom.analytics import estimates
from scoreloom.functions import sketches
from scoreloom.plans import analyses, live
from scoreloom.plans.sql import with_shared_views
from tests.compare import connect_duckdb
from tests.samples import INT64_MAX, T0, make_event, make_input_df


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, sql):
    return connect_duckdb(folder).sql(with_shared_views(sql)).fetchall()


def assert_counts_close(actual, expected, tolerance, min_fraction, max_error):
    """Assert that keys and event counts match exactly and that estimates are within relative error bounds.

    At least `min_fraction` of the estimates must be within `tolerance`, and all within `max_error`.
    Absolute differences of 2 or less are ignored.
    """
    actual, expected = sorted(map(tuple, actual)), sorted(expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    pairs = [
        pair
        for row, expected_row in zip(actual, expected)
        for pair in zip(row[2:], expected_row[2:])
    ]
    errors = [
        abs(estimate - exact) / exact if abs(estimate - exact) > 2 else 0
        for estimate, exact in pairs
    ]
    assert max(errors) <= max_error
    assert sum(error <= tolerance for error in errors) >= min_fraction * len(errors)


def assert_near_rank(value, sorted_values, quantile):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert lower_rank < upper_rank
    assert (
        lower_rank - tolerance
        <= quantile * len(sorted_values)
        <= upper_rank + tolerance
    )


def test_approx_daily_and_weekly_active_users(spark, folder):
    sql = """
        SELECT day, count(*) FILTER (play_date = day), count(DISTINCT user_name) FILTER (play_date = day),
               count(DISTINCT user_name)
        FROM (SELECT DISTINCT play_date AS day FROM timed_live_events)
        JOIN timed_live_events ON play_date BETWEEN day - 6 AND day GROUP BY day"""
    assert_counts_close(
        analyses.approx_active_users(spark, folder).collect(),
        query_exact_rows(folder, sql),
        0.03,
        0.9,
        0.1,
    )


def test_streaming_hourly_active_users_and_teams(spark, folder):
    sql = """
        SELECT hour_ms, count(*), count(DISTINCT user_name), count(DISTINCT team_name)
        FROM timed_live_events GROUP BY hour_ms"""
    assert_counts_close(
        live.stream_active_users(spark, folder).collect(),
        query_exact_rows(folder, sql),
        0.05,
        0.95,
        0.15,
    )


def test_approx_user_total_percentiles(spark, folder):
    totals = sorted(
        total
        for (total,) in query_exact_rows(
            folder, "SELECT sum(score) FROM logged_events GROUP BY user_name"
        )
    )
    cutoffs = dict(
        sorted(analyses.approx_user_total_percentiles(spark, folder).collect())
    )
    assert list(cutoffs) == list(range(1, 100))
    assert list(cutoffs.values()) == sorted(cutoffs.values())
    for pct, cutoff in cutoffs.items():
        assert_near_rank(cutoff, totals, pct / 100)


def test_percentiles_preserve_totals_beyond_double_precision(spark):
    cutoffs_df = estimates.user_total_percentiles(
        make_input_df(spark, "game_events", [make_event(score=INT64_MAX - 1)])
    )
    assert {row.cutoff_score for row in cutoffs_df.collect()} == {INT64_MAX - 1}


def test_approx_arrival_delays(spark, folder):
    sql = """
        SELECT make_timestamp(epoch_us(received_at))::DATE AS day,
               list_sort(list(epoch_us(received_at) // 1000 - timestamp_ms))
        FROM timed_live_events GROUP BY day"""
    delays_by_day = dict(query_exact_rows(folder, sql))
    rows = analyses.approx_arrival_delays(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (day, len(delays), delays[-1]) for day, delays in delays_by_day.items()
    )
    for row in rows:
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert_near_rank(estimate, delays_by_day[row.arrival_date], quantile)


def test_approx_heavy_hitters(spark, folder):
    exact_counts = {
        (field, key): count
        for field in ("team", "user")
        for key, count in query_exact_rows(
            folder, f"SELECT {field}_name, count(*) FROM live_events GROUP BY ALL"
        )
    }
    event_count = sum(exact_counts.values()) / 2
    heavy_hitters = {
        (field, key): estimate
        for field, key, estimate in analyses.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * event_count
    } <= set(heavy_hitters)
    for key, estimate in heavy_hitters.items():
        assert exact_counts[key] >= 0.009 * event_count
        assert abs(estimate - exact_counts[key]) <= 0.001 * event_count


def test_saturated_sketches_merge_across_task_groups_within_error_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_BUNDLE", 2)
    num_rows, id_col = 1_000_000, col("id")
    user_col = (
        when(id_col % 100 == 0, "heavy")
        .when(id_col % 1000 > 991, "light")
        .otherwise(id_col.cast("string"))
    )
    columns = {"user_name": user_col, "team_name": lit(""), "timestamp_ms": T0 + id_col}
    received_at = timestamp_millis(lit(T0 + num_rows))
    events_df = (
        spark.range(num_rows, numPartitions=12)
        .withColumns(columns)
        .withColumn("received_at", received_at)
    )

    heavy_hitters = {
        row.score_key: row.estimated_events
        for row in estimates.heavy_hitters(events_df).collect()
    }
    assert heavy_hitters == pytest.approx(
        {"": num_rows, "heavy": num_rows / 100}, abs=num_rows / 1000
    )
    assert estimates.active_users(events_df).first()[1:] == pytest.approx(
        (num_rows, 982_002, 982_002), rel=0.03
    )
    delay_percentiles = estimates.arrival_delays(events_df).first()[3:]
    assert delay_percentiles == pytest.approx(
        (0.5 * num_rows, 0.95 * num_rows, 0.99 * num_rows), abs=num_rows / 1000
    )
