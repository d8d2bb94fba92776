"""Tests for reruns, restarts and corrections in the batch jobs that maintain stored totals."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoreloom.functions.clock import DAY_MS, HOUR_MS, WEEK_MS
from scoreloom.functions.sums import finalize_sum_columns
from scoreloom.jobs import corrections, team_tables
from scoreloom.jobs.daily_reports import DAILY_REPORT, backfill_daily_reports
from scoreloom.jobs.incremental import (
    HOURLY_TOTALS,
    REVISIONS,
    USER_TOTALS,
    merge_hourly_totals,
    merge_user_totals,
)
from scoreloom.sources.store import Store
from tests.compare import as_multiset
from tests.failures import stopping_at_commit
from tests.samples import (
    INT64_MAX,
    T0,
    to_datetime,
    day,
    make_event,
    make_input_df,
    make_log_row,
)


def create_game_lines_df(spark, *rows):
    return make_input_df(spark, "game_lines", list(rows))


def read_daily_totals(store):
    return dict(store.read(DAILY_REPORT).select("report_date", "total_score").collect())


def test_daily_report_is_recomputed_when_next_batch_arrives(spark, store):
    assert backfill_daily_reports(
        store, create_game_lines_df(spark, make_log_row())
    ) == [day(0)]
    updated_lines = create_game_lines_df(
        spark,
        make_log_row(),
        make_log_row(score=2, batch=1),
        make_log_row(score=4, batch=2),
        make_log_row(score=8, time=T0 + DAY_MS),
    )
    assert backfill_daily_reports(store, updated_lines) == [day(0), day(1), day(2)]
    assert backfill_daily_reports(store, updated_lines) == []
    assert read_daily_totals(store) == {day(0): 3}


def test_interrupted_backfill_resumes_and_rerun_overwrites_one_day(spark, store):
    def make_daily_batches(score):
        return create_game_lines_df(
            spark,
            *(
                make_log_row(score=score, time=T0 + n * DAY_MS, batch=n)
                for n in range(3)
            ),
        )

    with stopping_at_commit(2):
        backfill_daily_reports(store, make_daily_batches(1), days_per_commit=1)
    store = Store(spark, store.root)
    assert backfill_daily_reports(store, make_daily_batches(1)) == [day(1), day(2)]

    original_dirs = set(store.folders(DAILY_REPORT))
    assert backfill_daily_reports(
        store, make_daily_batches(5), day(1), day(1), rerun=True
    ) == [day(1)]
    assert read_daily_totals(store) == {day(0): 1, day(1): 5, day(2): 1}
    assert (
        len(original_dirs),
        len(original_dirs & set(store.folders(DAILY_REPORT))),
    ) == (3, 2)


@pytest.mark.parametrize("after_it", [False, True])
def test_user_totals_merge_each_batch_exactly_once_in_any_order(spark, store, after_it):
    batches = [
        make_log_row(),
        make_log_row(score=2, batch=1),
        make_log_row("bo", batch=1),
        make_log_row(score=4, batch=2),
        ("", day(3), "a"),
    ]
    assert merge_user_totals(store, create_game_lines_df(spark, *batches[3:])) == {
        day(2): 0,
        day(3): 1,
    }
    with stopping_at_commit(4, after_it):
        merge_user_totals(store, create_game_lines_df(spark, *batches))

    store = Store(spark, store.root)
    assert list(merge_user_totals(store, create_game_lines_df(spark, *batches))) == (
        [] if after_it else [day(1)]
    )
    assert as_multiset(store.read(USER_TOTALS)) == as_multiset(
        [("ada", 7, 3, day(0), day(2)), ("bo", 1, 1, day(1), day(1))]
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2), (2, 0, 1)])
def test_user_totals_raise_only_when_final_total_overflows_int64(spark, store, order):
    scores = (INT64_MAX, 5, -5)
    merge_user_totals(
        store,
        create_game_lines_df(
            spark,
            *(
                make_log_row(score=score, batch=batch)
                for score, batch in zip(scores, order)
            ),
        ),
    )
    assert (
        finalize_sum_columns(store.read(USER_TOTALS)).first().total_score == INT64_MAX
    )
    merge_user_totals(store, create_game_lines_df(spark, make_log_row(batch=3)))
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        finalize_sum_columns(store.read(USER_TOTALS)).collect()


def test_late_events_revise_hourly_totals_once(spark, store):
    batches = create_game_lines_df(
        spark,
        make_log_row(score=5),
        make_log_row(score=0, batch=2),
        make_log_row(score=-2, batch=3),
    )
    with stopping_at_commit(2):
        merge_hourly_totals(store, batches)
    store = Store(spark, store.root)
    assert list(merge_hourly_totals(store, batches)) == [day(2), day(3)]
    assert merge_hourly_totals(store, batches) == {}
    assert as_multiset(
        store.read(REVISIONS).drop("window_start_ms", "team_name")
    ) == as_multiset([(day(0), 1, 5, 5), (day(2), 2, 0, 5), (day(3), 3, -2, 3)])
    assert as_multiset(
        store.read(HOURLY_TOTALS).select("window_start_ms", "total_score")
    ) == as_multiset([(T0, 3)])
    with pytest.raises(ValueError, match="older"):
        merge_hourly_totals(store, create_game_lines_df(spark, make_log_row(batch=1)))


def test_merge_bonuses_is_idempotent_per_batch(spark, store):
    corrections.load_user_balances(
        store,
        make_input_df(spark, "game_events", [make_event("ada"), make_event("bo")]),
    )
    bonuses = make_input_df(spark, "bonus_scores", [("ada", 5), ("ada", 5), ("cy", -3)])
    assert [corrections.merge_bonuses(store, bonuses, "march") for _ in range(2)] == [
        True,
        False,
    ]
    assert as_multiset(store.read(corrections.USER_BALANCES)) == as_multiset(
        [
            ("ada", 1, 10, 11, "updated"),
            ("bo", 1, 0, 1, "kept"),
            ("cy", 0, -3, -3, "inserted"),
        ]
    )
    assert corrections.merge_bonuses(store, bonuses, "april")
    assert ("cy", 0, -6, -6, "updated") in as_multiset(
        store.read(corrections.USER_BALANCES)
    )


def test_purge_robots_deletes_events_and_corrects_totals_idempotently(spark, store):
    events = [
        make_event("bot", "Owls", 50),
        make_event("bot", "Bots", 7),
        make_event("ada"),
        make_event("ada", time=T0 + WEEK_MS),
    ]
    corrections.load_team_totals(store, make_input_df(spark, "game_events", events))
    original_dirs = set(store.folders(corrections.SCORED_EVENTS))
    review_rows = [
        (1, "bot", True, to_datetime(5)),
        (2, "bot", None, to_datetime(9)),
        (4, "ada", False, to_datetime(5)),
        (3, "ada", True, to_datetime(5)),
    ]
    reviews = make_input_df(spark, "player_reviews", review_rows)

    assert as_multiset(corrections.purge_robots(store, reviews)) == as_multiset(
        [("Owls", 1, 1, 52, 2), ("Bots", 1, 1, 7, None)]
    )
    assert as_multiset(store.read(corrections.SCORED_EVENTS).select("user_name")) == {
        ("ada",): 2
    }
    assert as_multiset(store.read(corrections.TEAM_TOTALS)) == as_multiset(
        [("Owls", 2, 2)]
    )
    assert len(original_dirs & set(store.folders(corrections.SCORED_EVENTS))) == 1

    files = Path(store.root).glob("*/table=scored_events/*/*.parquet")
    robot_event_dirs = {
        str(file.parent)
        for file in files
        if "bot" in pq.ParquetFile(file).read()["user_name"].to_pylist()
    }
    assert robot_event_dirs and robot_event_dirs <= set(store.unused_paths())

    version = store.version
    assert corrections.purge_robots(store, reviews).isEmpty()
    assert store.version == version


def test_users_are_flagged_only_above_threshold_when_mean_is_positive(spark, store):
    scores_by_hour = {0: [5, 1, 0], 1: [6, 1, 0], 2: [9, -5, -4]}
    events = [
        make_event(f"user{i}", score=score, time=T0 + hour * HOUR_MS)
        for hour, scores in scores_by_hour.items()
        for i, score in enumerate(scores)
    ]
    team_tables.store_fair_totals(store, make_input_df(spark, "game_events", events))
    assert as_multiset(store.read(team_tables.FLAGGED_USERS)) == as_multiset(
        [(T0 + HOUR_MS, "user0", 6)]
    )
