"""Test event retention, warehouse loading and report comparison."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoreloom.functions.clock import DAY_MS
from scoreloom.jobs import retention, warehouse
from scoreloom.jobs.comparison import write_report_changes
from scoreloom.plans.sql import with_shared_views
from scoreloom.plans.stored_totals import load_score_warehouse
from scoreloom.sources.store import Store
from tests.compare import assert_matches_sql, as_multiset
from tests.failures import stopping_at_commit
from tests.samples import T0, day, make_event, make_input_df, make_log_row


@pytest.mark.parametrize("after_it", [False, True])
def test_expiry_preserves_totals_and_lists_all_files_with_expired_events(
    spark, store, after_it
):
    events_df = make_input_df(
        spark,
        "game_events",
        [
            make_event("old", score=3, arrival=T0 - 1),
            make_event(),
            make_event(arrival=T0 + 9 * DAY_MS),
        ],
    )
    assert [
        retention.add_events(store, events_df, delivery_id) for delivery_id in "aab"
    ] == [True, False, True]
    with stopping_at_commit(3, after_it):
        retention.expire_events(store, day(7))
    store = Store(spark, store.root)
    deletable_paths = tuple(retention.expire_events(store, day(7)).deletable)

    assert as_multiset(
        retention.read_daily_totals(store).drop("team_name")
    ) == as_multiset(
        [
            (day(-1), "old", "archive", 2, 6),
            (day(0), "ada", "events", 2, 2),
            (day(9), "ada", "events", 2, 2),
        ]
    )
    assert len(store.read(retention.RECENT_EVENTS).inputFiles()) == 2
    for file in Path(store.root).glob("*/table=recent_events/*/*.parquet"):
        assert (
            str(file).startswith(deletable_paths)
            or "old" not in pq.ParquetFile(file).read()["user_name"].to_pylist()
        )
    rerun_result = retention.expire_events(store, day(7))
    assert (rerun_result.expired_days, rerun_result.merged_days, store.version) == (
        0,
        0,
        3,
    )


def test_late_events_are_merged_into_archived_daily_totals(spark, store):
    for delivery_id in "ab":
        retention.add_events(
            store,
            make_input_df(spark, "game_events", [make_event(score=4)]),
            delivery_id,
        )
        assert retention.expire_events(store, day(1), keep_days=0).expired_days == 1
    assert as_multiset(retention.read_daily_totals(store)) == as_multiset(
        [(day(0), "ada", "Owls", "archive", 2, 8)]
    )


@pytest.mark.parametrize("after_it", [False, True])
def test_surrogate_keys_are_stable_across_failures_reruns_and_backfills(
    spark, store, after_it
):
    rows = [
        make_log_row(batch=2),
        make_log_row(score=2),
        make_log_row("bo", "Yaks", batch=1),
        make_log_row("cy", batch=3),
        ("junk", day(3), "a"),
    ]
    assert warehouse.load_batches(
        store, make_input_df(spark, "game_lines", rows[:1])
    ) == {day(2): 0}
    original_user_id = store.read(warehouse.USERS).first().user_id
    with stopping_at_commit(3, after_it):
        warehouse.load_batches(store, make_input_df(spark, "game_lines", rows))
    store = Store(spark, store.root)
    assert (
        warehouse.load_batches(store, make_input_df(spark, "game_lines", rows))[day(3)]
        == 1
    )
    assert warehouse.load_batches(store, make_input_df(spark, "game_lines", rows)) == {}

    users = store.read(warehouse.USERS).collect()
    assert ("ada", original_user_id, day(0)) in users and len(
        {user.user_id for user in users}
    ) == len(users) == 3
    assert as_multiset(
        warehouse.read_daily_member_totals(store).select(
            "batch_date", "user_name", "team_since", "total_score"
        )
    ) == as_multiset(
        [
            (day(0), "ada", day(0), 2),
            (day(1), "bo", day(1), 1),
            (day(2), "ada", day(0), 1),
            (day(3), "cy", day(0), 1),
        ]
    )
    with pytest.raises(ValueError, match="team_id -1"):
        warehouse.check_referential_integrity(
            store, store.read(warehouse.FACTS).selectExpr("user_id", "-1 AS team_id")
        )


def test_warehouse_totals_match_sample_logs(spark, sample_dir):
    member_totals_df = load_score_warehouse(spark, sample_dir)
    sql = """
        SELECT batch_date, user_name, team_name, min(batch_date) OVER (PARTITION BY user_name) AS user_since,
               min(batch_date) OVER (PARTITION BY team_name) AS team_since,
               count(*) AS event_count, sum(score)::BIGINT AS total_score
        FROM logged_events GROUP BY batch_date, user_name, team_name"""
    assert_matches_sql(
        member_totals_df.drop("user_id", "team_id"), with_shared_views(sql), sample_dir
    )
    for dimension in ("user", "team"):
        names, ids = zip(
            *member_totals_df.select(f"{dimension}_name", f"{dimension}_id")
            .distinct()
            .collect()
        )
        assert len(set(names)) == len(set(ids)) == len(names) and None not in ids


def run_report_diff(spark, folder, old_report, new_report):
    (folder / "old.txt").write_text(old_report)
    (folder / "new.txt").write_text(new_report)
    return write_report_changes(
        spark, str(folder / "old.txt"), str(folder / "new.txt"), str(folder / "out")
    )


def test_report_diff_preserves_names_containing_report_syntax(spark, tmp_path):
    ambiguous_name = "user: x, total_score: 5"
    old_report = f"user: {ambiguous_name}, total_score: 1\nuser: , total_score: 0\nuser: ada, total_score: -2\n"
    new_report = f"user: {ambiguous_name}, total_score: 2\nuser: Ada, total_score: -2\nuser: ada, total_score: -2\n"
    assert as_multiset(
        run_report_diff(spark, tmp_path, old_report, new_report)
    ) == as_multiset(
        [
            (ambiguous_name, 1, 2, "changed"),
            ("", 0, None, "removed"),
            ("Ada", None, -2, "added"),
        ]
    )


# These reports are deliberately corrupted.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("user: a, total_score: 1.5\n", "malformed"),
        ("\n", "malformed"),
        ("user: a, total_score: 1\n" * 2, "twice: a"),
    ],
)
def test_report_diff_rejects_corrupt_reports_even_when_identical(
    spark, tmp_path, text, complaint
):
    with pytest.raises(Exception, match=complaint):
        run_report_diff(spark, tmp_path, text, text)
    assert not (tmp_path / "out").exists()
