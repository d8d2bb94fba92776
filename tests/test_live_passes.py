"""Test micro-batch scan counts and edge-case handling in streaming jobs. All rows are synthetic test data."""

from pyspark.sql.functions import isnull, unix_millis

from scoreloom.functions.clock import DAY_MS, HOUR_MS
from scoreloom.operators import verdicts
from scoreloom.operators.windows import with_even_slices
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Store
from scoreloom.streaming.milestones import LiveMilestones
from scoreloom.streaming.resends import LiveResendFilter
from scoreloom.streaming.robots import LiveRobotWithholding
from tests.compare import as_multiset
from tests.feeding import StreamingJobHarness
from tests.samples import T0, to_datetime, make_event, make_input_df


def count_input_scans(harness, *tables) -> float:
    """Send `tables` to the job and return the number of times it scans that input."""
    harness.send(*tables)
    return sum(
        progress.numInputRows for progress in harness.query.recentProgress
    ) / sum(map(len, tables))


def test_robot_filter_scans_micro_batch_at_most_four_times(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveRobotWithholding)
    events = [make_event(f"u{n % 4}", time=T0 + n) for n in range(100)]
    assert (
        1
        <= count_input_scans(
            harness,
            events,
            [(1, "u0", True, to_datetime(T0)), (2, "u1", False, to_datetime(T0 + 80))],
        )
        <= 4
    )
    assert as_multiset(harness.job().result()) == as_multiset([("Owls", 60, 20, 20)])


def test_only_events_between_robot_verdict_and_later_review_are_range_bucketed(
    spark, monkeypatch
):
    bucketed_event_counts = []

    def spy_with_even_slices(df, order_col):
        bucketed_event_counts.append(df.filter(isnull("review")).count())
        return with_even_slices(df, order_col)

    monkeypatch.setattr(verdicts, "with_even_slices", spy_with_even_slices)
    events = [
        make_event(user, score=n, time=T0 + n)
        for user in ("ada", "bo", "cy")
        for n in range(6)
    ]
    reviews = [
        (1, "ada", True, to_datetime(T0 + 4)),
        (2, "bo", True, to_datetime(T0 + 1)),
        (3, "bo", False, to_datetime(T0 + 3)),
    ]
    reviews += [(4, "cy", True, to_datetime(T0)), (5, "cy", False, to_datetime(T0))]
    with Scratch(spark) as scratch:
        input_dfs = make_input_df(spark, "game_events", events), make_input_df(
            spark, "player_reviews", reviews
        )
        robot_events_df = verdicts.select_robot_events(*input_dfs, scratch)
        assert as_multiset(robot_events_df.select("user_name", "score")) == as_multiset(
            [("ada", 4), ("ada", 5), ("bo", 1), ("bo", 2)]
        )
    assert bucketed_event_counts == [2]


def test_robot_filter_handles_empty_incomplete_duplicate_and_late_input(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, LiveRobotWithholding)
    assert harness.send([], []).result().isEmpty()
    events = [
        make_event(None),
        make_event(team=None),
        make_event(score=None),
        ("ada", "Owls", 1, T0, None),
        make_event("bo", score=4),
    ]
    reviews = [
        (1, "", True, to_datetime(T0)),
        (2, "bo", True, None),
        (3, "", None, to_datetime(T0)),
        (4, None, True, to_datetime(T0 + 9)),
    ]
    harness.send(
        2 * [*events, make_event("", "", 2), make_event(score=8, time=T0 + 5)],
        2 * reviews,
    )
    job = harness.send([make_event("", "", 100, time=T0 + 1)], [])
    job.finish()
    assert as_multiset(job.result()) == as_multiset(
        [("Owls", 16, 8, 2), ("", 0, 104, 3)]
    )
    assert job.store.read(job.withheld).count() == 5
    assert job.store.progress["out_of_order_rows"] == 1


def test_deduplication_scans_micro_batch_once_and_looks_up_only_nearby_periods(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, LiveResendFilter)
    lookup_key_counts = []
    original_lookup = Store.lookup

    def spy_lookup(store, table, keys_df):
        lookup_key_counts.append(keys_df.count())
        return original_lookup(store, table, keys_df)

    harness.send([make_event()])
    monkeypatch.setattr(Store, "lookup", spy_lookup)
    later_events = [make_event("bo", time=T0 + days * DAY_MS) for days in range(2, 6)]
    scan_count = count_input_scans(
        harness,
        [
            make_event(arrival=T0 + DAY_MS),
            make_event(arrival=T0 + 2 * DAY_MS),
            *later_events,
        ],
    )
    assert (scan_count, lookup_key_counts) == (1, [1])
    assert as_multiset(harness.job().result().select("user_name")) == as_multiset(
        [("ada",)] + 4 * [("bo",)]
    )


def test_deduplication_handles_empty_incomplete_duplicate_and_late_input(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, LiveResendFilter)
    incomplete_events = [make_event(None), ("ada", "Owls", 1, T0, None)]
    harness.send([])
    assert harness.send(incomplete_events).result().isEmpty()
    harness.send(
        2
        * [
            *incomplete_events,
            make_event("", ""),
            make_event("", "", arrival=T0 + HOUR_MS),
        ]
    )
    job = harness.send(2 * [make_event("bo", time=T0 - DAY_MS)])
    assert as_multiset(
        job.result().select("user_name", unix_millis("received_at"))
    ) == as_multiset([("", T0)])
    assert (
        job.store.progress["out_of_order_rows"]
        == job.store.read(job.out_of_order).count()
        == 2
    )
    assert as_multiset(
        job.store.read(job.set_aside).select("user_name")
    ) == as_multiset(2 * [("bo",)])


def test_milestones_job_scans_micro_batch_at_most_four_times_and_splits_bursts(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, LiveMilestones)
    chunk_gains = []
    original_promising = LiveMilestones._promising

    def record_chunk_gains(job, chunks_df):
        chunk_gains.extend(chunk.gain for chunk in chunks_df.collect())
        return original_promising(job, chunks_df)

    monkeypatch.setattr(LiveMilestones, "_promising", record_chunk_gains)
    assert (
        1
        <= count_input_scans(harness, [make_event(time=T0 + n) for n in range(1500)])
        <= 4
    )
    assert sum(chunk_gains) == 1499 and max(chunk_gains) < 100
    assert as_multiset(
        harness.job().result().select("milestone", unix_millis("reached_at"))
    ) == as_multiset([(1000, T0 + 999)])


def test_milestones_job_handles_empty_incomplete_duplicate_and_late_input(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, LiveMilestones)
    assert harness.send([]).result().isEmpty()
    incomplete_events = [
        make_event(None, score=5000),
        make_event(team=None, score=5000),
        ("ada", "Owls", 5000, T0, None),
    ]
    harness.send(
        2
        * [
            *incomplete_events,
            make_event(team="", score=600),
            make_event(score=-3, time=T0 + 5),
        ]
    )
    job = harness.send(2 * [make_event(team="", score=450, time=T0 + 1)])
    job.finish()
    assert as_multiset(job.result().drop("reached_at")) == as_multiset(
        [("", 1000, 1200), ("", 2000, 2100)]
    )
    assert as_multiset(job.store.read(job.standings)) == as_multiset(
        [("", 2100, 2000), ("Owls", -6, 0)]
    )
    assert job.store.progress["out_of_order_rows"] == 2
