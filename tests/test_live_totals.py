"""Test int64 overflow handling in streaming totals and micro-batch cost as stored state grows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from scoreloom.cli import LIVE_JOBS
from scoreloom.functions.clock import HOUR_MS, MINUTE_MS
from scoreloom.sources.store import MAX_LAYERS, PAGE_ROWS
from scoreloom.sources.tables import read_table_stream
from scoreloom.streaming.milestones import LiveMilestones
from scoreloom.streaming.players import LiveLeaderboard, LiveTotalsAfterBackfill
from tests.compare import as_multiset, records_read
from tests.feeding import StreamingJobHarness
from tests.samples import (
    INT64_MAX,
    INT64_MIN,
    T0,
    make_arrow_table,
    to_datetime,
    make_event,
    make_input_df,
    make_log_row,
)

OVERFLOW_MESSAGE = "does not fit a 64-bit integer"


def make_event_sender(spark, folder, job_name):
    """Build a function that sends events in the job's input format and returns the job's test harness."""
    harness = StreamingJobHarness(spark, folder, LIVE_JOBS[job_name])
    if harness.kind is LiveTotalsAfterBackfill:
        harness.job().backfill(
            make_input_df(spark, "game_lines", [make_log_row(score=0)])
        )

    def send(events):
        if harness.kind.inputs == ("game_lines",):
            harness.send([make_log_row(*row[:4]) for row in events])
        else:
            harness.send(
                events,
                [
                    (event_ms, user, False, to_datetime(event_ms + 1))
                    for user, _, _, event_ms, _ in events
                ],
            )
        return harness

    return send


@pytest.mark.parametrize(
    "name",
    [
        "user-totals",
        "team-minutes",
        "totals-after-backfill",
        "leaderboard",
        "repaired-totals",
        "final-totals",
    ]
    + ["withhold-robots"],
)
def test_total_can_exceed_int64_between_micro_batches_but_raises_on_read(
    spark, tmp_path, name
):
    send = make_event_sender(spark, tmp_path, name)
    job = send(
        [
            make_event(score=INT64_MAX),
            make_event(score=5, time=T0 + 1),
            make_event(score=0, time=T0 + 2),
        ]
    ).job()
    with pytest.raises(Exception, match=OVERFLOW_MESSAGE):
        job.result().collect()
    job = send([make_event(score=-5, time=T0 + 3)]).job()
    job.finish()
    (row,) = job.result().collect()
    assert (
        row["counted_score" if name == "withhold-robots" else "total_score"]
        == INT64_MAX
    )


def test_leaderboard_raises_on_negative_overflow_outside_top_n(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveLeaderboard, places=1)
    with pytest.raises(Exception, match=OVERFLOW_MESSAGE):
        harness.send(
            [
                make_event(),
                make_event("bo", score=INT64_MIN),
                make_event("bo", score=-1),
            ]
        ).result().collect()
    assert as_multiset(
        harness.send([make_event("bo")]).result().select("place", "user_name")
    ) == as_multiset([(1, "ada")])


@pytest.mark.parametrize("cut", [1, 3, 4])
def test_milestones_job_raises_on_transient_negative_overflow_for_any_batch_split(
    spark, tmp_path, cut
):
    unrelated_events = [make_event(team="Yaks", time=T0 - n) for n in range(1, 500)]
    events = [
        make_event(score=score, time=T0 + n)
        for n, score in enumerate((INT64_MIN, -5, 10, 1))
    ]
    harness = StreamingJobHarness(spark, tmp_path, LiveMilestones)
    with pytest.raises(Exception, match=OVERFLOW_MESSAGE):
        harness.send(unrelated_events + events[:cut])
        harness.send(events[cut:]).finish()


@pytest.mark.parametrize(
    "name",
    [
        "team-minutes",
        "totals-after-backfill",
        "final-totals",
        "update-feed",
        "resend-filter",
        "sessions",
        "lapses",
    ]
    + ["withhold-robots"],
)
def test_records_read_per_event_stay_bounded_when_unrelated_history_grows_tenfold(
    spark, tmp_path, name
):
    def measure_records_read(history_size):
        send = make_event_sender(spark, tmp_path / str(history_size), name)
        history_events = [
            make_event(f"u{n}", f"t{n}", time=T0 + n * 20 * HOUR_MS // history_size)
            for n in range(history_size)
        ]
        send([*history_events, make_event("u5", "t5", time=T0 + 22 * HOUR_MS)])
        return records_read(
            spark,
            send(
                [make_event("u5", "t5", time=T0 + 22 * HOUR_MS + 5 * MINUTE_MS)]
            ).query.runId,
        )

    with ThreadPoolExecutor() as pool:
        small_history_reads, large_history_reads = pool.map(
            measure_records_read, [2_000, 20_000]
        )
    assert 0 < large_history_reads <= small_history_reads + 2 * PAGE_ROWS


def test_append_table_file_count_stays_bounded_over_fifty_micro_batches(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for file_number in range(50):
        pq.write_table(
            make_arrow_table("game_lines", [make_log_row(score=file_number)]),
            tmp_path / f"inbox/{file_number}.parquet",
        )
    job = LIVE_JOBS["ingest"](spark, str(tmp_path / "store"))
    job.catch_up(
        read_table_stream(
            spark, str(tmp_path / "inbox"), "game_lines", max_files_per_batch=1
        )
    )
    events_df = job.store.read(job.store.tables["events"])
    assert job.store.version == 50 and len(events_df.inputFiles()) <= MAX_LAYERS
    assert as_multiset(events_df.select("score")) == as_multiset(zip(range(50)))
