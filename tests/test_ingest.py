"""Test ingestion of log lines into stored tables. The malformed lines are synthetic test data."""

import pytest

from scoreloom.jobs import ingest, team_tables
from scoreloom.jobs.ingest import EVENTS, HELD_LINES, QUARANTINE, RECOVERED
from tests.compare import as_multiset
from tests.samples import T0, day, make_input_df, make_log_row


def test_reloading_batch_overwrites_only_that_batch(spark, store):
    lines_df = make_input_df(
        spark,
        "game_lines",
        [
            make_log_row(),
            make_log_row(),
            make_log_row("bo", batch=1),
            ("u,t,x,y,", day(1), "a.txt"),
        ],
    )
    for _ in range(2):
        assert ingest.ingest(store, lines_df) == 2
        assert as_multiset(store.read(EVENTS).select("user_name")) == {
            ("ada",): 2,
            ("bo",): 1,
        }
        (quarantined_row,) = store.read(QUARANTINE).collect()
        assert tuple(quarantined_row) == (
            day(1),
            "a.txt",
            "u,t,x,y,",
            "bad_number",
            ["bad_score", "bad_timestamp"],
        )

    assert (
        ingest.ingest(
            store, make_input_df(spark, "game_lines", [make_log_row("cy", batch=1)])
        )
        == 0
    )
    assert as_multiset(store.read(EVENTS).select("user_name")) == {
        ("ada",): 2,
        ("cy",): 1,
    }
    assert store.read(QUARANTINE).isEmpty()


def test_quality_check_rejects_whole_files_only_above_ten_percent_invalid(spark, store):
    def make_file_rows(file_name, valid_count):
        return [make_log_row(file=file_name)] * valid_count + [
            ("junk", day(0), file_name)
        ]

    for _ in range(2):
        file_quality_df = ingest.ingest_good_files(
            store,
            make_input_df(
                spark,
                "game_lines",
                make_file_rows("good", 9) + make_file_rows("bad", 8),
            ),
        )
        assert as_multiset(file_quality_df) == as_multiset(
            [(day(0), "good", 10, 1, True, 9), (day(0), "bad", 9, 1, False, 0)]
        )
        assert as_multiset(store.read(EVENTS).select("source_file")) == {("good",): 9}
        assert as_multiset(store.read(QUARANTINE).select("source_file")) == {
            ("good",): 1
        }
        assert as_multiset(
            store.read(HELD_LINES).select("line", "batch_date", "source_file")
        ) == as_multiset(make_file_rows("bad", 8))


@pytest.mark.parametrize("layouts_per_pass", [1, 32])
def test_quarantine_replay_recovers_each_line_once_using_lowest_feed_id(
    spark, store, monkeypatch, layouts_per_pass
):
    monkeypatch.setattr(ingest, "LAYOUTS_PER_PASS", layouts_per_pass)
    raw_lines = ["a;t;1;2;", "a;t;1;2;", "b;t;1;2;|s|3|4", "junk", "a;t;x;2;"]
    ingest.ingest(
        store,
        make_input_df(
            spark, "game_lines", [(line, day(0), "a.txt") for line in raw_lines]
        ),
    )
    layouts_df = make_input_df(
        spark,
        "feed_layouts",
        [(7, "", ";", 5), (5, "", ";", 5), (3, "", "|", 4), (1, "", "", 5)],
    )
    for _ in range(2):
        ingest.replay_quarantine(store, layouts_df)
        assert as_multiset(store.read(RECOVERED).select("feed_id", "score")) == {
            (5, 1): 2,
            (3, 3): 1,
        }
        assert as_multiset(store.read(QUARANTINE).select("line")) == as_multiset(
            [("junk",), ("a;t;x;2;",)]
        )


def test_feed_errors_and_skipped_lines_are_reported_by_source(spark, store):
    lines_df = make_input_df(
        spark, "game_lines", [make_log_row(), (None, day(0), "a.txt")]
    )
    feed_lines_df = make_input_df(
        spark,
        "feed_lines",
        [(1, f"u;Owls;2;{T0}"), (1, "u;t;x;y"), (2, "x"), (None, "x")],
    )
    layouts_df = make_input_df(
        spark, "feed_layouts", [(1, "", ";", 4), (2, "", ";", 3)]
    )
    assert as_multiset(
        team_tables.store_feed_totals(store, lines_df, feed_lines_df, layouts_df)
    ) == as_multiset([(T0, "Owls", 3, 2)])
    assert as_multiset(store.read(team_tables.INVALID_LAYOUTS)) == as_multiset(
        [(2, "", ";", 3)]
    )
    assert as_multiset(store.read(team_tables.FEED_ERRORS)) == as_multiset(
        [
            ("logs", 2, 1, 1),
            ("feed 1", 2, 1, 2),
            ("feed 2", 1, 1, 0),
            ("feed unknown", 1, 1, 0),
        ]
    )
    assert as_multiset(
        store.read(team_tables.FEED_QUARANTINE).select("source", "outcome")
    ) == as_multiset(
        [
            ("logs", "field_count"),
            ("feed 1", "bad_number"),
            ("feed 2", "bad_layout"),
            ("feed unknown", "no_layout"),
        ]
    )
