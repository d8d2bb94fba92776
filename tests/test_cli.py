import json
import subprocess
import sys
from pathlib import Path

import pytest

from scoreloom.cli import duration, instant, main
from tests.compare import as_multiset, read_output_lines
from tests.samples import T0, to_datetime, day, make_event, make_log_row, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        game_lines=[
            make_log_row(),
            make_log_row(batch=1),
            ("u;t;1;2", day(1), "a.txt"),
        ],
        game_events=[make_event(), make_event("bot")],
        feed_layouts=[(1, "", ";", 4)],
        bonus_scores=[("ada", 5)],
        player_reviews=[(1, "bot", True, to_datetime(T0))],
    )


def test_parses_durations_and_timestamps():
    assert [duration(text) for text in ("250ms", "90s", "1h")] == [
        250,
        90_000,
        3_600_000,
    ]
    assert {
        instant(text) for text in (str(T0), "2024-02-26", "2024-02-26T01:00+01:00")
    } == {T0}


@pytest.mark.parametrize(
    "options", [["--output", ""], ["--output", "out", "--window", "0m"], []]
)
def test_invalid_options_exit_with_usage_error(options):
    with pytest.raises(SystemExit) as exc_info:
        main(["team-score", "--line", "x", *options])
    assert exc_info.value.code == 2


def test_failed_job_exits_with_nonzero_status(tmp_path):
    path_args = ["--input", tmp_path / "missing", "--output", tmp_path / "out"]
    command = [sys.executable, "-m", "scoreloom", "user-score", *path_args]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "PATH_NOT_FOUND" in process.stderr


def test_report_commands(run, tmp_path):
    line_args = ["--line", f"ada,Owls,3,{T0 + 60_001},"]
    assert (
        run("user-score", *line_args, "--line", "junk", "--output", tmp_path / "users")[
            "parse_errors"
        ]
        == 1
    )
    assert read_output_lines(tmp_path / "users/report") == ["user: ada, total_score: 3"]
    run(
        "team-score",
        *line_args,
        "--window",
        "1h",
        "--start",
        day(0),
        "--stop",
        day(1),
        "--output",
        tmp_path / "teams",
    )
    assert read_output_lines(tmp_path / "teams/report") == [
        f"start: {T0}, team: Owls, total_score: 3"
    ]
    run("user-score", *line_args, *line_args, "--output", tmp_path / "twice")
    report_paths = (tmp_path / "users/report", tmp_path / "twice/report")
    assert run("compare-reports", *report_paths, "--output", tmp_path / "changes") == {
        "changed": 1
    }
    assert (
        run("reconcile", *line_args, "--output", tmp_path / "both")["team_total"] == 3
    )


def test_batch_commands_can_share_a_store(run, tables, tmp_path):
    path_args = ["--tables", tables, "--store", tmp_path / "store"]
    assert run("load-good-files", *path_args) == {"held_files": 1}
    assert run("load-events", *path_args, "--days", f"{day(0)}..{day(1)}") == {
        "parse_errors": 1
    }
    assert run("daily-reports", *path_args, "--days", day(0)) == {
        "reported_days": [str(day(0))]
    }
    for merge_command in ("merge-user-totals", "merge-hourly-totals", "load-warehouse"):
        assert run(merge_command, *path_args) == {
            "parse_errors": {str(day(0)): 0, str(day(1)): 1}
        }
    for command in (
        "replay-quarantine",
        "rollup",
        "flag-outliers",
        "feed-totals",
        "load-totals",
    ):
        run(command, *path_args)
    assert run("merge-bonuses", *path_args, "--delivery-id", "march") == {
        "merged": True
    }
    assert run("purge-robots", *path_args) == {"corrected_teams": 1}
    assert run("add-events", *path_args, "--delivery-id", "march") == {"added": True}
    assert run("expire-events", *path_args[2:], "--as-of", day(8))["expired_days"] == 1
    run("compact", *path_args[2:])
    assert {"events", "rollup", "purges"} <= set(
        run("export", *path_args[2:])["tables"]
    )
    assert "u;t;1;2" in run("export", "recovered", *path_args[2:])


def test_streams_text_files_into_store(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_number in (1, 2):
        (tmp_path / f"inbox/{file_number}.log").write_text(
            f"ada,Owls,{file_number},{T0},\njunk\n"
        )
        progress = run(
            "stream",
            "ingest",
            "--text",
            "--inbox",
            tmp_path / "inbox",
            "--store",
            tmp_path / "store",
        )
        assert progress["parse_errors"] == file_number
    run(
        "export",
        "events",
        "--store",
        tmp_path / "store",
        "--output",
        tmp_path / "events",
    )
    assert as_multiset(
        spark.read.parquet(str(tmp_path / "events")).select("score")
    ) == as_multiset([(1,), (2,)])


def test_invalid_job_inputs_and_unknown_tables_raise_descriptive_errors(run, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    with pytest.raises(ValueError, match="typed events"):
        run("stream", "leaderboard", "--text", "--inbox", tmp_path, *store_args)
    with pytest.raises(ValueError, match="game_events, player_reviews"):
        run("stream", "withhold-robots", "--inbox", tmp_path, *store_args)
    with pytest.raises(ValueError, match="no table board"):
        run("export", "board", *store_args)


def test_queries_and_replays_run_by_name(run, tables, tmp_path):
    assert "ada" in run("query", "user_leaderboard", "--tables", tables)
    assert str(day(1)) in run(
        "query", "team_score_forecast", "--tables", tables, "--set", f"cutoff={day(1)}"
    )
    replay_args = ["replay-stream", "--batches", 1, "--tables", tables, "--store"]
    assert run(*replay_args, tmp_path / "totals", "totals-after-backfill") == {
        "backfilled": True,
        "batch_id": 0,
    }
    job_args = ["leaderboard", "--set", "places=1", "--inbox", tmp_path / "inbox"]
    assert run(*replay_args, tmp_path / "board", *job_args) == run(
        "stream", *job_args, "--store", tmp_path / "board"
    )
    leaderboard = run("export", "board", "--store", tmp_path / "board")
    assert "ada" in leaderboard and "bot" not in leaderboard
