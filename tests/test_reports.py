import pytest

from scoreloom.functions.clock import HOUR_MS
from scoreloom.jobs import reconciliation
from scoreloom.jobs.reconciliation import ReconciliationError, write_reconciled_reports
from scoreloom.jobs.reports import write_team_report, write_user_report
from scoreloom.operators.parsing import Layout
from scoreloom.sources.text import lines_from_list, write_lines
from tests.compare import as_multiset, read_output_lines
from tests.samples import INT64_MAX

# Sample log with fictional players. The duplicate line is counted twice.
EXAMPLE_LOG = [
    "user9_BattleshipGreyPossum,BattleshipGreyPossum,14,1447719060000,2015-11-16 16:11:03.955",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
    "user0_AzureBilby,AzureBilby,8,1447719060000,2015-11-16 16:11:03.955",
    "user9_AzureBilby,AzureBilby,5,1447719060000,2015-11-16 16:11:03.959",
    "user2_AsparagusPig,AsparagusPig,10,1445230923951,2015-11-02 09:09:28.224",
]
INVALID_GAME_LINE = (
    "user2_AzureBilby,AsparagusPig,8,1447719060000,2015-11-16 16:11:03.955"
)


def test_user_report_writes_totals_and_rejects(spark, tmp_path):
    run = write_user_report(
        spark, lines_from_list(spark, ["broken", *EXAMPLE_LOG]), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out/report") == [
        "user: user0_AzureBilby, total_score: 8",
        "user: user2_AsparagusPig, total_score: 20",
        "user: user9_AzureBilby, total_score: 5",
        "user: user9_BattleshipGreyPossum, total_score: 14",
    ]
    assert run.counts["parse_errors"] == 1
    assert as_multiset(
        spark.read.parquet(str(tmp_path / "out/rejects"))
    ) == as_multiset([("inline", "broken", "field_count")])


def test_team_report_writes_totals_and_trace(spark, tmp_path):
    (tmp_path / "game.log").write_text("\r\n".join([*EXAMPLE_LOG, INVALID_GAME_LINE]))
    run = write_team_report(
        spark, str(tmp_path / "game.log"), str(tmp_path / "out"), trace=True
    )
    assert read_output_lines(tmp_path / "out/report") == [
        "start: 1445230920000, team: AsparagusPig, total_score: 20",
        "start: 1447719060000, team: AsparagusPig, total_score: 8",
        "start: 1447719060000, team: AzureBilby, total_score: 13",
        "start: 1447719060000, team: BattleshipGreyPossum, total_score: 14",
    ]
    assert run.counts["parse_errors"] == 0
    stage_counts = dict(
        spark.read.parquet(str(tmp_path / "out/trace"))
        .groupBy("stage")
        .count()
        .collect()
    )
    assert stage_counts == {
        "parsed": 6,
        "timestamped": 6,
        "windowed": 6,
        "summed": 4,
        "formatted": 4,
    }


def test_team_report_accepts_custom_window_time_range_and_layout(spark, tmp_path):
    team = "a, total_score: 7"
    times = [10, 11, HOUR_MS - 1, HOUR_MS, INT64_MAX]
    lines = lines_from_list(
        spark, [f"u|{team}|{2**i}|{time}" for i, time in enumerate(times)]
    )
    run = write_team_report(
        spark, lines, str(tmp_path / "out"), HOUR_MS, 10, HOUR_MS, Layout("|", 4)
    )
    assert as_multiset(run.report) == as_multiset(
        [(0, HOUR_MS, team, 6, f"start: 0, team: {team}, total_score: 6")]
    )


def test_empty_log_produces_empty_report(spark, tmp_path):
    (tmp_path / "empty.log").touch()
    run = write_user_report(spark, str(tmp_path / "empty.log"), str(tmp_path / "out"))
    assert (run.report.count(), set(run.counts.values())) == (0, {0})


@pytest.mark.parametrize(
    "job", [write_user_report, write_team_report, write_reconciled_reports]
)
def test_empty_or_existing_output_path_is_rejected_before_reading_input(
    spark, tmp_path, job
):
    with pytest.raises(ValueError, match="output path"):
        job(spark, str(tmp_path / "missing"), "")
    with pytest.raises(FileExistsError):
        job(spark, str(tmp_path / "missing"), str(tmp_path))


@pytest.mark.parametrize(
    "job", [write_user_report, write_team_report, write_reconciled_reports]
)
def test_failed_run_leaves_no_output(spark, tmp_path, job):
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        job(
            spark,
            lines_from_list(spark, [f"u,t,{INT64_MAX},5,"] * 2),
            str(tmp_path / "out"),
        )
    assert list(tmp_path.iterdir()) == []


def test_reconciled_outputs_are_published_together(spark, tmp_path):
    lines = lines_from_list(spark, ["a,t,1,5,", "b,t,2,6,", "b,t,4,0,", "junk"])
    assert as_multiset(
        write_reconciled_reports(spark, lines, str(tmp_path / "out"))
    ) == as_multiset([(4, 1, 2, 7, 1, 3, 1, 4)])
    assert read_output_lines(tmp_path / "out/users") == [
        "user: a, total_score: 1",
        "user: b, total_score: 6",
    ]
    assert read_output_lines(tmp_path / "out/teams") == [
        "start: 0, team: t, total_score: 3"
    ]
    assert tuple(spark.read.parquet(str(tmp_path / "out/quarantine")).first()) == (
        "inline",
        "junk",
        ["field_count"],
    )
    assert (tmp_path / "out/_SUCCESS").exists()


def test_reports_with_missing_rows_are_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        reconciliation, "write_lines", lambda df, *args: write_lines(df.limit(1), *args)
    )
    with pytest.raises(ReconciliationError):
        write_reconciled_reports(
            spark, lines_from_list(spark, EXAMPLE_LOG), str(tmp_path / "out")
        )
    assert list(tmp_path.iterdir()) == []
