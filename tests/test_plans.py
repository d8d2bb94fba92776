"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql.functions import least, lit, udf

from scoreloom.cli import QUERIES
from scoreloom.functions.clock import DAY_MS
from scoreloom.jobs import ingest
from scoreloom.jobs.daily_reports import backfill_daily_reports
from scoreloom.jobs.reports import write_team_report
from scoreloom.operators import joins
from scoreloom.operators.inspection import trace_team_score
from scoreloom.operators.intervals import join_intervals
from scoreloom.operators.parsing import parse_events
from scoreloom.operators.totals import user_totals
from scoreloom.operators.windows import with_rank
from scoreloom.plans import analyses
from scoreloom.plans.inputs import load_logged_events
from scoreloom.plans.sql import load_statement
from scoreloom.sources.scratch import Scratch
from tests.compare import assert_matches_sql, settings
from tests.samples import T0, make_event, make_input_df, make_log_row

ANALYSES = [
    name for name, query in QUERIES.items() if query.__module__ == analyses.__name__
]


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_user_totals_split_lines_once_and_shuffle_once(spark, sample_dir):
    plan = executed_plan(user_totals(load_logged_events(spark, sample_dir)))
    assert (plan.count("split("), plan.count("Exchange ")) == (1, 1)
    assert "partial_sum" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_time_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(QUERIES["filter_time_range"](spark, sample_dir))
    assert (
        "GreaterThan(timestamp_ms,1708905600000), LessThan(timestamp_ms,1709510400000)"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", [*ANALYSES, "sum_score_by_field", "parse_error_count", "parse_feed_lines"]
)
def test_plans_avoid_cross_joins_python_udfs_and_large_table_rescans(
    spark, sample_dir, monkeypatch, name
):
    captured_dfs, original_keep = [], Scratch.keep

    def spy_keep(scratch, df):
        captured_dfs.append(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        captured_dfs.append(QUERIES[name](spark, sample_dir))
        plan = "\n".join(map(executed_plan, captured_dfs))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert (
        len(re.findall(r"FileScan.*(game_events|game_lines|feed_lines)\.parquet", plan))
        <= 1
    )


@pytest.mark.parametrize(
    "job",
    [
        backfill_daily_reports,
        ingest.ingest_good_files,
        lambda store, lines: write_team_report(
            store.spark, lines, store.root, trace=True
        ),
        lambda store, lines: trace_team_score(parse_events(lines)).collect(),
    ],
    ids=["daily reports", "file gate", "traced report", "trace"],
)
def test_multi_output_jobs_read_each_line_once(spark, store, job):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def count_reads(line):
        read_count.add(1)
        return line

    lines = make_input_df(
        spark,
        "game_lines",
        [make_log_row(time=T0 + n * DAY_MS, batch=n) for n in range(20)],
    )
    job(store, lines.withColumn("line", count_reads("line")))
    assert read_count.value == 20


def test_ingest_writes_one_file_per_batch_from_mixed_date_input(spark, store):
    ingest.ingest(
        store,
        make_input_df(
            spark,
            "game_lines",
            [make_log_row(score=n, batch=n % 5) for n in range(200)],
        ).repartition(8),
    )
    assert len(store.read(ingest.EVENTS).inputFiles()) == 5


def test_interval_join_probes_only_scales_used_by_intervals(spark):
    daily_periods = make_input_df(
        spark,
        "score_periods",
        [(n, None, T0 + n * DAY_MS, T0 + (n + 1) * DAY_MS, None, 0) for n in range(3)],
    )
    assert "explode([22])" in executed_plan(
        join_intervals(
            make_input_df(spark, "game_events", [make_event(time=T0 + 1)]),
            daily_periods,
        )
    )


def test_name_normalization_udf_runs_after_aggregation(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Scratch, "keep", lambda scratch, df: plans.append(executed_plan(df)) or df
    )
    QUERIES["name_spelling_audit"](spark, sample_dir)
    assert re.findall("EvalPython|Exchange|FileScan", plans[0]) == [
        "EvalPython",
        "Exchange",
        "FileScan",
    ]


@pytest.mark.parametrize("name", ["top_teams_per_hour", "period_winners"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(QUERIES[name](spark, sample_dir))
    )


def test_with_rank_uses_skew_join_for_skewed_scores(spark):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "score", least("id", lit(1000))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        assert "SortMergeJoin(skew=true)" in executed_plan(
            with_rank(skewed_df, [], "score")
        )


@pytest.mark.parametrize(
    "name",
    [
        "parse_feed_lines",
        "period_scores",
        "team_daily_standings",
        "file_quality_gate",
        "purge_robot_scores",
    ],
)
def test_joins_fall_back_to_shuffle_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = QUERIES[name](spark, awkward_dir)
        assert "Broadcast" not in executed_plan(result)
        assert_matches_sql(result, load_statement(name), awkward_dir)
