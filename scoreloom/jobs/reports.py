"""Generate the user and team score reports as text files from raw logs.

Each run reads its logs once and publishes a new output folder only on success:

    <output>/report/   the report, as text files
    <output>/rejects/  one row per parse error: source_file, line, reason
    <output>/trace/    optional: every record at each stage of the team job
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from scoreloom.functions.clock import MINUTE_MS
from scoreloom.functions.formats import (
    TEAM_REPORT,
    USER_REPORT,
    parse_report_line,
    render_template,
)
from scoreloom.functions.sums import finalize_sum
from scoreloom.operators import inspection
from scoreloom.operators.event_time import (
    DEFAULT_START_MS,
    is_in_time_range,
    window_start_or_null,
)
from scoreloom.operators.parsing import (
    LOG_LAYOUT,
    Layout,
    validate_lines,
    is_valid,
    explode_parse_errors,
)
from scoreloom.operators.tally import LineAggregates
from scoreloom.sources.publish import publishing
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)

# Text file paths, or a DataFrame of lines such as the result of `lines_from_list`.
Logs = str | Sequence[str] | DataFrame


@dataclass(frozen=True)
class ReportRun:
    """Result of a run: the report read back from the output files, and the line and error counts."""

    report: DataFrame
    counts: dict[str, int]


def write_user_report(
    spark: SparkSession, logs: Logs, output: str, layout: Layout = LOG_LAYOUT
) -> ReportRun:
    """Write the total score per user over all valid lines."""
    with publishing(spark, output) as folder, Scratch(spark) as scratch:
        aggregates = LineAggregates(
            validate_lines(load_log_lines(spark, logs), layout), ["user_name"], scratch
        )
        counts = _write_outputs(
            aggregates, _compute_totals(aggregates), USER_REPORT, folder
        )
    return ReportRun(read_report(spark, f"{output}/report", USER_REPORT), counts)


def write_team_report(
    spark: SparkSession,
    logs: Logs,
    output: str,
    window_ms: int = MINUTE_MS,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int | None = None,
    layout: Layout = LOG_LAYOUT,
    trace: bool = False,
) -> ReportRun:
    """Write the total score per team and window for events strictly between `start_ms` and `stop_ms`.

    Logs are collected by arrival time, so one day's files also contain events from other days.
    The bounds filter those out.
    """
    window_start = window_start_or_null(window_ms, start_ms, stop_ms)
    with publishing(spark, output) as folder, Scratch(spark) as scratch:
        validated_df = validate_lines(load_log_lines(spark, logs), layout)
        if trace:
            validated_df = scratch.keep(
                validated_df.withColumn("line", when(~is_valid(), col("line")))
            )
        aggregates = LineAggregates(validated_df, [window_start, "team_name"], scratch)
        totals_df = _compute_totals(aggregates).filter(isnotnull("window_start_ms"))
        counts = _write_outputs(aggregates, totals_df, TEAM_REPORT, folder)
        if trace:
            trace_df = inspection.trace(
                validated_df.filter(is_valid()),
                is_in_time_range(start_ms, stop_ms),
                totals_df,
            )
            trace_df.write.parquet(f"{folder}/trace")
    report_df = read_report(spark, f"{output}/report", TEAM_REPORT)
    window_end = (col("window_start_ms") + window_ms).alias("window_end_ms")
    return ReportRun(
        report_df.select(
            "window_start_ms", window_end, "team_name", "total_score", "report_line"
        ),
        counts,
    )


def read_report(spark: SparkSession, folder: str, template: str) -> DataFrame:
    """Read a report into the typed columns of its template, followed by the raw `report_line`."""
    line = col("line")
    return read_lines(spark, folder).select(
        *parse_report_line(template, line), line.alias("report_line")
    )


def load_log_lines(spark: SparkSession, logs: Logs) -> DataFrame:
    """Return `logs` as a DataFrame with `line` and `source_file` columns."""
    return logs if isinstance(logs, DataFrame) else read_lines(spark, logs)


def _compute_totals(aggregates: LineAggregates) -> DataFrame:
    return aggregates.scores().withColumn("total_score", finalize_sum(col("score")))


def _write_outputs(
    aggregates: LineAggregates, totals_df: DataFrame, template: str, folder: str
) -> dict[str, int]:
    write_lines(totals_df, render_template(template), f"{folder}/report")
    explode_parse_errors(aggregates.rejects()).write.parquet(f"{folder}/rejects")
    counts = aggregates.counts().first().asDict()
    log.info(
        "%(parse_errors)d parse errors in %(rejected_lines)d of %(input_lines)d lines",
        counts,
    )
    return counts
