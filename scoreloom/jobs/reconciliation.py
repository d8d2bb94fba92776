"""Write both score reports and the quarantine in one run, publishing only if they reconcile with the input.

<output>/users/       the user report, as text files
<output>/teams/       the team report per minute, as text files
<output>/quarantine/  one row per invalid line, with its errors
<output>/controls/    one row of control totals
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from scoreloom.functions.clock import MINUTE_MS
from scoreloom.functions.formats import TEAM_REPORT, USER_REPORT, render_template
from scoreloom.functions.sums import total
from scoreloom.jobs.reports import Logs, load_log_lines, read_report
from scoreloom.operators.event_time import window_start_or_null
from scoreloom.operators.parsing import validate_lines
from scoreloom.operators.tally import LineAggregates
from scoreloom.operators.totals import user_totals
from scoreloom.sources.publish import publishing
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.text import write_lines

CONTROL_TOTAL_NAMES = (
    "input_lines",
    "rejected_lines",
    "user_lines",
    "user_total",
    "team_lines",
    "team_total",
    "outside_events",
    "outside_total",
)


class ReconciliationError(RuntimeError):
    """Raised when the written outputs do not reconcile with the input."""


def write_reconciled_reports(spark: SparkSession, logs: Logs, output: str) -> DataFrame:
    """Write, read back, reconcile and publish all outputs, then return the control totals."""
    with publishing(spark, output) as folder, Scratch(spark) as scratch:
        lines_df = load_log_lines(spark, logs)
        aggregates = LineAggregates(
            validate_lines(lines_df),
            ["user_name", "team_name", window_start_or_null(MINUTE_MS)],
            scratch,
        )
        windowed_df = aggregates.scores().filter(isnotnull("window_start_ms"))
        team_totals_df = windowed_df.groupBy("window_start_ms", "team_name").agg(
            total("score").alias("total_score")
        )
        write_lines(
            user_totals(aggregates.scores()),
            render_template(USER_REPORT),
            f"{folder}/users",
        )
        write_lines(team_totals_df, render_template(TEAM_REPORT), f"{folder}/teams")
        aggregates.rejects().select("source_file", "line", "errors").write.parquet(
            f"{folder}/quarantine"
        )

        # Count the input independently of parsing to detect lines dropped by the parser.
        metrics = (
            {"input_lines": lines_df.count()}
            | _compute_event_metrics(aggregates)
            | _read_output_metrics(spark, folder)
        )
        _validate_control_totals(metrics)
        control_columns = [
            lit(metrics[name]).cast("bigint").alias(name)
            for name in CONTROL_TOTAL_NAMES
        ]
        control_totals_df = spark.range(1, numPartitions=1).select(control_columns)
        control_totals_df.write.parquet(f"{folder}/controls")
    return spark.read.schema(control_totals_df.schema).parquet(f"{output}/controls")


def _compute_event_metrics(aggregates: LineAggregates) -> dict[str, int]:
    is_out_of_range = isnull("window_start_ms")
    metrics_df = aggregates.scores().agg(
        total("line_count").alias("events"),
        total("score").alias("input_total"),
        total(when(is_out_of_range, col("line_count"))).alias("outside_events"),
        total(when(is_out_of_range, col("score"))).alias("outside_total"),
    )
    return metrics_df.first().asDict()


def _read_output_metrics(spark: SparkSession, folder: str) -> dict[str, int]:
    metrics = {
        "rejected_lines": spark.read.schema("line string")
        .parquet(f"{folder}/quarantine")
        .count()
    }
    for report_type, template in (("user", USER_REPORT), ("team", TEAM_REPORT)):
        report_df = read_report(spark, f"{folder}/{report_type}s", template)
        metrics[f"{report_type}_lines"], metrics[f"{report_type}_total"] = (
            report_df.agg(count("*"), total("total_score")).first()
        )
    return metrics


def _validate_control_totals(metrics: dict[str, int]) -> None:
    balance_checks = (
        ("input_lines", ("events", "rejected_lines")),
        ("input_total", ("user_total",)),
        ("input_total", ("team_total", "outside_total")),
    )
    for total_name, component_names in balance_checks:
        if metrics[total_name] != sum(metrics[name] for name in component_names):
            raise ReconciliationError(
                f"{total_name} differs from {' + '.join(component_names)}: {metrics}"
            )
