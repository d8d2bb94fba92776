"""Daily reports of hourly team totals, built from daily log batches.

Each report reads that day's batch and the next one, which contains its late-arriving events,
then filters by event date. Output is partitioned by report date.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, when

from scoreloom.functions.clock import (
    HOUR_MS,
    date_literal,
    is_in_calendar_range,
    utc_date,
)
from scoreloom.operators.parsing import parse_events
from scoreloom.operators.totals import team_window_totals
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Store, Table, partition_values

log = logging.getLogger(__name__)

DAILY_REPORT = Table(
    "daily_report",
    "report_date date, window_start_ms bigint, team_name string, total_score bigint",
    partition="report_date",
)


def build_daily_reports(lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Build the report rows for `days`. A batch shared by two reports is read only once."""
    batch_date = col("batch_date")
    report_dates = [date_literal(day) for day in days]
    batch_lines_df = lines.filter(
        batch_date.isin(*report_dates, *(date_add(date, 1) for date in report_dates))
    )
    event_date = when(is_in_calendar_range("timestamp_ms"), utc_date("timestamp_ms"))
    events_df = parse_events(batch_lines_df).filter(
        event_date.isin(*report_dates) & datediff(batch_date, event_date).between(0, 1)
    )
    return team_window_totals(events_df, HOUR_MS).withColumn(
        "report_date", utc_date("window_start_ms")
    )


def backfill_daily_reports(
    store: Store,
    lines: DataFrame,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
    rerun: bool = False,
    days_per_commit: int = 7,
) -> list[dt.date]:
    """Backfill reports for the pending days from `first_day` to `last_day`, and return those days.

    A day with a batch is pending if it has no report yet, or if the next day's batch arrived after its
    report was written. With `rerun`, completed days are overwritten too. All days are aggregated in
    one pass over the logs, then committed `days_per_commit` at a time.
    """
    in_range = col("batch_date").between(
        date_literal(first_day), date_add(date_literal(last_day), 1)
    )
    batch_dates = partition_values(lines.filter(in_range), "batch_date")
    batch_ordinals = {day.toordinal() for day in batch_dates}
    next_batch_available = {
        day: day.toordinal() + 1 in batch_ordinals
        for day in batch_dates
        if day <= last_day
    }
    next_batch_processed = store.progress.get("read_next_batch", {})
    pending_days = [
        day
        for day, is_available in next_batch_available.items()
        if rerun or next_batch_processed.get(str(day)) not in (True, is_available)
    ]

    if not pending_days:
        return []
    with Scratch(store.spark) as scratch:
        reports_df = scratch.keep(
            build_daily_reports(lines, pending_days).sortWithinPartitions("report_date")
        )
        for days in batched(pending_days, days_per_commit):
            with store.commit() as commit:
                commit.replace(
                    DAILY_REPORT,
                    reports_df.filter(
                        col("report_date").isin(*map(date_literal, days))
                    ),
                    days,
                )
                commit.progress.setdefault("read_next_batch", {}).update(
                    {str(d): next_batch_available[d] for d in days}
                )
            log.info("reported %s to %s", days[0], days[-1])
    return pending_days
