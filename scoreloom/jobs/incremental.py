"""Incrementally merge daily batches into stored totals, exactly once per batch.

Each batch's changes are committed atomically with its progress marker, so resubmitted batches
are skipped and an interrupted run resumes from the first uncommitted batch.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from scoreloom.functions.clock import HOUR_MS, date_literal, week_partition
from scoreloom.functions.sums import WIDE_INTEGER, finalize_sum
from scoreloom.operators.event_time import window_start_or_null
from scoreloom.operators.merge import upsert_totals
from scoreloom.operators.parsing import validate_lines
from scoreloom.operators.tally import aggregate_lines
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Commit, Store, Table

log = logging.getLogger(__name__)

USER_TOTALS = Table(
    "user_totals",
    f"user_name string, total_score {WIDE_INTEGER}, event_count bigint, first_batch date, last_batch date",
    key=("user_name",),
)
REVISIONS = Table(
    "revisions",
    "window_start_ms bigint, team_name string, batch_date date, revision int, added_score bigint, total_score bigint",
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    f"{REVISIONS.schema}, week bigint",
    key=("week", "window_start_ms", "team_name"),
    partition="week",
    order="window_start_ms",
)


def merge_user_totals(store: Store, lines_df: DataFrame) -> dict[dt.date, int]:
    """Merge new batches into the all-time user totals, and return the parse error count per batch.

    Batches may arrive in any order: totals are stored as wide integers and only need to fit in
    64 bits when `finalize_sum_columns` is applied.
    """

    def merge_batch(commit: Commit, batch_date: dt.date, scores_df: DataFrame) -> None:
        batch_totals_df = scores_df.withColumnsRenamed(
            {"score": "total_score", "line_count": "event_count"}
        )
        deltas_df = batch_totals_df.withColumns(
            {"first_batch": col("batch_date"), "last_batch": col("batch_date")}
        )
        upsert_totals(
            commit,
            USER_TOTALS,
            deltas_df,
            few=False,
            first_batch=least,
            last_batch=greatest,
        )

    return _merge_new_batches(store, lines_df, USER_TOTALS, ["user_name"], merge_batch)


def merge_hourly_totals(store: Store, lines_df: DataFrame) -> dict[dt.date, int]:
    """Merge new batches into the hourly team totals, and return the parse error count per batch.

    Every change, however late, is logged as a numbered revision. The log is append-only, so a
    batch older than one already applied is rejected.
    """

    def merge_batch(commit: Commit, batch_date: dt.date, scores_df: DataFrame) -> None:
        latest_batch_date = max(commit.progress.get(HOURLY_TOTALS.name, ()), default="")
        if str(batch_date) < latest_batch_date:
            raise ValueError(
                f"batch {batch_date} is older than batch {latest_batch_date}, which is already in the revision log"
            )
        deltas_df = scores_df.withColumns(
            {
                "week": week_partition("window_start_ms"),
                "revision": lit(1),
                "added_score": col("score"),
                "total_score": col("score"),
            }
        )
        revisions_df = upsert_totals(
            commit,
            HOURLY_TOTALS,
            deltas_df,
            few=False,
            batch_date=greatest,
            revision=lambda old, increment: coalesce(old + increment, increment),
            added_score=lambda old, new: finalize_sum(new),
        )
        commit.append(REVISIONS, revisions_df)

    return _merge_new_batches(
        store,
        lines_df,
        HOURLY_TOTALS,
        [window_start_or_null(HOUR_MS), "team_name"],
        merge_batch,
    )


def _merge_new_batches(
    store: Store,
    lines_df: DataFrame,
    table: Table,
    group_keys: Sequence[Column | str],
    merge_batch: Callable[[Commit, dt.date, DataFrame], None],
) -> dict[dt.date, int]:
    """Aggregate batches not yet applied to `table` in one pass, then merge them in date order, one commit each."""
    applied_dates = [
        date_literal(batch_date) for batch_date in store.progress.get(table.name, ())
    ]
    validated_df = validate_lines(
        lines_df.filter(~col("batch_date").isin(applied_dates))
    )
    with Scratch(store.spark) as scratch:
        batch_totals_df = scratch.keep(
            aggregate_lines(validated_df, "batch_date", *group_keys),
            partition_by="batch_date",
        )
        parse_errors = dict(
            sorted(
                batch_totals_df.groupBy("batch_date")
                .agg(F.sum("parse_errors"))
                .collect()
            )
        )
        for batch_date, error_count in parse_errors.items():
            with store.commit() as commit:
                merge_batch(
                    commit,
                    batch_date,
                    batch_totals_df.filter(
                        col("batch_date") == date_literal(batch_date)
                    ).dropna(),
                )
                commit.progress.setdefault(table.name, {})[str(batch_date)] = {
                    "parse_errors": error_count
                }
            log.info(
                "merged batch %s into %s with %d parse errors",
                batch_date,
                table.name,
                error_count,
            )
    return parse_errors
