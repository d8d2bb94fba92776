"""A star schema for reporting tools: user and team dimensions with stable surrogate keys, and an event fact table.

A batch's dimension rows, facts and progress marker are written in one commit. A resubmitted batch
is therefore skipped, and every fact references an existing user and team.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    monotonically_increasing_id,
    size,
    when,
)

from scoreloom.functions.clock import date_literal
from scoreloom.functions.sums import total
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.parsing import validate_lines
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Snapshot, Store, Table, partition_values
from scoreloom.sources.tables import EVENT_COLUMNS

log = logging.getLogger(__name__)

USERS = Table(
    "users", "user_name string, user_id bigint, user_since date", key=("user_name",)
)
TEAMS = Table(
    "teams", "team_name string, team_id bigint, team_since date", key=("team_name",)
)
FACTS = Table(
    "score_facts",
    "user_id bigint, team_id bigint, score bigint, timestamp_ms bigint, batch_date date",
    partition="batch_date",
)


def load_batches(store: Store, lines_df: DataFrame) -> dict[dt.date, int]:
    """Load each new batch of `lines_df` in its own commit and return the parse error count per batch.

    Batches may arrive out of order. Surrogate keys are stable, and `*_since` is a name's earliest batch date.
    All new batches are parsed and assigned keys together, so the dimension lookup happens once per run.
    """
    loaded_dates = [
        date_literal(batch_date) for batch_date in store.progress.get(FACTS.name, ())
    ]
    validated_df = validate_lines(
        lines_df.filter(~col("batch_date").isin(loaded_dates))
    )
    with Scratch(store.spark) as scratch:
        parsed_df = scratch.keep(
            validated_df.select(
                "batch_date", *EVENT_COLUMNS, size("errors").alias("errors")
            )
        )
        errors_by_batch = dict(
            sorted(parsed_df.groupBy("batch_date").agg(F.sum("errors")).collect())
        )
        facts_df = events_df = parsed_df.filter(col("errors") == 0)
        dimensions = {
            table: scratch.keep(_assign_surrogate_keys(store, table, events_df))
            for table in (USERS, TEAMS)
        }
        for table, dimension_df in dimensions.items():
            facts_df = facts_df.join(broadcast_if_small(dimension_df), list(table.key))
        facts_df = scratch.keep(
            facts_df.select(*FACTS.columns).hint("rebalance", "batch_date"),
            partition_by="batch_date",
        )
        upsert_dates = {
            table: partition_values(dimension_df.dropna(), "changed_by")
            for table, dimension_df in dimensions.items()
        }

        for batch_date, error_count in errors_by_batch.items():
            with store.commit() as commit:
                for table in (
                    table
                    for table, batch_dates in upsert_dates.items()
                    if batch_date in batch_dates
                ):
                    commit.upsert(
                        table,
                        dimensions[table].filter(
                            col("changed_by") == date_literal(batch_date)
                        ),
                    )
                commit.append(
                    FACTS,
                    facts_df.filter(col("batch_date") == date_literal(batch_date)),
                )
                commit.progress.setdefault(FACTS.name, {})[str(batch_date)] = {
                    "parse_errors": error_count
                }
            log.info("loaded batch %s with %d parse errors", batch_date, error_count)
    check_referential_integrity(store, store.read(FACTS, errors_by_batch))
    return errors_by_batch


def check_referential_integrity(store: Snapshot, facts_df: DataFrame) -> None:
    """Raise `ValueError` if any fact references a user or team missing from its dimension table."""
    for table in (USERS, TEAMS):
        _, key_col, _ = table.columns
        if (
            orphan_row := facts_df.select(key_col)
            .distinct()
            .join(store.read(table), key_col, "left_anti")
            .first()
        ):
            raise ValueError(
                f"events refer to the {key_col} {orphan_row[key_col]}, which is not in {table.name}"
            )


def read_daily_member_totals(store: Snapshot) -> DataFrame:
    """Return `event_count` and `total_score` per batch, user and team, with names, ids and first-seen dates."""
    grouped_facts = store.read(FACTS).groupBy("batch_date", "user_id", "team_id")
    totals_df = grouped_facts.agg(
        count("*").alias("event_count"), total("score").alias("total_score")
    )
    enriched_df = totals_df.join(store.read(USERS), "user_id").join(
        store.read(TEAMS), "team_id"
    )
    dimension_columns = (
        name for pair in zip(USERS.columns, TEAMS.columns) for name in pair
    )
    return enriched_df.select(
        "batch_date", *dimension_columns, "event_count", "total_score"
    )


def _assign_surrogate_keys(
    store: Store, table: Table, events_df: DataFrame
) -> DataFrame:
    """Return keyed dimension rows for the names in `events_df`. `changed_by` is the batch that upserts a row, if any."""
    (name_col, key_col, since_col), existing_df = table.columns, store.read(table)
    max_id = existing_df.agg(F.max(key_col)).first()[0] or 0
    first_seen_df = (
        events_df.groupBy(name_col)
        .agg(F.min("batch_date").alias("seen"))
        .join(existing_df, name_col, "left")
    )
    return first_seen_df.select(
        name_col,
        coalesce(key_col, monotonically_increasing_id() + (max_id + 1)).alias(key_col),
        least(since_col, "seen").alias(since_col),
        when(isnull(since_col) | (col("seen") < col(since_col)), col("seen")).alias(
            "changed_by"
        ),
    )
