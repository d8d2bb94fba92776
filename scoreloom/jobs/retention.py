"""Apply a retention policy to the event table while preserving score totals.

Expired events are aggregated into daily archive totals and removed from the event table in the
same commit. The two tables therefore always account for all events, even if a run is interrupted.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_from_unix_date, lit, unix_millis

from scoreloom.functions.clock import DAY_MS, midnight_ms, window_index
from scoreloom.functions.sums import WIDE_INTEGER, finalize_sum_columns, wide_sum
from scoreloom.operators.event_time import filter_complete_events
from scoreloom.operators.merge import upsert_totals
from scoreloom.sources.files import FileSystem
from scoreloom.sources.store import Store, Table, repartition_for_write
from scoreloom.sources.tables import SCHEMAS

RETENTION_DAYS = 7
# A daily partition is compacted if its average file size is below this threshold.
SMALL_FILE_BYTES = 16 << 20

# `arrival_day` is the number of UTC days since 1970-01-01.
_DAILY_KEY_COLUMNS = ("arrival_day", "user_name", "team_name")
RECENT_EVENTS = Table(
    "recent_events",
    f"{SCHEMAS['game_events']}, arrival_day int",
    partition="arrival_day",
)
ARCHIVE = Table(
    "archive",
    f"arrival_day int, user_name string, team_name string, event_count bigint, total_score {WIDE_INTEGER}",
    key=_DAILY_KEY_COLUMNS,
    partition="arrival_day",
)


@dataclass(frozen=True)
class ExpirationResult:
    """Result of a retention run. `deletable` lists unreferenced paths, including all that contain expired events."""

    expired_days: int
    merged_days: int
    deletable: list[str]


def add_events(store: Store, events_df: DataFrame, delivery_id: str) -> bool:
    """Append a delivery's complete events to the event table. Return False if it was already loaded."""
    if delivery_id in store.progress.get("event_deliveries", ()):
        return False
    arrival_day = window_index(unix_millis("received_at"), DAY_MS)
    with store.commit() as commit:
        commit.append(
            RECENT_EVENTS,
            filter_complete_events(events_df).withColumn("arrival_day", arrival_day),
        )
        commit.progress.setdefault("event_deliveries", []).append(delivery_id)
    return True


def expire_events(
    store: Store, as_of: dt.date, keep_days: int = RETENTION_DAYS
) -> ExpirationResult:
    """Archive partitions more than `keep_days` before `as_of` and compact small files in the rest.

    Only the affected partitions are read. If there are none, as on a rerun, nothing is written.
    """
    if keep_days < 0:
        raise ValueError(f"the days to keep cannot be negative, but are {keep_days}")
    cutoff_day = midnight_ms(as_of) // DAY_MS - keep_days
    partition_days = store.partitions(RECENT_EVENTS)
    expired_days = [day for day in partition_days if int(day) < cutoff_day]
    days_to_compact = [
        day
        for day in partition_days
        if int(day) >= cutoff_day and _has_small_files(store, day)
    ]
    if expired_days or days_to_compact:
        with store.commit() as commit:
            if expired_days:
                upsert_totals(
                    commit,
                    ARCHIVE,
                    _aggregate_daily(store.read(RECENT_EVENTS, expired_days)),
                    few=False,
                )
                commit.clear(RECENT_EVENTS, expired_days)
            if days_to_compact:
                compacted_df = repartition_for_write(
                    store.read(RECENT_EVENTS, days_to_compact), RECENT_EVENTS
                )
                commit.replace(RECENT_EVENTS, compacted_df, days_to_compact)
            commit.progress["tidy_folders"] = _relative_paths(
                store, commit.folders(RECENT_EVENTS)
            )
    return ExpirationResult(
        len(expired_days), len(days_to_compact), store.unused_paths()
    )


def read_daily_totals(store: Store) -> DataFrame:
    """Return `event_count` and `total_score` per `arrival_date`, user and team, with the source table in `held_in`."""
    archived_df = store.read(ARCHIVE).withColumn("held_in", lit("archive"))
    recent_df = _aggregate_daily(store.read(RECENT_EVENTS)).withColumn(
        "held_in", lit("events")
    )
    arrival_date = date_from_unix_date("arrival_day").alias("arrival_date")
    combined_df = finalize_sum_columns(archived_df.unionByName(recent_df))
    return combined_df.select(
        arrival_date, "user_name", "team_name", "held_in", "event_count", "total_score"
    )


def _aggregate_daily(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
        count("*").alias("event_count"), wide_sum("score").alias("total_score")
    )


def _has_small_files(store: Store, day: str) -> bool:
    """Return whether a daily partition has multiple small files and has changed since the last compaction run."""
    folders = store.folders(RECENT_EVENTS, [day])
    fs = FileSystem(store.spark, store.root)
    if set(_relative_paths(store, folders)) <= set(
        store.progress.get("tidy_folders", ())
    ):
        return False
    file_count = sum(len(fs.names(folder)) for folder in folders)
    return file_count > 1 and sum(map(fs.size, folders)) < file_count * SMALL_FILE_BYTES


def _relative_paths(store: Store, folders: list[str]) -> list[str]:
    return [folder.removeprefix(store.root) for folder in folders]
