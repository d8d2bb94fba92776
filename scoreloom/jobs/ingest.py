"""Ingest raw log lines into the event table and quarantine the lines that fail to parse."""

import logging
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from scoreloom.functions.clock import utc_date
from scoreloom.operators.event_time import is_in_time_range
from scoreloom.operators.feeds import distinct_layouts, parse_with_layouts
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.parsing import (
    validate_lines,
    error_counts,
    is_valid,
    explode_parse_errors,
)
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import (
    Commit,
    Store,
    Table,
    repartition_for_write,
    partition_values,
)
from scoreloom.sources.tables import EVENT_SCHEMA

log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = "batch_date date, source_file string"
_RAW_LINE_SCHEMA = f"{_LINEAGE_SCHEMA}, line string"

EVENTS = Table(
    "events",
    f"{EVENT_SCHEMA}, event_date date, {_LINEAGE_SCHEMA}",
    partition="batch_date",
)
QUARANTINE = Table(
    "quarantine",
    f"{_RAW_LINE_SCHEMA}, outcome string, errors array<string>",
    partition="batch_date",
)
RECOVERED = Table(
    "recovered",
    f"{_RAW_LINE_SCHEMA}, feed_id bigint, {EVENT_SCHEMA}",
    partition="batch_date",
)
HELD_LINES = Table("held_lines", _RAW_LINE_SCHEMA, partition="batch_date")
FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    f"{_LINEAGE_SCHEMA}, line_count bigint, rejected_lines bigint, accepted boolean",
    partition="batch_date",
)
REJECTS = Table("rejects", "source_file string, line string, reason string")

MAX_INVALID_SHARE = Fraction(1, 10)

# Layouts are embedded in the query plan, so limit how many are tried per pass over the quarantine.
LAYOUTS_PER_PASS = 32

_FILE_KEY_COLUMNS = ["batch_date", "source_file"]
_BATCH_DERIVED_TABLES = (
    EVENTS,
    QUARANTINE,
    RECOVERED,
    HELD_LINES,
    FILE_VALIDATION_RESULTS,
)


def validate_and_add_event_date(lines: DataFrame) -> DataFrame:
    """Run `validate_lines` and add the UTC `event_date`, which is null outside the scoring time range."""
    return validate_lines(lines).withColumn(
        "event_date", when(is_in_time_range(), utc_date("timestamp_ms"))
    )


def append_lines(
    commit: Commit, lines: DataFrame, replacing: Sequence[Table] = ()
) -> int:
    """Route each line to the event or quarantine table in one pass and return the parse error count."""
    validated_df = _repartition_by_batch(validate_and_add_event_date(lines), lines)
    written = commit.route(
        validated_df, {EVENTS: is_valid(), QUARANTINE: ~is_valid()}, replacing
    )
    return written.read(QUARANTINE).agg(*error_counts()).first().parse_errors


def ingest(store: Store, lines: DataFrame) -> int:
    """Load complete daily batches and return the parse error count.

    Reloading a batch overwrites all data previously derived from it.
    """
    with store.commit() as commit:
        parse_errors = append_lines(commit, lines, replacing=_BATCH_DERIVED_TABLES)
    log.info("ingested with %d parse errors", parse_errors)
    return parse_errors


def validate_files(validated_df: DataFrame, max_invalid_share: Fraction) -> DataFrame:
    """Return each file's `line_count`, `rejected_lines` and whether it is `accepted` under `max_invalid_share`."""
    line_count = count("*")
    rejected_count = count_if(~is_valid())
    is_accepted = (
        rejected_count * max_invalid_share.denominator
        <= line_count * max_invalid_share.numerator
    )
    return validated_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        line_count.alias("line_count"),
        rejected_count.alias("rejected_lines"),
        is_accepted.alias("accepted"),
    )


def ingest_good_files(
    store: Store, lines: DataFrame, max_invalid_share: Fraction = MAX_INVALID_SHARE
) -> DataFrame:
    """Load batches like `ingest`, but route entire files with too many invalid lines to `HELD_LINES`.

    Such files are probably corrupt, so even their valid lines cannot be trusted.
    Returns each file's validation result with `loaded_events`, its row count in the event table.
    """
    with Scratch(store.spark) as scratch, store.commit() as commit:
        validated_df = scratch.keep(validate_and_add_event_date(lines))
        file_results_df = scratch.keep(validate_files(validated_df, max_invalid_share))
        batch_dates = partition_values(file_results_df, "batch_date")
        rejected_files_df = file_results_df.filter(~col("accepted")).select(
            *_FILE_KEY_COLUMNS, lit(True).alias("held")
        )
        flagged_df = _repartition_by_batch(
            validated_df.join(
                broadcast_if_small(rejected_files_df), _FILE_KEY_COLUMNS, "left"
            ),
            lines,
        )
        routes = {HELD_LINES: col("held"), EVENTS: is_valid(), QUARANTINE: ~is_valid()}
        commit.route(flagged_df, routes, replacing=_BATCH_DERIVED_TABLES)
        commit.append(FILE_VALIDATION_RESULTS, file_results_df)
    event_counts_df = (
        store.read(EVENTS, batch_dates)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(count("*").alias("loaded_events"))
    )
    return (
        store.read(FILE_VALIDATION_RESULTS, batch_dates)
        .join(event_counts_df, _FILE_KEY_COLUMNS, "left")
        .fillna(0, ["loaded_events"])
    )


def store_quarantine(store: Store, lines: DataFrame) -> None:
    """Overwrite the quarantine with the invalid rows of `lines`, for logs whose events are loaded elsewhere."""
    with store.commit() as commit:
        commit.replace(QUARANTINE, validate_lines(lines).filter(~is_valid()))
        commit.clear(RECOVERED)


def replay_quarantine(store: Store, layouts: DataFrame) -> None:
    """Move quarantined lines that parse with another feed's layout to the recovered table.

    If several layouts match, the lowest feed id is used. Lines are recovered and removed from the
    quarantine in the same commit, so replaying is idempotent.
    """
    is_recovered = isnotnull("feed_id")
    with store.commit() as commit:
        for layout_batch in batched(distinct_layouts(layouts), LAYOUTS_PER_PASS):
            reparsed_df = parse_with_layouts(
                commit.read(QUARANTINE), dict(layout_batch)
            )
            commit.clear(QUARANTINE)
            commit.route(
                reparsed_df, {RECOVERED: is_recovered, QUARANTINE: ~is_recovered}
            )


def store_rejects(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the rejects table with one row per parse error in `lines` and return it."""
    with store.commit() as commit:
        return commit.replace(REJECTS, explode_parse_errors(validate_lines(lines)))


def _repartition_by_batch(validated_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Repartition by batch to avoid one file per task per batch, unless `lines` is already partitioned that way."""
    input_files = lines.inputFiles()
    return (
        validated_df
        if input_files and all("/batch_date=" in path for path in input_files)
        else repartition_for_write(validated_df, EVENTS)
    )
