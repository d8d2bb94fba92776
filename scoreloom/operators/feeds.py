"""Parsing for feeds whose separator and field count come from a settings table."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from scoreloom.functions.text import escape_regex, parse_int64, split_fields, trim
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.operators.parsing import MIN_FIELDS, Layout, validate_fields
from scoreloom.sources.tables import EVENT_COLUMNS

# Outcomes for lines that are skipped without parsing; these do not count as parse errors.
NO_LAYOUT = "no_layout"
BAD_LAYOUT = "bad_layout"


def is_valid_layout() -> Column:
    """Check whether a layout row has a non-empty separator and enough fields for an event."""
    return coalesce((col("sep") != "") & (col("num_fields") >= MIN_FIELDS), lit(False))


def validate_feed_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Validate each line against the layout for its `feed_id`.

    The output matches `validate_lines`, with two extra outcomes: `no_layout` for an unknown feed
    and `bad_layout` for a feed with an invalid layout.
    """
    pattern = when(is_valid_layout(), escape_regex(col("sep")))
    settings = layouts.select(
        "feed_id",
        is_valid_layout().alias("usable"),
        pattern.alias("pattern"),
        "num_fields",
    )
    joined = lines.join(broadcast_if_small(settings), "feed_id", "left")
    validated = validate_fields(
        joined, split("line", col("pattern"), -1), col("num_fields")
    )
    is_usable = col("usable")
    return validated.select(
        *lines.columns,
        when(is_usable, col("outcome"))
        .when(~is_usable, BAD_LAYOUT)
        .otherwise(NO_LAYOUT)
        .alias("outcome"),
        when(is_usable, col("errors")).otherwise(array()).alias("errors"),
        *EVENT_COLUMNS,
    )


def distinct_layouts(layouts: DataFrame) -> Iterator[tuple[int, Layout]]:
    """Yield each distinct valid layout with its lowest feed id, ordered by that id."""
    deduplicated = (
        layouts.filter(is_valid_layout())
        .groupBy("sep", "num_fields")
        .agg(F.min("feed_id").alias("feed_id"))
    )
    for row in deduplicated.orderBy("feed_id").toLocalIterator():
        yield row.feed_id, Layout(row.sep, row.num_fields)


def parse_with_layouts(lines: DataFrame, layouts: dict[int, Layout]) -> DataFrame:
    """Add `feed_id` and the event columns from the first layout that parses each line; null if none does."""

    def try_split(feed_id: int, layout: Layout) -> Column:
        fields = split_fields(col("line"), layout.sep)
        is_match = col("line").contains(layout.sep) & (
            size(fields) == layout.num_fields
        )
        return when(
            is_match,
            struct(
                lit(feed_id).cast("bigint").alias("feed_id"), fields.alias("fields")
            ),
        )

    def parse_event(candidate: Column) -> Column:
        user, team, score, timestamp = (
            trim(get(candidate["fields"], index)) for index in range(MIN_FIELDS)
        )
        values = (user, team, parse_int64(score), parse_int64(timestamp))
        return struct(
            candidate["feed_id"].alias("feed_id"),
            *(v.alias(n) for v, n in zip(values, EVENT_COLUMNS)),
        )

    candidates = array_compact(
        array(*(try_split(feed_id, layout) for feed_id, layout in layouts.items()))
    )
    matches = F.filter(
        transform(candidates, parse_event),
        lambda e: e["score"].isNotNull() & e["timestamp_ms"].isNotNull(),
    )
    return lines.select("*", inline_outer(F.slice(matches, 1, 1)))
