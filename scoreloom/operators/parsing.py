"""Parsing of raw log lines into typed events, rejected lines and error counts.

A line holds `user, team, score, epoch ms` followed by extra fields that scoring ignores. Each line
is validated independently, so results do not depend on line order or input partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from scoreloom.functions.text import parse_int64, split_fields, trim
from scoreloom.sources.tables import EVENT_COLUMNS

MIN_FIELDS = len(EVENT_COLUMNS)

# Line validation outcomes.
OK = "ok"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Parse error reasons, in addition to FIELD_COUNT.
BAD_SCORE = "bad_score"
BAD_TIMESTAMP = "bad_timestamp"


@dataclass(frozen=True)
class Layout:
    """A log format: the literal field separator and the exact number of fields per line."""

    sep: str = ","
    num_fields: int = 5

    def __post_init__(self):
        if not self.sep:
            raise ValueError("the separator must not be empty")
        if self.num_fields < MIN_FIELDS:
            raise ValueError(
                f"a line has at least {MIN_FIELDS} fields, not {self.num_fields}"
            )


LOG_LAYOUT = Layout()


def validate_lines(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Add parse results to every row of `lines`, replacing a null `line` with an empty string.

    - `outcome`: `ok`, `field_count` or `bad_number`.
    - `errors`: the reason for each error. A wrong field count is one error and suppresses numeric
      errors; otherwise each invalid number is one error.
    - `user_name`, `team_name`, `score`, `timestamp_ms`: the trimmed event fields, null unless `ok`.
    """
    return validate_fields(
        lines, split_fields(col("line"), layout.sep), lit(layout.num_fields)
    )


def validate_fields(lines: DataFrame, fields: Column, num_fields: Column) -> DataFrame:
    """Validate like `validate_lines`, using a per-row split expression and expected field count."""
    split_lines = lines.fillna("", ["line"]).withColumn("_fields", fields)
    trimmed = split_lines.select(
        *lines.columns,
        size("_fields").eqNullSafe(num_fields).alias("_counted"),
        *(
            trim(get("_fields", index)).alias(f"_{name}")
            for index, name in enumerate(EVENT_COLUMNS)
        ),
    )
    parsed_struct = struct(
        col("_counted").alias("counted"),
        col("_user_name").alias("user_name"),
        col("_team_name").alias("team_name"),
        parse_int64(col("_score")).alias("score"),
        parse_int64(col("_timestamp_ms")).alias("timestamp_ms"),
    )
    # This single-row generator blocks predicate pushdown. Without it, every downstream filter on a
    # parsed column would inline its own copy of the whole parsing expression.
    parsed = trimmed.select(*lines.columns, inline(array(parsed_struct)))

    bad_field_count = ~col("counted")
    bad_score = isnull("score")
    bad_timestamp = isnull("timestamp_ms")
    errors = (
        when(bad_field_count, lit([FIELD_COUNT]))
        .when(bad_score & bad_timestamp, lit([BAD_SCORE, BAD_TIMESTAMP]))
        .when(bad_score, lit([BAD_SCORE]))
        .when(bad_timestamp, lit([BAD_TIMESTAMP]))
        .otherwise(array())
    )
    valid = ~(bad_field_count | bad_score | bad_timestamp)
    return parsed.select(
        *lines.columns,
        when(valid, OK)
        .when(bad_field_count, FIELD_COUNT)
        .otherwise(BAD_NUMBER)
        .alias("outcome"),
        errors.alias("errors"),
        *(when(valid, col(name)).alias(name) for name in EVENT_COLUMNS),
    )


def is_valid() -> Column:
    """Check whether a validated line was parsed successfully."""
    return col("outcome") == OK


def parse_events(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Return the valid rows of `lines` with the four event columns added."""
    return validate_lines(lines, layout).filter(is_valid()).drop("outcome", "errors")


def explode_parse_errors(validated: DataFrame) -> DataFrame:
    """Return one `(source_file, line, reason)` row per parse error; a line with two invalid numbers yields two."""
    return validated.select("source_file", "line", explode("errors").alias("reason"))


def error_counts(lines_per_row: Column | int = 1) -> list[Column]:
    """Return aggregates over validated lines that count input lines, rejected lines and errors by reason."""

    def weighted_count(occurrences: Column) -> Column:
        return coalesce(F.sum(occurrences.cast("bigint") * lines_per_row), lit(0))

    counts_by_reason = {
        name: weighted_count(array_contains("errors", reason))
        for name, reason in (
            ("field_count_errors", FIELD_COUNT),
            ("score_errors", BAD_SCORE),
            ("timestamp_errors", BAD_TIMESTAMP),
        )
    }
    return [
        weighted_count(lit(1)).alias("input_lines"),
        weighted_count(~is_valid()).alias("rejected_lines"),
        *(count.alias(name) for name, count in counts_by_reason.items()),
        sum(counts_by_reason.values()).alias("parse_errors"),
    ]
