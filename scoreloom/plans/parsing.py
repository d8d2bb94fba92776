"""Queries that parse, ingest and validate raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size

from scoreloom.functions.text import parse_int64, split_fields, trim
from scoreloom.jobs import ingest
from scoreloom.operators.feeds import validate_feed_lines
from scoreloom.operators.parsing import (
    FIELD_COUNT,
    LOG_LAYOUT,
    validate_lines,
    error_counts,
)
from scoreloom.plans.inputs import load_logged_events, new_store
from scoreloom.sources.tables import EVENT_COLUMNS, load


def parse_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the logs into the event and quarantine tables, and return the stored events."""
    store = new_store(spark)
    ingest.ingest(store, load(spark, sf_dir, "game_lines"))
    return store.read(ingest.EVENTS).drop("source_file")


def parse_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return every parse error with its source file, raw line and cause."""
    return ingest.store_rejects(new_store(spark), load(spark, sf_dir, "game_lines"))


def parse_error_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with counts of lines, rejected lines, errors by cause and total errors."""
    return validate_lines(load(spark, sf_dir, "game_lines")).agg(*error_counts())


def parse_feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each external feed line using its feed's layout, and return the validation outcome and event fields."""
    validated_df = validate_feed_lines(
        load(spark, sf_dir, "feed_lines"), load(spark, sf_dir, "feed_layouts")
    )
    return validated_df.select("feed_id", "outcome", *EVENT_COLUMNS)


def file_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest files with at most 10% invalid lines, and return the quality check result for each file."""
    return ingest.ingest_good_files(new_store(spark), load(spark, sf_dir, "game_lines"))


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid lines, reparse them with the other feeds' layouts, and return the recovered records."""
    store = new_store(spark)
    ingest.store_quarantine(store, load(spark, sf_dir, "game_lines"))
    ingest.replay_quarantine(store, load(spark, sf_dir, "feed_layouts"))
    return store.read(ingest.RECOVERED).drop("batch_date")


def line_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's field count and first four raw fields. Missing fields are null."""
    fields = split_fields(coalesce("line", lit("")), LOG_LAYOUT.sep)
    split_df = load(spark, sf_dir, "game_lines").select(fields.alias("fields"))
    names = ("user_field", "team_field", "score_field", "time_field")
    return split_df.select(
        size("fields").alias("field_count"),
        *(get("fields", index).alias(name) for index, name in enumerate(names))
    )


def trimmed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return `line_fields` with leading and trailing whitespace removed."""
    fields_df = line_fields(spark, sf_dir)
    return fields_df.withColumns(
        {name: trim(col(name)) for name in fields_df.columns if name != "field_count"}
    )


def number_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trimmed score and time fields with their parsed values. Invalid numbers parse to null."""
    parsed_cols = {
        "score": parse_int64(col("score_field")),
        "timestamp_ms": parse_int64(col("time_field")),
    }
    return (
        trimmed_fields(spark, sf_dir)
        .select("score_field", "time_field")
        .withColumns(parsed_cols)
    )


def lines_with_right_field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lines with exactly five fields, whether or not their numeric fields are valid."""
    validated_df = validate_lines(load(spark, sf_dir, "game_lines"))
    return validated_df.filter(col("outcome") != FIELD_COUNT).select(
        "source_file", "line"
    )


def lines_with_valid_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lines that pass both field count and numeric validation, with their parsed score and timestamp."""
    return load_logged_events(spark, sf_dir).select(
        "source_file", "line", "score", "timestamp_ms"
    )
