"""Event loaders and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.event_time import filter_complete_events, is_in_time_range
from scoreloom.operators.parsing import parse_events
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.store import Store
from scoreloom.sources.tables import load


def load_logged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid raw log lines with their parsed event fields."""
    return parse_events(load(spark, folder, "game_lines"))


def load_valid_time_logged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logged events whose timestamps are in range for time-based scoring."""
    return load_logged_events(spark, folder).filter(is_in_time_range())


def load_live_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load events from the live channel, dropping incomplete records."""
    return filter_complete_events(load(spark, folder, "game_events"))


def load_valid_time_live_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the live events whose timestamps are in range for time-based scoring."""
    return load_live_events(spark, folder).filter(is_in_time_range())


def new_output_path(spark: SparkSession) -> str:
    """Return a new job output path in the shared directory. The output is deleted on application exit."""
    return Scratch(spark).new_path()


def new_store(spark: SparkSession) -> Store:
    """Create an empty store at a new temporary output path."""
    return Store(spark, new_output_path(spark))
