"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.files import FileSystem

EVENT_COLUMNS = ("user_name", "team_name", "score", "timestamp_ms")
EVENT_SCHEMA = "user_name string, team_name string, score bigint, timestamp_ms bigint"

SCHEMAS = {
    "game_events": f"{EVENT_SCHEMA}, received_at timestamp_ltz",
    "game_lines": "line string, batch_date date, source_file string",
    "feed_lines": "feed_id bigint, line string",
    "feed_layouts": "feed_id bigint, feed_name string, sep string, num_fields int",
    "score_periods": (
        "period_id bigint, period_name string, start_ms bigint, stop_ms bigint, key_field string, window_ms bigint"
    ),
    "bonus_scores": "score_key string, score bigint",
    "player_reviews": "review_id bigint, user_name string, is_robot boolean, reviewed_at timestamp_ltz",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{folder}/{table_name}.parquet"


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if not any("=" in entry for entry in FileSystem(spark, input_dir).names(input_dir)):
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)
