"""Helpers for comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from scoreloom.sources.tables import SCHEMAS, table_path


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection


def as_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def read_output_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all part files in `folder`."""
    return sorted(
        line for file in folder.glob("part-*") for line in file.read_text().splitlines()
    )


def _normalise_table(table: pa.Table) -> tuple[list, Counter]:
    schema, columns = [], []
    for field, column in zip(table.schema, table.columns):
        is_timestamp = pa.types.is_timestamp(field.type)
        schema.append((field.name, "instant" if is_timestamp else str(field.type)))
        values = (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        columns.append(
            [
                f"{value + 0.0:.10g}" if isinstance(value, float) else value
                for value in values
            ]
        )
    return schema, Counter(zip(*columns))


def assert_matches_sql(result, sql: str, folder: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run on the tables in `folder`."""
    schema, rows = _normalise_table(result.toArrow())
    expected_schema, expected_rows = _normalise_table(
        connect_duckdb(folder).sql(sql).to_arrow_table()
    )
    assert schema == expected_schema
    assert (list(rows - expected_rows)[:5], list(expected_rows - rows)[:5]) == ([], [])


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def records_read(spark, job_group: str) -> int:
    """Count the rows read from files by the completed jobs in a job group, such as a streaming query run."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
