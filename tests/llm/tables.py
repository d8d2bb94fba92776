"""Run SQL queries against a Parquet table."""

from pathlib import Path

import duckdb


def sql_rows(sql: str, folder: Path | str, table_name: str) -> list[tuple]:
    """Run `sql` in DuckDB with `table_name` from `folder` registered as a view, and return the rows."""
    path = Path(folder, f"{table_name}.parquet")
    connection = duckdb.connect()
    connection.read_parquet(
        str(path / "*.parquet" if path.is_dir() else path)
    ).create_view(table_name)
    return connection.sql(sql).fetchall()
