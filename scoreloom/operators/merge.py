"""Incremental upserts of new scores into stored totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreloom.functions.sums import WIDE_INTEGER, added, plus
from scoreloom.sources.store import Commit, Table


def upsert_totals(
    commit: Commit,
    table: Table,
    updates: DataFrame,
    few: bool = True,
    **overrides: Callable[[Column, Column], Column],
) -> DataFrame:
    """Upsert `updates` into `table` and return the rows as stored.

    `updates` must be cheap to read, have the table's columns and contain one row per key. Values are
    summed unless `overrides` supplies a `(stored, new)` merge function for the column, where `stored`
    is null for a new key. Set `few` to false if the updates affect a large fraction of the table.
    """
    merge_fns = {
        name: plus if table.types[name] == WIDE_INTEGER else added
        for name in table.values
    } | overrides
    merged = {
        name: merge_fn(col(f"stored_{name}"), col(name))
        for name, merge_fn in merge_fns.items()
    }
    return commit.upsert(
        table, commit.with_stored(table, updates, few).withColumns(merged)
    )
