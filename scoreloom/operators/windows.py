"""Skew-resistant group aggregates, running aggregates and ranks.

A plain window function sorts all rows of a key in a single task. Here each key's rows are split into
chunks, and the window over the whole key processes only one partial aggregate per chunk.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from scoreloom.functions.sketches import (
    group_by_salted_keys,
    merged_quantiles,
    quantile_sketch,
)

# Width of the score range ranked in one chunk.
RANK_SPAN = 1 << 16

_MAX_SALTS = 1024
_RANGE_BUCKETS_PER_TASK = 4
# Limited by the resolution of the quantile sketch.
_MAX_RANGE_BUCKETS = 2048


class MergeableAggregate(NamedTuple):
    """An aggregate of `column` whose partial results can be merged."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(column: Column | str) -> MergeableAggregate:
    """Return a mergeable sum, which is 0 for empty input."""
    return MergeableAggregate(
        column,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return sum_of(lit(1))


def min_of(column: str) -> MergeableAggregate:
    """Return a mergeable minimum, which is null for empty input."""
    return MergeableAggregate(column, F.min, least)


def max_of(column: str) -> MergeableAggregate:
    """Return a mergeable maximum, which is null for empty input."""
    return MergeableAggregate(column, F.max, greatest)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_col: str, **aggs: MergeableAggregate
) -> DataFrame:
    """Add each named aggregate, computed over all rows with the same non-null `keys`.

    Groups are salted by the hash of `salt_col`, which should vary within a group, using one salt per
    shuffle partition up to `_MAX_SALTS`. A group's aggregates are joined back to each salt that has rows.
    """
    num_salts = min(_get_shuffle_partitions(rows), _MAX_SALTS)
    salted = rows.withColumn(
        "_salt",
        _non_null_join_key(pmod(xxhash64(salt_col), lit(num_salts)).cast("int")),
    )
    agg_exprs = (agg.aggregate(agg.column).alias(name) for name, agg in aggs.items())
    groups = salted.groupBy(*keys).agg(*agg_exprs, collect_set("_salt").alias("_salt"))
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).select(*rows.columns, *aggs)


def with_even_slices(
    rows: DataFrame, order: Column, sketches: DataFrame | None = None
) -> DataFrame:
    """Add `slice`, the index of roughly equal-sized range buckets, increasing with the integer `order`.

    Unlike fixed-width buckets, these split even a very short burst. Computing the bounds takes a pass over the rows
    unless precomputed `sketches` are given, with `quantile_sketch` results for `order` in their `orders` column.
    """
    num_buckets = min(
        _RANGE_BUCKETS_PER_TASK * _get_shuffle_partitions(rows), _MAX_RANGE_BUCKETS
    )
    if sketches is None:
        return with_range_buckets(
            rows, order, compute_range_bounds(rows, order, num_buckets)
        )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return with_range_buckets(
        rows,
        order,
        sketches.agg(merged_quantiles("orders", probabilities)).first()[0] or [],
    )


def compute_range_bounds(rows: DataFrame, order: Column, num_buckets: int) -> list[int]:
    """Return approximate quantiles of the integer `order` that split the rows into `num_buckets` even buckets."""
    num_buckets = min(num_buckets, _MAX_RANGE_BUCKETS)
    if num_buckets < 2:
        return []
    sketches = group_by_salted_keys(rows.select(order.alias("order"))).agg(
        quantile_sketch("order").alias("orders")
    )
    return (
        sketches.agg(
            merged_quantiles("orders", [i / num_buckets for i in range(1, num_buckets)])
        ).first()[0]
        or []
    )


def with_range_buckets(
    rows: DataFrame, order: Column, bounds: Sequence[int]
) -> DataFrame:
    """Add the bucket index `slice`: the number of distinct `bounds` less than or equal to the integer `order`."""
    if not bounds:
        return rows.withColumn("slice", lit(0).cast("bigint"))
    splits = sorted({-math.inf, *map(float, bounds), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol="_order", outputCol="slice"
    ).transform(rows.withColumn("_order", order))
    return bucketed.select(
        *rows.columns, _non_null_join_key(col("slice").cast("bigint")).alias("slice")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    chunk_by: int | Column,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add each named aggregate, computed over the rows with the same `keys` and a smaller `order`.

    `keys` and the integer `order` must be non-null and together uniquely identify a row. `chunk_by` is
    either a chunk width in units of `order`, which keeps chunks under twice that many rows even for a
    hot key, or a chunk id column that increases with `order`.
    """
    chunk_keys = [*keys, "_chunk"]
    chunk_id = (
        chunk_by
        if isinstance(chunk_by, Column)
        else call_function("div", order, lit(chunk_by))
    )
    chunked = rows.withColumn("_chunk", _non_null_join_key(chunk_id))
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    within_chunk = chunked.withColumns(
        {
            name: agg.aggregate(agg.column).over(preceding_rows)
            for name, agg in aggs.items()
        }
    )
    across_chunks = _aggregate_chunks(chunked, chunk_keys, aggs).select(
        *chunk_keys,
        *(
            agg.aggregate(name).over(preceding_chunks).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ),
    )
    return within_chunk.join(across_chunks, chunk_keys).select(
        *rows.columns,
        *(
            agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggs.items()
        ),
    )


def with_rank(rows: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add `rank` (1 plus the number of higher-scoring rows in the group) and `next_score` (the next higher score).

    Ties are aggregated first, so only distinct scores are sorted.
    """
    score_counts = rows.groupBy(*keys, score_col).agg(count("*").alias("ties"))
    ranked = with_preceding_aggregates(
        score_counts,
        keys,
        bitwise_not(score_col),
        RANK_SPAN,
        ahead=sum_of("ties"),
        next_score=min_of(score_col),
    )
    ranks = ranked.select(
        *keys, score_col, (col("ahead") + 1).alias("rank"), "next_score"
    )
    return rows.join(ranks, [*keys, score_col])


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _aggregate_chunks(
    rows: DataFrame, chunk_keys: Sequence[str], aggs: dict[str, MergeableAggregate]
) -> DataFrame:
    return rows.groupBy(*chunk_keys).agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggs.items())
    )


def _non_null_join_key(key: Column) -> Column:
    """Make a join key non-nullable by replacing null with 0.

    With a nullable key, Spark pushes a null filter into one side, which prevents the sides from reusing their input.
    """
    return coalesce(key, lit(0))
