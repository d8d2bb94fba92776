"""Near-duplicate embedding detection using an exact range join with pivot-based partitioning.

Angular distance is a metric. Each vector is assigned to a primary cell, that of its nearest pivot.
By the triangle inequality, another cell can contain a neighbour within radius `r` only if its pivot
is at most `2r` further away than the primary pivot. The path to that neighbour also crosses the
bisector of the two pivots, so the bisector must be within `r`. A vector is replicated to another
cell (flagged `is_guest`) only if both conditions hold. Each cell is then joined independently.

Pruning efficiency depends on the data. Clustered vectors are rarely replicated. For uniformly
distributed high-dimensional vectors no exact bound helps, and the join degrades to a tiled all-pairs comparison.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from scoreloom.llm.tiles import local_connected_components, with_components, with_tiles
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.scratch import Scratch

MIN_COSINE = 0.93
CELL_ROWS = 1024
TILE_ROWS = 2048

_MIN_PIVOTS = 4
_MAX_PIVOTS = 4096
_ROUTING_BATCH_SIZE = 2048
# Exceeds the rounding error of an angle, so vectors at a cell boundary are still replicated.
_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id)` for each `(vec_id, embedding)` row. Other columns are ignored.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine` and
    they match on the `within` column, if given. `n_links` is a row's number of direct links, and
    `component_id` is the minimum ID in its connected component, or null if all those IDs are null.

    A row has no links if its `within` value is null, or if its vector is null, empty, zero, or has
    a null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    are preserved and linked to each other. Empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    scratch = Scratch(vectors.sparkSession)
    input_df = vectors.select(
        "vec_id",
        "embedding",
        (col(within) if within else lit(0)).cast("string").alias("label"),
    )
    is_valid = isnotnull("label") & _is_finite_nonzero(col("embedding"))

    by_embedding = input_df.filter(is_valid).groupBy("label", "embedding")
    deduped_df = by_embedding.agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    nodes_df = scratch.keep(
        deduped_df.withColumn("node", monotonically_increasing_id())
    )

    assignments_df = scratch.keep(
        assign_cells(nodes_df, math.acos(min_cosine), cell_rows, scratch)
    )
    cell_vectors_df = assignments_df.join(
        nodes_df.select("node", "embedding", "copies"), "node"
    )
    by_tile = (
        with_tiles(cell_vectors_df, tile_rows, scratch, col("is_guest"))
        .drop("cell", "is_guest")
        .groupBy("tile")
    )
    edges_df = scratch.keep(
        by_tile.applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node bigint, partner bigint, links bigint",
        )
    )

    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_components(
        nodes_df, edges_df.select("node", "partner"), scratch
    ).join(degrees_df, "node", "left")
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    linked_df = scratch.keep(
        components_df.select("label", "embedding", n_links, "least").filter(
            "n_links > 0"
        )
    )
    # Most vectors have no links, so they can be omitted from the right side of the join.
    joined_df = input_df.filter(is_valid).join(
        linked_df, ["label", "embedding"], "left"
    )
    return joined_df.unionByName(
        input_df.filter(~is_valid), allowMissingColumns=True
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("least", "vec_id").alias("component_id"),
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(embedding, lambda x: x != 0), lit(False))


def assign_cells(
    nodes_df: DataFrame, radius: float, cell_rows: int, scratch: Scratch
) -> DataFrame:
    """Return `(cell, node, is_guest)` assignments. Pivots are sampled separately for each label and vector dimension."""
    group_keys = ["label", "length"]
    keyed_df = nodes_df.withColumn("length", size("embedding"))
    group_sizes_df = scratch.keep(
        keyed_df.groupBy(*group_keys).agg(count("*").alias("size"))
    )
    hashed_df = keyed_df.join(
        broadcast_if_small(group_sizes_df), group_keys
    ).withColumns(
        {
            "draw": xxhash64("embedding"),
            "bundles": ceil(col("size") / _ROUTING_BATCH_SIZE),
        }
    )
    num_pivot_buckets = least(
        greatest(ceil(col("size") / cell_rows), lit(_MIN_PIVOTS)), lit(_MAX_PIVOTS)
    )
    pivots_df = hashed_df.groupBy(
        *group_keys, "bundles", pmod("draw", num_pivot_buckets)
    ).agg(min_by(struct("node", "embedding"), "draw").alias("pivot"))
    exploded_batch_id = explode(sequence(lit(0), col("bundles") - 1)).alias("bundle")
    batched_df = hashed_df.select(
        *group_keys, pmod("draw", "bundles").alias("bundle"), "node", "embedding"
    )
    return (
        batched_df.groupBy(*group_keys, "bundle")
        .cogroup(
            scratch.keep(pivots_df)
            .select(*group_keys, exploded_batch_id, "pivot.*")
            .groupBy(*group_keys, "bundle")
        )
        .applyInArrow(
            partial(_route_to_cells, radius),
            "cell bigint, node bigint, is_guest boolean",
        )
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_to_cells(radius: float, rows: pa.Table, pivots: pa.Table) -> pa.Table:
    pivots = pivots.sort_by("node")
    pivot_vectors = _unit_vectors(pivots)
    cosines = np.clip(_unit_vectors(rows) @ pivot_vectors.T, -1, 1)
    primary_cell = cosines.argmax(axis=1, keepdims=True)
    cell = np.arange(len(pivots))
    max_cosine = cosines.max(axis=1, keepdims=True)
    in_range = np.arccos(cosines) <= np.arccos(max_cosine) + 2 * radius + _TOLERANCE
    # sin(angle to the cell boundary) = difference of the two cosines / chord length between the pivots.
    chords = np.sqrt(
        np.maximum(2 - 2 * pivot_vectors[primary_cell[:, 0]] @ pivot_vectors.T, 0)
    )
    in_range &= (
        max_cosine - cosines <= math.sin(min(radius, math.pi / 2)) * chords + _TOLERANCE
    )
    # Replicate in one direction per cell pair, alternating by parity, so each vector pair is compared only once.
    is_replica_target = (cell < primary_cell) == ((cell + primary_cell) % 2 == 1)
    row_idx, cell_idx = np.nonzero(
        (cell == primary_cell) | (in_range & is_replica_target)
    )
    return pa.table(
        {
            "cell": pivots["node"].take(cell_idx),
            "node": rows["node"].take(row_idx),
            "is_guest": cell_idx != primary_cell[row_idx, 0],
        }
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node in the tile with its component representative (`partner`) and linked row count (`links`)."""
    block_pair = tile["tile"][0].as_py()
    is_second = tile["is_second"].to_numpy()
    left = np.flatnonzero(~is_second)
    right = (
        left
        if block_pair["first"] == block_pair["second"]
        else np.flatnonzero(is_second)
    )
    unit_vectors = _unit_vectors(tile)
    row_counts = tile["copies"].to_numpy()
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    src, dst = np.nonzero(np.triu(is_similar, 1) if right is left else is_similar)
    src, dst = left[src], right[dst]
    degrees = np.bincount(src, row_counts[dst], len(tile)) + np.bincount(
        dst, row_counts[src], len(tile)
    )
    representatives = tile["node"].take(local_connected_components(len(tile), src, dst))
    return pa.table(
        {
            "node": tile["node"],
            "partner": representatives,
            "links": degrees.astype(np.int64),
        }
    ).filter(degrees > 0)
