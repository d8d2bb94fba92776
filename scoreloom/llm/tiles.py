"""Shared helpers for similarity joins: splitting cells into bounded tiles and finding connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scoreloom.operators.components import find_connected_components
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.scratch import Scratch


def with_tiles(
    members: DataFrame, tile_rows: int, scratch: Scratch, is_probe: Column | None = None
) -> DataFrame:
    """Replicate each `(cell, node, ...)` row once for every `tile` of its cell that it belongs to.

    Each cell is hash-partitioned into blocks of about `tile_rows` nodes, and a tile compares two blocks
    or one block with itself. This bounds task size even for skewed cells, and each pair of nodes in a
    cell is compared in exactly one tile. `is_second` marks rows from the second of two distinct
    blocks. Probe rows (`is_probe`) are compared with the cell's own nodes, but not with each other.
    """
    is_probe = lit(False) if is_probe is None else is_probe
    cell_sizes = members.groupBy("cell").agg(
        count_if(~is_probe).alias("own"), count_if(is_probe).alias("guests")
    )
    split_cells = scratch.keep(
        cell_sizes.filter((col("own") > tile_rows) | (col("guests") > 0))
    )
    num_own_blocks = greatest(ceil(col("own") / tile_rows), lit(1))
    num_probe_blocks = greatest(ceil(col("guests") / tile_rows), lit(0))
    node_hash = xxhash64("node")
    replicated = members.join(broadcast_if_small(split_cells), "cell", "left").select(
        *members.columns,
        when(is_probe, num_own_blocks + pmod(node_hash, num_probe_blocks))
        .otherwise(pmod(node_hash, num_own_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_probe, num_own_blocks).otherwise(
                    num_own_blocks + num_probe_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    tile = struct(
        "cell",
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
    )
    return replicated.select(
        *members.columns,
        tile.alias("tile"),
        (col("block") > col("partner")).alias("is_second"),
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node in its connected component, given the edges `src[i]`-`dst[i]`.

    Tiles emit these labels instead of all matching pairs, since one row per node preserves connectivity.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def with_components(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each `(node, first, ...)` row's component `root` and `least`, the minimum `first` in that component."""
    roots = broadcast_if_small(find_connected_components(edges))
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("least"), count("*").alias("nodes")
    )
    non_singletons = broadcast_if_small(
        scratch.keep(components.filter("nodes > 1").drop("nodes"))
    )
    return nodes_with_root.join(non_singletons, "root", "left").withColumn(
        "least", coalesce("least", "first")
    )
