"""SimHash near-duplicate detection, using a similarity join on the bit counts of fingerprint segments.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between points is a lower bound on the
fingerprints' Hamming distance. Points within distance `d` differ on at most `d` axes. The axes are split
into `d + k` groups with one grid per combination of `k` groups, so such points share a cell in at least
one grid. Candidate pairs in a cell are filtered by the lower bound, then verified by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from scoreloom.llm.columns import apply_text_udf, unique_column_name
from scoreloom.llm.tiles import local_connected_components, with_components, with_tiles
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 512

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# Segments are two bits wide. Popcounts of wider segments concentrate around the mean and are less selective.
_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_AGREEMENT = 3 / 8
_MAX_GRIDS = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A
    text shorter than `shingle_words` words is a single shingle, and one with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row; other columns are ignored.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum id
    in the connected component, or null if all its ids are null. Null and blank texts have fingerprint
    zero and are clustered like any other. Texts are never truncated, duplicate rows are preserved, and
    empty input produces empty output.
    """
    clustered = _assign_clusters(
        docs, shingle_words, max_distance, tile_rows, Scratch(docs.sparkSession)
    )
    return clustered.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each `cluster_by_simhash` cluster, with all its columns.

    If several rows in a cluster share that id, only one is kept.
    """
    scratch = Scratch(docs.sparkSession)
    clustered = _assign_clusters(docs, shingle_words, max_distance, tile_rows, scratch)
    key_col = unique_column_name(docs, "row_key")
    row_keys = clustered.select("root", _row_key(col("text_hash")).alias(key_col))
    key_counts = scratch.keep(
        row_keys.groupBy("root", key_col).agg(count("*").alias("copies"))
    )
    clusters = key_counts.groupBy("root").agg(
        F.min(key_col).alias("survivor"), F.sum("copies").alias("size")
    )
    survivors = broadcast_if_small(scratch.keep(clusters.filter("size > 1")))
    flagged_keys = key_counts.join(survivors, "root").withColumn(
        "stays", col(key_col) == col("survivor")
    )
    duplicate_keys = scratch.keep(
        flagged_keys.filter("NOT stays OR copies > 1").select(key_col, "stays")
    )

    keyed_docs = docs.withColumn(key_col, _row_key(xxhash64("text")))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    # The anti join also removes survivors that have exact duplicates, so restore one copy of each.
    if not (keys_to_restore := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                broadcast_if_small(keys_to_restore), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Return `(node, partner)` edges giving the distinct `node` fingerprints the same components as all close pairs."""
    if not 0 <= max_distance < _NUM_AXES:
        raise ValueError(f"max_distance must be from 0 to {_NUM_AXES - 1}")
    masks = lit(grid_masks(nodes.count(), max_distance)).cast("array<bigint>")
    grid_points = nodes.select(
        "node",
        _segment_bit_counts(col("node")).alias("point"),
        explode(masks).alias("grid"),
    )
    # Hash collisions merge cells, which only adds comparisons.
    members = grid_points.select(
        xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("cell"), "node"
    )
    tiles = with_tiles(members, tile_rows, scratch).groupBy("tile")
    blocks = tiles.agg(
        collect_list(when(~col("is_second"), col("node"))).alias("left"),
        collect_list(when(col("is_second"), col("node"))).alias("right"),
    )
    join_tiles = partial(_join_tiles, max_distance=max_distance)
    candidate_tiles = blocks.select("left", "right").filter(
        size("left") + size("right") > 1
    )
    return candidate_tiles.mapInArrow(join_tiles, "node bigint, partner bigint")


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the segments used as its axes.

    Finer grids give fewer false candidates per cell, but more grids are needed. This picks the coarsest
    with under one expected false candidate per random point. The choice does not affect which pairs match.
    """
    groups_per_grid = 1
    while (
        num_points
        * _AGREEMENT ** (_NUM_AXES * groups_per_grid / (max_distance + groups_per_grid))
        > 1
        and math.comb(max_distance + groups_per_grid + 1, max_distance) <= _MAX_GRIDS
        and max_distance + groups_per_grid < _NUM_AXES
    ):
        groups_per_grid += 1
    num_groups = max_distance + groups_per_grid
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _NUM_AXES, num_groups))
        for group in range(num_groups)
    ]
    return [
        int.from_bytes(sum(grid).to_bytes(8), signed=True)
        for grid in combinations(group_masks, groups_per_grid)
    ]


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, plus its cluster's `root` fingerprint and min id (`least`)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", "text"
    )
    hashed_docs = scratch.keep(
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), simhash.alias("fingerprint")
        )
    )
    by_fingerprint = hashed_docs.groupBy(col("fingerprint").alias("node"))
    nodes = scratch.keep(
        by_fingerprint.agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
    )
    clusters = with_components(
        nodes, link_fingerprints(nodes, max_distance, tile_rows, scratch), scratch
    )
    # Most rows are their own root and minimum id, so they can be omitted from the lookup side of the join.
    cluster_lookup = clusters.filter(
        "copies > 1 OR root != node OR NOT least <=> first"
    )
    cluster_lookup = broadcast_if_small(
        scratch.keep(
            cluster_lookup.select(col("node").alias("fingerprint"), "root", "least")
        )
    )
    defaults = {
        "root": coalesce("root", "fingerprint"),
        "least": coalesce("least", "doc_id"),
    }
    return hashed_docs.join(cluster_lookup, "fingerprint", "left").withColumns(defaults)


def _row_key(text_hash: Column) -> Column:
    """Build a composite key that identifies and orders rows, with null ids last."""
    return struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", text_hash.alias("text_hash")
    )


def _segment_bit_counts(bits: Column) -> Column:
    """Replace each two-bit segment with its popcount."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _unary_counts(bits: np.ndarray) -> np.ndarray:
    """Encode segment popcounts in unary (00, 01, 11), so Hamming distance equals the points' Manhattan distance."""
    low = bits & _LOW_BITS_MASK
    high = (bits >> 1) & _LOW_BITS_MASK
    return (low & high) << 1 | low | high


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join all tiles in a batch at once, as most are tiny. Each iteration compares every node to its next candidate."""
    for batch in batches:
        nodes = np.concatenate(
            [side.flatten().to_numpy() for side in batch.columns]
        ).view(np.uint64)
        unique_nodes, first_idx, roots = np.unique(
            nodes.view(np.int64), return_index=True, return_inverse=True
        )
        points = _unary_counts(nodes)
        node_idx, partner_idx, stop = _partner_ranges(
            *(side.value_lengths().to_numpy() for side in batch.columns)
        )
        while (has_next := partner_idx < stop).any():
            node_idx = node_idx[has_next]
            partner_idx = partner_idx[has_next]
            stop = stop[has_next]
            is_candidate = (
                np.bitwise_count(points[node_idx] ^ points[partner_idx]) <= max_distance
            )
            src = node_idx[is_candidate]
            dst = partner_idx[is_candidate]
            is_new_edge = (
                np.bitwise_count(nodes[src] ^ nodes[dst]) <= max_distance
            ) & (roots[src] != roots[dst])
            if is_new_edge.any():
                roots = local_connected_components(
                    len(unique_nodes), roots[src[is_new_edge]], roots[dst[is_new_edge]]
                )[roots]
            partner_idx = partner_idx + 1
        edges = np.stack([unique_nodes, unique_nodes[roots[first_idx]]])
        yield pa.record_batch(
            list(edges[:, edges[0] != edges[1]]), names=["node", "partner"]
        )


def _partner_ranges(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each left node's index and the start and stop indices of its candidates, given each tile's block sizes.

    Indices cover all left blocks, then all right blocks. With no right block, a node pairs with later nodes in its own.
    """
    node_idx = np.arange(left_sizes.sum())
    tile_idx = np.repeat(np.arange(len(left_sizes)), left_sizes)
    stop = np.where(
        right_sizes > 0,
        left_sizes.sum() + np.cumsum(right_sizes),
        np.cumsum(left_sizes),
    )[tile_idx]
    return (
        node_idx,
        np.where(right_sizes[tile_idx] > 0, stop - right_sizes[tile_idx], node_idx + 1),
        stop,
    )
