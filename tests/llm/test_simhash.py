import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from scoreloom.llm import queries
from scoreloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    grid_masks,
    link_fingerprints,
    cluster_by_simhash,
)
from scoreloom.llm.tiles import local_connected_components, with_tiles
from scoreloom.sources.scratch import Scratch
from tests.compare import as_multiset
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return sum(
        1 << 63 - i
        for i, column in enumerate(zip(*hashes))
        if 2 * column.count("1") > len(hashes)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "a B", "a b c d", "É é x\x1cy z\x0bw", "x " * 70_000 + "y z"],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) == to_signed_int64(plain_fingerprint(text))


def test_clustering_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        row.text for row in queries.read_table(spark, sample_dir, "documents").collect()
    ]
    texts += [f"{texts[n % 5]} {prose(n, 1 + n % 9)}" for n in range(200)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = reference_component_roots(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    assert as_multiset(queries.simhash_duplicates(spark, str(tmp_path))) == as_multiset(
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints
    )


@pytest.mark.parametrize("points", [1, 10**4, 10**7, 10**11])
def test_any_three_axes_are_excluded_by_at_least_one_grid_mask(points):
    masks = grid_masks(points, 3)
    assert len(masks) <= 256
    for axes in combinations(range(32), 3):
        changed_bits = sum(0b11 << 2 * axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize("distance", [1, 3])
def test_tiling_skewed_cells_preserves_connected_components(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    nodes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 50
    }
    expected_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(nodes, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = [to_signed_int64(node) for node in nodes]
    edges = link_fingerprints(
        make_df(spark, zip(nodes), "node bigint"), distance, 8, Scratch(spark)
    ).collect()
    assert reference_component_roots(nodes, edges) == reference_component_roots(
        nodes, expected_edges
    )


def test_splits_skewed_cell_into_small_tiles(spark):
    members = spark.range(3000).select(lit(1).alias("cell"), col("id").alias("node"))
    tile_sizes = (
        with_tiles(members, 100, Scratch(spark)).groupBy("tile").count().collect()
    )
    assert len(tile_sizes) == 30 * 31 // 2
    assert max(row["count"] for row in tile_sizes) < 300


def test_local_components_map_each_node_to_min_reachable_node():
    left, right = np.random.default_rng(1).integers(400, size=(2, 260))
    assert local_connected_components(400, left, right).tolist() == list(
        reference_component_roots(range(400), list(zip(left, right))).values()
    )


EDGE_CASE_ROWS = [
    (5, None),
    (6, ""),
    (7, " "),
    (3, prose(1)),
    (3, prose(1)),
    (4, prose(1).upper()),
    (None, prose(1)),
]
EDGE_CASE_ROWS += [
    (None, prose(2)),
    (None, prose(2)),
    (3, prose(3)),
    (9, prose(4, 200_000)),
    (8, prose(4, 200_000) + " end"),
]


def test_clustering_reports_every_edge_case_row(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "fingerprint component_id node root",
    )
    expected = [
        (5, 5),
        (6, 5),
        (7, 5),
        (3, 3),
        (3, 3),
        (4, 3),
        (None, 3),
        (None, None),
        (None, None),
        (3, 3),
        (9, 8),
        (8, 8),
    ]
    assert as_multiset(cluster_by_simhash(docs).drop("fingerprint")) == as_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), "row_key text_hash root"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated) == as_multiset(
        (*EDGE_CASE_ROWS[i], "mine", "mine", "mine") for i in (0, 3, 7, 9, 11)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
