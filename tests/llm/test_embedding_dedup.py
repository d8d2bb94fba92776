import math

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, count_if

from scoreloom.llm import queries
from scoreloom.llm.embedding_dedup import assign_cells, cluster_embeddings
from scoreloom.llm.statements import EMBEDDING_DUPLICATES_SQL
from scoreloom.sources.scratch import Scratch
from tests.compare import as_multiset
from tests.llm.samples import make_df, with_conflicting_columns
from tests.llm.tables import sql_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(num_vectors, dimensions, num_centres, spread):
    rng = np.random.default_rng(dimensions)
    assigned_centres = rng.normal(size=(num_centres, dimensions))[
        rng.integers(num_centres, size=num_vectors)
    ]
    return (
        assigned_centres + rng.normal(0, spread, assigned_centres.shape)
    ) * rng.uniform(0.5, 2, (num_vectors, 1))


@pytest.mark.parametrize(
    ("dimensions", "centres", "spread"), [(4, 500, 1.0), (32, 12, 0.3)]
)
def test_clustering_with_small_cells_and_tiles_matches_brute_force(
    spark, tmp_path, dimensions, centres, spread
):
    vectors = make_clustered_vectors(500, dimensions, centres, spread).tolist()
    vectors += [vectors[0]] * 100 + vectors[:20]
    vectors_df = make_df(
        spark, [(n, vector, n % 2) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [
        row[:3] for row in sql_rows(EMBEDDING_DUPLICATES_SQL, tmp_path, "embeddings")
    ]
    assert 20 < len({component for _, _, component in expected}) < 400
    assert as_multiset(
        cluster_embeddings(vectors_df, cell_rows=16, tile_rows=24)
    ) == as_multiset(expected)


def test_sample_duplicates_match_reference_sql(spark, sample_dir):
    expected = sql_rows(EMBEDDING_DUPLICATES_SQL, sample_dir, "embeddings")
    assert as_multiset(queries.embedding_duplicates(spark, sample_dir)) == as_multiset(
        expected
    )


def test_clustered_vectors_are_replicated_to_few_cells(spark):
    vectors = [
        (n, vector, "a")
        for n, vector in enumerate(make_clustered_vectors(3000, 32, 20, 0.1).tolist())
    ]
    nodes = make_df(spark, vectors, "node bigint, embedding array<float>, label string")
    assignments = assign_cells(nodes, math.acos(0.93), 30, Scratch(spark))
    num_cells, num_primaries, num_replicas = assignments.agg(
        count_distinct("cell"), count_if(~assignments.is_guest), count_if("is_guest")
    ).first()
    assert (num_cells, num_primaries) == (100, 3000)
    assert num_replicas < 5 * num_primaries


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (6, 0.93), (6, 0.5), (3, -0.5)]
)
def test_each_similar_pair_is_compared_in_exactly_one_cell(
    spark, dimensions, min_cosine
):
    unit_vectors = np.random.default_rng(dimensions).normal(size=(800, dimensions))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows = [(n, vector, "a") for n, vector in enumerate(unit_vectors.tolist())]
    nodes = make_df(spark, rows, "node bigint, embedding array<double>, label string")
    primaries, replicas = np.zeros((2, 800, 800))
    for cell, node, is_replica in assign_cells(
        nodes, math.acos(min_cosine), 20, Scratch(spark)
    ).collect():
        (replicas if is_replica else primaries)[node, cell] += 1
    comparison_counts = (
        primaries @ primaries.T + primaries @ replicas.T + replicas @ primaries.T
    )
    assert (comparison_counts[unit_vectors @ unit_vectors.T >= min_cosine] == 1).all()


def test_replication_stays_low_for_loose_clusters_not_separable_by_pivots_alone(spark):
    vectors = [
        (n, vector, "a")
        for n, vector in enumerate(make_clustered_vectors(3000, 64, 20, 0.6).tolist())
    ]
    nodes = make_df(spark, vectors, "node bigint, embedding array<float>, label string")
    assert (
        assign_cells(nodes, math.acos(0.93), 30, Scratch(spark))
        .filter("is_guest")
        .count()
        < 8 * 3000
    )


def test_invalid_vectors_are_singletons_and_valid_duplicates_are_linked(spark):
    nan, inf = math.nan, math.inf
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (2, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    expected += [(2, 3, 2), (2, 3, 2), (3, 3, 2), (None, 3, 2), (None, 0, None)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA.replace("float", "double"))
    assert as_multiset(
        cluster_embeddings(
            with_conflicting_columns(vectors_df, "node cell n_links component_id")
        )
    ) == as_multiset(expected)


def test_cosine_threshold_is_inclusive_and_labels_can_be_ignored(spark):
    vectors_df = make_df(
        spark,
        [
            (1, [1.0, 0.0, 0.0, 0.0], 1),
            (2, [1.0] * 4, 2),
            (3, [0.0, 0.0, 1.0, -0.01], 3),
        ],
        VECTORS_SCHEMA,
    )
    assert as_multiset(cluster_embeddings(vectors_df, 0.5, within=None)) == as_multiset(
        [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()
