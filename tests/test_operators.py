"""Test that skew-handling operators match naive reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from scoreloom.analytics.team_windows import sliding_totals
from scoreloom.operators.components import find_connected_components
from scoreloom.operators.sessions import SESSION_GAP_MS, merge_spans, sessionize
from scoreloom.operators.windows import (
    max_of,
    min_of,
    row_count,
    sum_of,
    with_even_slices,
    with_group_aggregates,
    with_preceding_aggregates,
    with_rank,
)
from tests.compare import as_multiset, settings
from tests.samples import INT64_MAX, INT64_MIN, make_input_df

LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_running_aggregates_are_independent_of_chunk_size(spark, span):
    rng = random.Random(span)
    rows = [
        (key, order, rng.choice([None, -3, 2, 9]))
        for key in "ab"
        for order in rng.sample(range(-50, 50), 40)
    ]
    aggregates = {
        "total": sum_of("value"),
        "least": min_of("value"),
        "greatest": max_of("value"),
    }
    input_df = spark.createDataFrame(rows, "key string, at int, value int")
    result_df = with_preceding_aggregates(
        input_df, ["key"], col("at"), span, **aggregates
    )

    def compute_expected_row(key, order, value):
        preceding = [v for k, o, v in rows if k == key and o < order and v is not None]
        return (
            key,
            order,
            value,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )

    assert as_multiset(result_df) == as_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_group_aggregates_cover_all_salts(spark):
    input_df = spark.range(100).withColumn("is_hot", col("id") > 0)
    result_df = with_group_aggregates(
        input_df, ["is_hot"], "id", size=row_count(), least=min_of("id")
    )
    assert as_multiset(result_df.drop("id")) == {(False, 1, 0): 1, (True, 99, 1): 99}


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["key"], "id", total=sum_of("id")),
        lambda df: with_preceding_aggregates(
            df, ["key"], col("id"), 100, total=sum_of("id")
        ),
        lambda df: with_preceding_aggregates(
            with_even_slices(df, col("id")),
            ["key"],
            col("id"),
            col("slice"),
            total=sum_of("id"),
        ),
    ],
)
def test_single_hot_key_is_distributed_across_partitions(spark, operator):
    input_df = spark.range(20_000).withColumn("key", col("id") >= 0)
    with settings(spark, LARGE_INPUT_CONF):
        partition_sizes = Counter(
            row[0]
            for row in operator(input_df)
            .select(spark_partition_id(), "total")
            .collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


@pytest.mark.parametrize("gaps_per_chunk", [1, 4, 1024])
def test_sessions_are_independent_of_chunk_size(spark, monkeypatch, gaps_per_chunk):
    monkeypatch.setattr("scoreloom.operators.sessions._GAPS_PER_CHUNK", gaps_per_chunk)
    rng, gap_ms = random.Random(gaps_per_chunk), 3
    starts = [
        (f"user{user}", rng.randrange(-150, 150))
        for user in range(40)
        for _ in range(40)
    ]
    spans = [
        (user, first_ms, first_ms + rng.choice([0] * 20 + [1, 2, 40]), rng.randrange(9))
        for user, first_ms in starts
    ]

    expected = []
    for user, first_ms, last_ms, score in sorted(spans):
        if (
            expected
            and expected[-1][0] == user
            and first_ms - expected[-1][2] <= gap_ms
        ):
            _, first_ms, prev_last_ms, prev_score = expected.pop()
            last_ms = max(last_ms, prev_last_ms)
            score = score + prev_score
        expected.append((user, first_ms, last_ms, score))
    spans_df = spark.createDataFrame(
        spans, "user_name string, first_ms bigint, last_ms bigint, score bigint"
    )
    assert as_multiset(
        merge_spans(spans_df, gap_ms, F.sum("score").alias("score"))
    ) == as_multiset(expected)


def test_single_user_sessions_with_sparse_timestamps_are_distributed_across_partitions(
    spark,
):
    timestamp_col = (col("id") * 37 * SESSION_GAP_MS).alias("timestamp_ms")
    events_df = spark.range(20_000).select(
        lit("busy").alias("user_name"), timestamp_col, col("id").alias("score")
    )
    with settings(spark, LARGE_INPUT_CONF):
        partition_sizes = Counter(
            row[0]
            for row in sessionize(events_df)
            .select(spark_partition_id(), "total_score")
            .collect()
        )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_range_buckets_preserve_order_and_split_bursts(spark):
    input_df = spark.range(3000).select(
        when(col("id") < 1000, col("id")).otherwise(col("id") * 10**9).alias("at")
    )
    bucket_ids = [
        row.slice
        for row in with_even_slices(input_df, col("at")).orderBy("at").collect()
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert max(Counter(bucket_ids).values()) < 200


def test_rank_handles_ties_and_full_int64_range(spark):
    scores = [
        INT64_MAX,
        INT64_MIN,
        INT64_MIN,
        0,
        0,
        -1,
        65535,
        65536,
        65536,
        -65537,
        2**40,
    ]
    ranked_df = with_rank(
        spark.createDataFrame(zip(scores), "score bigint"), [], "score"
    )
    higher_scores = {
        score: [other for other in scores if other > score] for score in scores
    }
    assert as_multiset(ranked_df) == as_multiset(
        (score, len(higher_scores[score]) + 1, min(higher_scores[score], default=None))
        for score in scores
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1500), 500)
    edges = [(node, node + 1) for node in range(500)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, node) for node in range(2000, 2300)] + [
        (7, 7),
        (5000, 5000),
        (3, 4),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert as_multiset(
        find_connected_components(spark.createDataFrame(edges, "one int, other int"))
    ) == as_multiset(expected)


def test_sliding_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError):
        sliding_totals(
            make_input_df(spark, "game_events", []), window_ms=100, slide_ms=30
        )
