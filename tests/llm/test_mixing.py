import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from scoreloom.llm import queries
from scoreloom.llm.mixing import round_robin_weights, plan_mix
from tests.compare import as_multiset
from tests.llm.samples import make_df, prose, with_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_capped_mix(sizes, weights, max_epochs=3):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_epochs * sizes[s] for s in capped
        )
        scale = remaining_budget / sum(weights[s] for s in sizes if s not in capped)
        if not (
            over_cap := {
                s
                for s in sizes
                if s not in capped and scale * weights[s] > max_epochs * sizes[s]
            }
        ):
            return {
                s: max_epochs * sizes[s] if s in capped else scale * weights[s]
                for s in sizes
            }
        capped |= over_cap


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    doc_sizes = {
        row.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text)) for row in docs
    }
    report = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )
    groups = group_by_source(report)
    source_sizes = {
        source: sum(doc_sizes[row.doc_id] for row in rows)
        for source, rows in groups.items()
    }
    targets = reference_capped_mix(
        source_sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))},
    )
    assert {
        row.doc_id: row.size for rows in groups.values() for row in rows
    } == doc_sizes
    for source, rows in groups.items():
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert {
            row.copies - targets[source] // source_sizes[source] for row in rows
        } <= {0, 1}


def test_banded_selection_matches_full_sort_per_source(spark):
    rows = [
        (n, prose(n, 1 + n % 17), "hot" if n % 3 else f"s{n % 4}") for n in range(2000)
    ]
    docs = make_df(spark, rows, SOURCE_DOCS_SCHEMA)
    mix = plan_mix(docs, round_robin_weights(docs, [1, 2, 3]))
    sort_keys = {row.doc_id: row.key for row in mix.measured.collect()}
    for rows in group_by_source(mix.report()).values():
        epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        for row in sorted(rows, key=lambda row: sort_keys[row.doc_id]):
            assert row.copies == epochs + (row.size <= 2 * remaining_budget)
            remaining_budget -= row.size
    expected = [
        (row.doc_id, epoch + 1)
        for row in mix.report().collect()
        for epoch in range(row.copies)
    ]
    repartitioned_mix = plan_mix(
        docs.repartition(5), round_robin_weights(docs, [1, 2, 3])
    )
    assert as_multiset(
        repartitioned_mix.documents().select("doc_id", "epoch")
    ) == as_multiset(expected)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 2, "b": 10, "c": 88, "unweighted": 20}
    docs = make_df(
        spark,
        [(n, "word", source) for source, size in sizes.items() for n in range(size)],
        SOURCE_DOCS_SCHEMA,
    )
    weights = make_df(
        spark, [("a", 3.0), ("b", 1.0), ("c", 2.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    totals = plan_mix(docs, weights).report().groupBy("source", "target").sum("taken")
    assert as_multiset(totals) == as_multiset(
        [("a", 6.0, 6), ("b", 30.0, 30), ("c", 84.0, 84), ("unweighted", 0.0, 0)]
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source", "id % 3 AS grade"
    )
    quality = array(lit(None), lit(1), lit(4))[col("grade")]
    mix = plan_mix(docs, round_robin_weights(docs, [1]), quality=quality, share=0.05)
    counts_by_grade = dict(mix.documents().groupBy("grade").count().collect())
    assert set(counts_by_grade) == {1, 2} and sum(counts_by_grade.values()) == 1500
    assert counts_by_grade[2] / counts_by_grade[1] == pytest.approx(4, rel=0.2)


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, None, "É"),
        (2, " ", "É"),
        (3, "a b", None),
        (3, "a b", None),
        (None, "a b", "Z"),
        (4, "x " * 100_000, "a"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, SOURCE_DOCS_SCHEMA),
        "size key own plan epochs epoch target weight",
    )
    mix = queries.standard_mix(docs)
    assert as_multiset(mix.report().drop("source", "copies")) == as_multiset(
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (None, 1, 1, 3.0, 3),
            (4, 100_000, 100_000, 99_990.0, 100_000),
        ]
        + [(3, 2, 4, 12.0, 6)] * 2
    )
    assert mix.documents().columns == docs.columns
    upsampled_rows = [
        (doc_id, epoch, "mine") for doc_id in (3, 3, None) for epoch in (1, 2, 3)
    ]
    assert as_multiset(
        mix.documents().select("doc_id", "epoch", "plan")
    ) == as_multiset([*upsampled_rows, (4, 1, "mine")])
    assert as_multiset(round_robin_weights(docs, [1, 2, 3])) == as_multiset(
        [("Z", 1), ("a", 2), ("É", 3), (None, 1)]
    )


def test_empty_input_returns_empty_mix(spark):
    mix = queries.standard_mix(make_df(spark, [], SOURCE_DOCS_SCHEMA))
    assert mix.report().isEmpty() and mix.documents().isEmpty()
