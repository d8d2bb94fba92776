import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from scoreloom.llm import queries
from scoreloom.llm.decontamination import (
    DecontaminationSettings,
    WordSequence,
    drop_contaminated,
    find_leaks,
)
from scoreloom.llm.latent import (
    FIRST_TERM,
    TERM_TYPE,
    Passages,
    compute_idf,
    compute_latent_basis,
)
from tests.compare import as_multiset
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def leaks(docs, benchmark, **options):
    leak_rows = (
        find_leaks(docs, benchmark, **options)
        .select("doc_id", inline("leaks"))
        .collect()
    )
    return {(row.doc_id, row.item_id): row.kind for row in leak_rows}


def perturb_words(item_words, fraction, seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["other", "", f"quite {word}s"]) if rng.random() < fraction else word
        for word in item_words
    )


def test_flags_sample_documents_that_quote_benchmark_items(spark, large_dir):
    def get_ngrams(text):
        tokens = text.lower().translate(dict.fromkeys(map(ord, ".,"))).split()
        return set(zip(*(tokens[offset:] for offset in range(8))))

    items = [
        row.text for row in queries.read_table(spark, large_dir, "benchmark").collect()
    ]
    benchmark_ngrams = set().union(*map(get_ngrams, items))
    docs = queries.read_table(spark, large_dir, "documents").collect()
    overlapping_docs = {
        row.doc_id: row.text
        for row in docs
        if not benchmark_ngrams.isdisjoint(get_ngrams(row.text))
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in overlapping_docs.items()
        if any(item in text for item in items)
    }
    report = queries.benchmark_leaks(spark, large_dir).collect()
    assert len(report) == len(docs) and len(exact_match_ids) > 100
    assert (
        exact_match_ids
        <= {row.doc_id for row in report if row.contaminated}
        <= set(overlapping_docs)
    )


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    items = [words(10**6 + item_id, 12 + item_id % 50) for item_id in range(150)]
    benchmark = make_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    texts = [
        f"{prose(n, n % 37)} {perturb_words(items[n], n % 4 / 10, n)} {prose(n + 500, 30)}"
        for n in range(120)
    ]
    docs = documents(spark, texts + [prose(n + 1000, 100) for n in range(40)])
    retrieved = leaks(docs, benchmark)
    exhaustive = leaks(docs, benchmark, settings=DecontaminationSettings(min_cosine=-9))
    assert all(doc_id == item_id for doc_id, item_id in exhaustive)
    assert Counter(exhaustive.values())["paraphrase"] > 15
    assert all(retrieved[n, n] == "copy" for n in range(0, 120, 4))
    assert set(retrieved) <= set(exhaustive) and len(retrieved) >= 0.97 * len(
        exhaustive
    )


def test_flags_paraphrase_only_when_answer_is_present(spark):
    question = "Which river of the made-up land of Zorblat flows north past three old mills before it reaches the sea?"
    paraphrase = "Name the river of the invented land of Zorblat that flows north past three mills until it meets the sea."
    benchmark = make_df(
        spark, [(7, question, "the Quenth")], f"{ITEMS_SCHEMA}, answer string"
    )
    docs = documents(
        spark,
        [
            question.upper(),
            f"{paraphrase} It is the Quenth.",
            f"{paraphrase} Nobody knows.",
            "the Quenth",
        ],
    )
    assert leaks(docs, benchmark, answer="answer") == {
        (0, 7): "copy",
        (1, 7): "paraphrase",
    }


def test_flags_thirteen_consecutive_words_of_long_item_as_excerpt(spark):
    item = words(1, 400)
    quotes = [
        f"{prose(2)} {' '.join(item[100 : 100 + length])} {prose(3)}"
        for length in (13, 12)
    ]
    docs = documents(spark, [*quotes, prose(4, 600)])
    assert leaks(docs, make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)) == {
        (0, 1): "excerpt"
    }


def test_detects_frequently_quoted_item_with_small_shards(spark):
    items = [(item_id, prose(10**6 + item_id, 20)) for item_id in range(6)]
    docs = documents(
        spark,
        [
            f"{prose(n, n % 40)} {items[min(n, 5)][1]} {prose(n + 500, 20)}"
            for n in range(300)
        ],
    )
    actual = leaks(docs, make_df(spark, items, ITEMS_SCHEMA), shard_bytes=500)
    assert actual == {(n, min(n, 5)): "copy" for n in range(300)}


def test_detects_short_item_despite_repetitive_context_and_high_frequency(spark):
    items = [
        (item_id, prose(10**6 + item_id, 10 if item_id == 0 else 40))
        for item_id in range(100)
    ]
    contexts = [
        f"{words(n, 1)[0]} " * (16 + n % 16) if n % 2 else prose(n, 16 + n % 16)
        for n in range(1000)
    ]
    docs = documents(spark, [f"{text} {items[0][1]} {text}" for text in contexts])
    assert leaks(docs, make_df(spark, items, ITEMS_SCHEMA)) == {
        (n, 0): "copy" for n in range(1000)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = prose(10**6, 20)
    long_text = prose(1, 200_000)
    benchmark = make_df(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "baba bade")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (None, ""),
        (2, "baba bade"),
        (2, "baba bade"),
        (3, long_text),
        (3, f"{long_text} {item}"),
        (None, item),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "leaks terms item_id"
    )
    assert as_multiset(drop_contaminated(docs, benchmark)) == as_multiset(
        (*row, "mine", "mine", "mine") for row in rows[:5]
    )
    leaks_df = find_leaks(docs, benchmark).select("leaks.item_id")
    assert [row.item_id for row in leaks_df.collect()] == [[]] * 5 + [[1, None]] * 2
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_distributed_svd_matches_full_matrix_svd(spark):
    rng, num_terms = np.random.default_rng(0), 60
    texts = [
        rng.integers(FIRST_TERM + n % 4 * 14, 14 + n % 4 * 14, 5 + n).astype(TERM_TYPE)
        for n in range(100)
    ]
    corpus = make_df(spark, [(text.tobytes(),) for text in texts], "terms binary")
    windows = [
        text[start : start + 32]
        for text in texts
        for start in range(0, max(len(text) - 16, 1), 16)
    ]
    counts = np.array(
        [
            np.bincount([*set(window[:16]), *set(window[16:])], minlength=num_terms)
            for window in windows
        ]
    )

    idf, num_passages = compute_idf(corpus, Passages(texts), num_terms)
    assert num_passages == len(windows)
    assert idf[FIRST_TERM:] == pytest.approx(
        1 + np.log((1 + num_passages) / (1 + (counts > 0).sum(axis=0)[FIRST_TERM:]))
    )
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    basis, _ = compute_latent_basis(
        corpus, Passages(texts[:1]), 0, idf, rank=4, passes=2
    )
    assert np.linalg.svd(matrix @ basis).S == pytest.approx(
        np.linalg.svd(matrix).S[:4], rel=1e-3
    )


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    lengths = [0] * (len(right) + 1)
    for left_term in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_term in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_term == right_term
                else max(prev_lengths[i + 1], lengths[-1])
            )
    assert WordSequence(left).common_length(right) == lengths[-1]
