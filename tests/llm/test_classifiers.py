import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scoreloom.llm import queries
from scoreloom.llm.labelled import is_held_out, sample_training_data
from scoreloom.llm.quality import hashed_features, train_quality
from scoreloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    hashed_terms,
    train_toxicity,
)
from scoreloom.llm.words import tokenize_words
from scoreloom.sources.scratch import Scratch
from tests.compare import as_multiset
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"

# These insults and groups are made up for the test.
INSULTS = ["grumpf", "snarkle", "wobbish"]
GROUPS = ["blorfs", "quenths", "yarnics"]


def make_labelled_docs(spark, examples):
    labels = make_df(
        spark,
        [(doc_id, int(label)) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    return documents(spark, [text for text, _ in examples]), labels


def make_toxic_pair_example(seed):
    rng = random.Random(seed)
    extra_terms = [
        [],
        rng.sample(INSULTS, 2),
        rng.sample(GROUPS, 2),
        [rng.choice(INSULTS), rng.choice(GROUPS)],
    ]
    return " ".join([prose(seed + 10**6, 40), *extra_terms[seed % 4]]), seed % 4 == 3


@pytest.mark.parametrize(
    ("query", "label", "threshold", "rare"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 1),
        (queries.quality_scores, "quality", 0.3, 0),
    ],
)
def test_held_out_precision_and_recall(spark, large_dir, query, label, threshold, rare):
    rows = query(spark, large_dir).collect()
    assert len(rows) == queries.read_table(spark, large_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    true_labels = dict(
        queries.read_table(spark, large_dir, "labels").select("doc_id", label).collect()
    )
    confusion = as_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    true_pos = confusion[rare, rare]
    false_neg = confusion[rare, 1 - rare]
    false_pos = confusion[1 - rare, rare]
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.97
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path, query
):
    flipped = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    queries.read_table(spark, sample_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    minimal_docs = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    minimal_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert as_multiset(query(spark, str(tmp_path))) == as_multiset(
        query(spark, sample_dir)
    )


def test_factorization_machine_learns_interactions_missed_by_linear_model(spark):
    docs, labels = make_labelled_docs(
        spark, [make_toxic_pair_example(seed) for seed in range(2000)]
    )
    test_examples = [make_toxic_pair_example(seed) for seed in range(5000, 5400)]

    def evaluate_accuracy(rank):
        model = train_toxicity(docs, labels, "label", rank)
        return np.mean(
            [
                (model.probability(text.encode()) >= 0.5) == toxic
                for text, toxic in test_examples
            ]
        )

    assert evaluate_accuracy(rank=0) < 0.8 and evaluate_accuracy(rank=8) > 0.97


def test_log_odds_sum_bias_linear_and_pairwise_terms():
    terms = np.sort(hashed_terms(b"a b c d e"))
    rng = np.random.default_rng(0)
    model = ToxicityModel(terms, 0.3, rng.normal(size=5), rng.normal(size=(5, 3)))
    term_indices = [terms.tolist().index(term) for term in hashed_terms(b"a c e")]
    interactions = sum(
        model.factors[i] @ model.factors[j]
        for i in term_indices
        for j in term_indices
        if i < j
    )
    log_odds = 0.3 + model.weights[term_indices].sum() + interactions
    assert model.probability(b"E, a; unknown c a") == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_drop_toxic_scans_full_text_and_preserves_edge_case_rows(spark):
    examples = [
        (f"{prose(seed)} {' '.join(INSULTS) if seed % 8 == 0 else ''}", seed % 8 == 0)
        for seed in range(800)
    ]
    model = train_toxicity(*make_labelled_docs(spark, examples), "label")
    long_text = prose(9000, 200_000)
    rows = [
        (1, None),
        (None, ""),
        (2, prose(9001)),
        (2, prose(9001)),
        (3, long_text),
        (4, f"{long_text} GRUMPF, snarkle!"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "score label"
    )
    assert as_multiset(drop_toxic(docs, model)) == as_multiset(
        (*row, "mine", "mine") for row in rows[:-1]
    )


def test_quality_model_generalises_to_unseen_words_and_scores_full_text(spark):
    def to_spam(text):
        return "!! ".join(text.upper().split())

    examples = [(prose(seed), 1) for seed in range(200)] + [
        (to_spam(prose(seed)), 0) for seed in range(200, 230)
    ]
    examples += [(f"word{seed} " * 40, 0) for seed in range(30)]
    model = train_quality(*make_labelled_docs(spark, examples), "label")
    texts = [
        prose(900),
        to_spam("never seen before at all"),
        "novel " * 50,
        prose(1, 2000) + to_spam(prose(2, 200_000)),
    ]
    scores = documents(spark, texts).select(model.score().alias("score"))
    assert [row.score > 0.5 for row in scores.collect()] == [True, False, False, False]


def test_character_ngrams_do_not_cross_word_boundaries():
    unigrams, bigrams, char_ngrams = hashed_features("né\n\tabcd".encode())
    assert (len(unigrams), len(bigrams), len(char_ngrams)) == (
        2,
        1,
        (2 + 1) + (4 + 3 + 2),
    )
    assert sorted(char_ngrams) == sorted(
        [*hashed_features("né".encode())[-1], *hashed_features(b"abcd")[-1]]
    )
    assert hashed_features(b" \n") == []


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (1, 0), (2, 1), (2, None), (None, 0), (3, 7), (99, 0)]],
    ids=len,
)
def test_scores_all_edge_case_rows_with_invalid_or_missing_labels(spark, train, labels):
    rows = [(1, None), (None, ""), (2, "x"), (2, "x"), (3, " 😀")]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "label draw score"
    )
    model = train(docs, make_df(spark, labels, LABELS_SCHEMA), "label")
    scores = [row[0] for row in docs.select(model.score()).collect()]
    assert all(0 <= score <= 1 for score in scores) and (scores[0], scores[2]) == (
        scores[1],
        scores[3],
    )
    assert documents(spark, []).select(model.score()).collect() == []


def test_training_sample_is_deduplicated_and_respects_row_and_size_limits(spark):
    docs, labels = make_labelled_docs(
        spark, [(f"{n % 50:010d}", n < 50) for n in range(100)]
    )
    assert as_multiset(
        sample_training_data(
            docs, labels, "label", 1000, 10**6, Scratch(spark)
        ).select("label")
    ) == {(0.5,): 50}
    assert (
        sample_training_data(docs, labels, "label", 7, 10**6, Scratch(spark)).count()
        <= 7
    )
    assert (
        sample_training_data(docs, labels, "label", 1000, 125, Scratch(spark)).count()
        == 12
    )


def test_tokenizer_normalises_case_and_unicode_and_drops_punctuation():
    tokens = tokenize_words("“Straße”—CAFÉ, ｏｋ_2 中文".encode())
    assert [token.decode() for token in tokens] == [
        "strasse",
        "café",
        "ok",
        "2",
        "中",
        "文",
    ]
