import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from scoreloom.llm import queries
from scoreloom.llm.token_counts import (
    DEFAULT_MODEL,
    Vocabulary,
    count_tokens,
    encoder_count,
    unigram_count,
)
from tests.compare import as_multiset
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)

# Appending these bytes to a model file sets its `trainer_spec.model_type` to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"

TIED_SCORES = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1).map(float), min_size=1
)
TEXTS = st.text("ab▁é😀\n", max_size=25)


def count(vocabulary, text):
    return sum(unigram_count(vocabulary, word) for word in vocabulary.words(text))


@pytest.fixture(scope="module")
def proto():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library_counts(proto):
    """Return a function that counts tokens with Hugging Face Unigram and SentencePiece, using the model's vocabulary."""
    processor = SentencePieceProcessor(model_proto=proto)
    unigram = Unigram(
        [
            (processor.id_to_piece(n), processor.get_score(n))
            for n in range(len(processor))
        ],
        processor.unk_id(),
        True,
    )
    return lambda text: (
        len(unigram.tokenize(processor.normalize(text or ""))),
        len(processor.encode(text or "")),
    )


def test_sample_counts_match_reference_tokenizers(spark, sample_dir, library_counts):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert as_multiset(queries.token_counts(spark, sample_dir)) == as_multiset(
        (row.doc_id, *library_counts(row.text)) for row in docs
    )


def test_unigram_counts_match_sentencepiece_when_score_sums_are_exact(proto):
    vocabulary = Vocabulary.from_sentencepiece()
    processor = SentencePieceProcessor(model_proto=proto + UNIGRAM_TRAINER_SPEC)
    for text in [
        "Hello world, the tokenizer counts <s> and <0x41>.",
        "naïve café\nline",
        *map(prose, range(50)),
    ]:
        assert count(vocabulary, text) == len(processor.encode(text))


@settings(max_examples=500, deadline=None)
@given(TIED_SCORES, TEXTS, st.booleans())
def test_counts_match_reference_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    special_pieces = [
        (piece, min(scores.values()))
        for piece in ("<unk>", *(f"<0x{n:02X}>" for n in range(256)))
    ]
    model = Unigram([*special_pieces, *scores.items()], 0, byte_fallback)
    assert count(Vocabulary(scores, byte_fallback), text) == len(model.tokenize(text))


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    assert (
        count(
            Vocabulary({"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}),
            "abcd",
        )
        == 3
    )


def test_counts_all_tokens_in_edge_case_rows(spark, library_counts):
    rows = [
        (1, None),
        (None, ""),
        (2, "  a  \t🦜 "),
        (2, "  a  \t🦜 "),
        (3, prose(1, 100_000)),
        (4, "ab" * 100_000),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "counts n_tokens"
    )
    counts_df = count_tokens(
        docs, Vocabulary.from_sentencepiece(), encoded=encoder_count
    )
    assert as_multiset(counts_df.drop("text")) == as_multiset(
        (doc_id, "mine", *library_counts(text)) for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), Vocabulary({"a": 0.0})).collect() == []
