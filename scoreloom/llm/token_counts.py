"""Token counting with a unigram vocabulary, without materializing the tokens.

A unigram tokenizer picks the segmentation with the highest total score. An Aho-Corasick automaton
finds all pieces that occur in a text, and a Viterbi pass tracks only the best score and its token
count at each position, so no lattice or backtracking is needed.

The rules match the `tokenizers` library's unigram model, and SentencePiece up to rounding in its
single-precision sums:

- At every position, ties between paths are broken in favour of the longest last piece.
- An out-of-vocabulary character is unknown, and scores 10 below the lowest-scoring piece.
- With byte fallback it counts as one token per UTF-8 byte. Otherwise, a run of unknowns is one token.

A vocabulary trained for BPE can be segmented this way too, but its own tokenizer gives different
counts. Use `encoder_count` to measure the difference.
"""

import heapq
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from pathlib import Path
from typing import Self

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.llm.columns import apply_text_udf, unique_column_name

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Appending these bytes to a serialized model disables `add_dummy_prefix` and `remove_extra_whitespaces`.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40
# Spark strings are under 2 GB, so a token count fits in this many bits.
_COUNT_BITS = 36

# (index of the piece's last character, (length, score, whether it is an unknown character))
Match = tuple[int, tuple[int, float, bool]]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their scores, with an optional SentencePiece model used to normalise text."""

    scores: dict[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    def __post_init__(self):
        if not any(self.scores):
            raise ValueError("the vocabulary has no pieces")

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> Self:
        """Load pieces and scores from a model file, by default `DEFAULT_MODEL` in `TOKENIZER_DIR`."""
        proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), proto)

    def words(self, text: str) -> list[str]:
        """Normalise the text and split it at word starts and newlines, provided no token can span them."""
        return self._word.findall(
            self._normaliser.normalize(text) if self.model else text
        )

    def matches(self, word: str) -> Iterator[Match]:
        """Return all pieces and unknown characters in a word, ordered by end position, then longest first."""
        pieces = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return pieces
        unknowns = (
            (end, self._unknown)
            for end, character in enumerate(word)
            if character not in self._characters
        )
        return heapq.merge(pieces, unknowns, key=itemgetter(0))

    @cached_property
    def encoder(self) -> sentencepiece.SentencePieceProcessor:
        """The model's encoder for already normalised text."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.model + _KEEP_SPACES
        )

    @cached_property
    def _word(self) -> re.Pattern:
        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self.scores
        )
        if spans_words or not (self.byte_fallback or _SPACE_MARKER in self.scores):
            return re.compile("(?s).+")
        delimiters = _SPACE_MARKER + (
            "\n"
            if self.byte_fallback and not any("\n" in piece for piece in self.scores)
            else ""
        )
        return re.compile(f"{_SPACE_MARKER}*[^{delimiters}]+|{_SPACE_MARKER}+|\n")

    @cached_property
    def _normaliser(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown(self) -> tuple[int, float, bool]:
        return 1, min(self.scores.values()) - _UNKNOWN_PENALTY, True

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton


# A function that counts the tokens in a normalised word.
TokenCountRule = Callable[[Vocabulary, str], int]


def unigram_count(vocabulary: Vocabulary, word: str) -> int:
    """Return the number of tokens in the highest-scoring segmentation."""
    # Score and token count of the best path ending at each character. The sentinel at -1 is the empty path.
    scores = [-math.inf] * len(word) + [0.0]
    counts = [0] * (len(word) + 1)
    last_unknown = None
    for end, (length, piece_score, is_unknown) in vocabulary.matches(word):
        if (score := scores[end - length] + piece_score) > scores[end]:
            scores[end], increment = score, 1
            if is_unknown:
                increment = (
                    len(word[end].encode())
                    if vocabulary.byte_fallback
                    else int(last_unknown != end - 1)
                )
                last_unknown = end
            counts[end] = counts[end - length] + increment
    return counts[-2]


def encoder_count(vocabulary: Vocabulary, word: str) -> int:
    """Count tokens with the SentencePiece model's own encoder, of any type, to cross-check the unigram count."""
    return len(vocabulary.encoder.encode(word))


class TokenCountCache(dict):
    """Caches token counts of short words, bit-packing all rules into one integer for a single lookup per word."""

    def __init__(self, vocabulary: Vocabulary, rules: Iterable[TokenCountRule]):
        self._vocabulary = vocabulary
        self._rules = [(i * _COUNT_BITS, rule) for i, rule in enumerate(rules)]

    def of_text(self, text: str) -> list[int]:
        """Return the text's total token count under each rule."""
        packed = sum(map(self.__getitem__, self._vocabulary.words(text)))
        return [(packed >> shift) % (1 << _COUNT_BITS) for shift, _ in self._rules]

    def __missing__(self, word: str) -> int:
        packed = 0
        for shift, rule in self._rules:
            packed |= rule(self._vocabulary, word) << shift
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[word] = packed
        return packed


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    **extra_rules: TokenCountRule,
) -> DataFrame:
    """Add or replace `n_tokens`, the unigram token count of each row's full text, plus one column per extra rule.

    BOS and EOS tokens are not counted, and null and empty texts have zero tokens. All rows, including
    duplicates, and all other columns are preserved. Empty input gives empty output. No shuffle is needed.
    """
    rules = {"n_tokens": unigram_count} | extra_rules
    counts_col = unique_column_name(docs, "counts")
    cache = TokenCountCache(vocabulary, rules.values())
    counts_expr = apply_text_udf(
        lambda data: cache.of_text(data.decode(errors="replace")),
        "array<bigint>",
        text_col,
    )
    columns = {name: col(counts_col)[i] for i, name in enumerate(rules)}
    return (
        docs.withColumn(counts_col, counts_expr).withColumns(columns).drop(counts_col)
    )
