"""Benchmark decontamination: detect quoted or paraphrased items in a corpus using latent semantic retrieval.

Corpus and benchmark passages are embedded in a shared latent space (see `latent`) and compared by
cosine similarity in batches. For each candidate match, the text around the corpus passage is
verified against the full benchmark item and classified as:

- `copy`: the longest common subsequence (LCS) covers most of the item's words;
- `paraphrase`: the LCS covers at least half of them, and the item's answer appears nearby;
- `excerpt`: neither applies, but the text shares a word 13-gram with the item.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, length, lit, pmod, size, xxhash64

from scoreloom.llm.columns import apply_batch_udf, apply_text_udf, text_or_empty
from scoreloom.llm.latent import (
    BLOCK_WORDS,
    FIRST_TERM,
    FOREIGN,
    PASSAGE_WORDS,
    TERM_TYPE,
    LatentSpace,
    Passages,
    fit_latent_space,
    batch_texts,
)
from scoreloom.llm.words import tokenize_words
from scoreloom.sources.scratch import Scratch, materialize

# Approximate size of a benchmark shard. Each shard gets its own latent space.
SHARD_BYTES = 1 << 20
EXCERPT_WORDS = 13

_MAX_TERMS = np.iinfo(TERM_TYPE).max + 1
_COSINE_BATCH_SIZE = 1 << 19
_LEAKS_SCHEMA = "array<struct<item_id: bigint, kind: string, overlap: double, answer_overlap: double, cosine: double>>"

# (item ID, text tokens, answer tokens)
BenchmarkEntry = tuple[int | None, list[bytes], list[bytes]]


@dataclass(frozen=True)
class DecontaminationSettings:
    """Retrieval and verification settings. An overlap is the fraction of words in the longest common subsequence."""

    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.3
    # Short or frequently quoted items have low TF-IDF weight, so also accept this fraction of an exact quote's cosine.
    min_share_of_quote: float = 0.5
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    answer_overlap: float = 0.6
    # A match needs this many shared words, or all words of a shorter item. Items under `min_item_words` are skipped.
    min_shared_words: int = 10
    min_item_words: int = 5


class WordSequence(list):
    """A list of word IDs with cached lookups for sequence comparison."""

    def common_length(self, other: Sequence[int]) -> int:
        """Return the longest common subsequence length, using the bit-parallel algorithm of Hyyrö (2004)."""
        unmatched = full_mask = (1 << len(self)) - 1
        for position_mask in filter(None, map(self._positions.get, other)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self) - unmatched.bit_count()

    def shares_run(self, other: Sequence[int]) -> bool:
        """Return whether the sequences share an n-gram of `EXCERPT_WORDS` words."""
        return not self._runs.isdisjoint(_word_ngrams(other))

    @cached_property
    def _runs(self) -> set[tuple[int, ...]]:
        return set(_word_ngrams(self))

    @cached_property
    def _positions(self) -> dict[int, int]:
        position_masks = {}
        for position, word in enumerate(self):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks


class BenchmarkItem(NamedTuple):
    item_id: int | None
    words: WordSequence
    answer: WordSequence


class Leak(NamedTuple):
    """A benchmark item found in a document, with its text overlap, answer overlap and retrieval cosine similarity."""

    item_id: int | None
    kind: str
    overlap: float
    answer_overlap: float
    cosine: float


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: DecontaminationSettings = DecontaminationSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace the `leaks` column, with one `Leak` per benchmark item `(item_id, text)` in a row's full `text`.

    `answer` names the benchmark's answer column. If an item has no answer, the last quarter of its
    text is used instead. Matching ignores case and punctuation. Null and empty texts have no leaks,
    null and very short items never match, and items are deduplicated. All rows and other columns of
    `docs` are preserved, including duplicate rows. Empty input gives empty output. Document text is never shuffled.
    """
    result_df = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard_idx, index in enumerate(
        _build_shard_indexes(docs, benchmark, answer, settings, shard_bytes)
    ):
        result_df = (materialize(result_df) if shard_idx else result_df).withColumn(
            "leaks", concat("leaks", index.leaks())
        )
    return result_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: DecontaminationSettings = DecontaminationSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    clean_df = docs
    for shard_idx, index in enumerate(
        _build_shard_indexes(docs, benchmark, answer, settings, shard_bytes)
    ):
        clean_df = (materialize(clean_df) if shard_idx else clean_df).filter(
            size(index.leaks()) == 0
        )
    return clean_df


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of benchmark passages embedded in a latent space shared with the corpus. See `build_index`."""

    settings: DecontaminationSettings
    numbers: dict[bytes, int]
    items: list[BenchmarkItem]
    space: LatentSpace
    # Per benchmark passage: item index, term IDs, latent vector and TF-IDF norm.
    item_of: np.ndarray
    terms: np.ndarray
    queries: np.ndarray
    lengths: np.ndarray

    def leaks(self, text: Column | str = "text") -> Column:
        """Return an array column of the leaks in each full text, in item order."""
        return apply_batch_udf(self._leaks_of_each, _LEAKS_SCHEMA, text)

    def _leaks_of_each(self, texts: Iterator[bytes]) -> Iterator[list[Leak]]:
        for batch in batch_texts(
            _encode_words(self.numbers, tokenize_words(text)) for text in texts
        ):
            best_leaks = [{} for _ in batch]
            for text_idx, start, item_idx, cosine in self._candidates(
                Passages([_to_term_ids(word_ids) for word_ids in batch])
            ):
                current_best = best_leaks[text_idx].get(item_idx)
                if current_best is None or current_best.overlap < 1:
                    leak = check_candidate(
                        self.items[item_idx],
                        batch[text_idx],
                        start,
                        cosine,
                        self.settings,
                    )
                    if leak and (
                        current_best is None or leak.overlap > current_best.overlap
                    ):
                        best_leaks[text_idx][item_idx] = leak
            yield from (
                [leaks[item_idx] for item_idx in sorted(leaks)] for leaks in best_leaks
            )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, start offset, item index, cosine) for each passage similar to a benchmark passage.

        False positives in the latent space grow with benchmark size. Filtering on the exact TF-IDF
        cosine removes them at a fraction of the cost of word-level verification.
        """
        embeddings, norms = self.space.embed(passages)
        batch_size = max(_COSINE_BATCH_SIZE // len(self.queries), 1)
        for offset in range(0, len(embeddings), batch_size):
            batch = slice(offset, offset + batch_size)
            is_candidate = self._is_close(
                embeddings[batch] @ self.queries.T, norms[batch], self.lengths
            )
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(is_candidate) + offset * len(self.queries),
                len(self.queries),
            )
            query_terms = self.terms[query_idx]
            term_counts = sum(
                query_terms == column[:, None]
                for column in passages.terms(passage_idx).T
            )
            cosines = (
                (term_counts * np.square(self.space.idf[query_terms])).sum(axis=1)
                / norms[passage_idx, 0]
                / self.lengths[query_idx]
            )
            is_confirmed = self._is_close(
                cosines, norms[passage_idx, 0], self.lengths[query_idx]
            )
            candidate_columns = (
                passages.text[passage_idx],
                passages.start[passage_idx],
                self.item_of[query_idx],
                cosines,
            )
            yield from zip(
                *(column[is_confirmed].tolist() for column in candidate_columns)
            )

    def _is_close(
        self, cosines: np.ndarray, passage_norms: np.ndarray, query_norms: np.ndarray
    ) -> np.ndarray:
        meets_quote_threshold = (
            cosines * passage_norms >= self.settings.min_share_of_quote * query_norms
        )
        return (cosines >= self.settings.min_cosine) | meets_quote_threshold


def build_index(
    docs: DataFrame,
    entries: Sequence[BenchmarkEntry],
    settings: DecontaminationSettings,
) -> BenchmarkIndex:
    """Build an index of benchmark entries, fitting the IDF and latent space on every passage in `docs`."""
    entries = [
        (item_id, text, answer or text[-math.ceil(len(text) / 4) :])
        for item_id, text, answer in entries
    ]
    vocabulary = dict.fromkeys(
        word for _, text, answer in entries for word in text + answer
    )
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary, FIRST_TERM)}
    items = [
        BenchmarkItem(
            item_id, *(WordSequence(map(word_to_id.get, part)) for part in parts)
        )
        for item_id, *parts in entries
    ]
    item_indices, blocks = zip(
        *(
            (item_idx, block)
            for item_idx, item in enumerate(items)
            for block in _split_into_blocks(item.words)
        )
    )
    passages = Passages([_to_term_ids(np.array(block)) for block in blocks])

    with Scratch(docs.sparkSession) as scratch:
        encoded = apply_text_udf(
            lambda text: _to_term_ids(
                _encode_words(word_to_id, tokenize_words(text))
            ).tobytes(),
            "binary",
            "text",
        )
        corpus = scratch.keep(docs.select(encoded.alias("terms")))
        num_terms = min(len(word_to_id) + FIRST_TERM, _MAX_TERMS)
        space = fit_latent_space(
            corpus, passages, num_terms, settings.rank, settings.svd_passes
        )

    # SVD truncation shrinks vectors, so rescale each query to restore a self-similarity of 1.
    embeddings, norms = space.embed(passages)
    queries = embeddings / np.maximum(
        np.square(embeddings).sum(axis=1, keepdims=True), 1e-12
    )
    terms = passages.terms(np.arange(len(passages)))[:, :BLOCK_WORDS]
    return BenchmarkIndex(
        settings,
        word_to_id,
        items,
        space,
        np.array(item_indices),
        terms,
        queries,
        norms.ravel(),
    )


def check_candidate(
    item: BenchmarkItem,
    word_ids: np.ndarray,
    start: int,
    cosine: float,
    settings: DecontaminationSettings,
) -> Leak | None:
    """Verify `item` against the words around the passage at offset `start`. Return a `Leak`, or None if it does not match."""

    def get_context(before: int, after: int) -> list[int]:
        return word_ids[max(start - before, 0) : start + PASSAGE_WORDS + after].tolist()

    item_length = len(item.words)
    # Allow a paraphrase to be up to 50% longer than the item.
    window_size = item_length + item_length // 2
    min_lcs_length = max(
        min(item_length, settings.min_shared_words),
        settings.paraphrase_overlap * item_length,
    )
    context = get_context(window_size, window_size)
    is_quoted = item.words.shares_run(get_context(EXCERPT_WORDS, EXCERPT_WORDS))
    if not is_quoted and item.words.common_length(context) < min_lcs_length:
        return None

    offsets = range(0, max(len(context) - item_length, 0) + 1, max(item_length // 4, 1))
    lcs_length = max(
        item.words.common_length(context[offset : offset + window_size])
        for offset in offsets
    )
    answer_overlap = item.answer.common_length(
        get_context(window_size, window_size + 2 * len(item.answer))
    ) / len(item.answer)
    if lcs_length >= max(min_lcs_length, settings.copy_overlap * item_length):
        kind = "copy"
    elif lcs_length >= min_lcs_length and answer_overlap >= settings.answer_overlap:
        kind = "paraphrase"
    elif is_quoted:
        kind = "excerpt"
    else:
        return None
    return Leak(
        item.item_id, kind, lcs_length / item_length, answer_overlap, min(cosine, 1.0)
    )


def _word_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(EXCERPT_WORDS)))


def _encode_words(word_to_id: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(word_to_id.get, words, repeat(FOREIGN)), np.int32, len(words)
    )


def _to_term_ids(word_ids: np.ndarray) -> np.ndarray:
    """Convert word IDs to term IDs. If the vocabulary overflows `TERM_TYPE`, some words collide during retrieval."""
    return np.where(word_ids < _MAX_TERMS, word_ids, word_ids | FIRST_TERM).astype(
        TERM_TYPE
    )


def _split_into_blocks(words: list[int]) -> list[list[int]]:
    """Split an item into blocks of `BLOCK_WORDS` words. The last block may overlap the previous one."""
    return [
        words[: start + BLOCK_WORDS][-BLOCK_WORDS:]
        for start in range(0, len(words), BLOCK_WORDS)
    ]


def _build_shard_indexes(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None,
    settings: DecontaminationSettings,
    shard_bytes: int,
) -> Iterator[BenchmarkIndex]:
    """Yield an index per benchmark shard. Only one shard at a time is collected and sent to the executors."""
    columns = {
        "text": text_or_empty("text"),
        "answer": text_or_empty(col(answer).cast("string")) if answer else lit(""),
    }
    items_df = benchmark.select(
        "item_id",
        *(column.cast("binary").alias(name) for name, column in columns.items()),
    ).distinct()
    num_shards = math.ceil(
        (items_df.agg(F.sum(length("text") + length("answer") + 16)).first()[0] or 0)
        / shard_bytes
    )
    for shard_idx in range(num_shards):
        shard_rows = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(num_shards)) == shard_idx
        ).collect()
        entries = []
        for item_id, text, answer_text in sorted(
            shard_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
        ):
            if len(words := tokenize_words(bytes(text))) >= max(
                settings.min_item_words, 1
            ):
                entries.append((item_id, words, tokenize_words(bytes(answer_text))))
        if entries:
            yield build_index(docs, entries, settings)
