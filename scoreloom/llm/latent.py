"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Texts are arrays of term IDs. Passages are sliding windows of two word blocks with a one-block stride,
so any block-length span fits entirely within a passage. The passage-term matrix is never materialised:
each task multiplies its own passages by a thin matrix, and Spark sums the products.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

# Term IDs for padding, out-of-vocabulary (OOV) words, and the first vocabulary word.
BLANK, FOREIGN, FIRST_TERM = 0, 1, 2
TERM_TYPE = np.dtype("<u2")

_WORDS_PER_BATCH = 1 << 15
_OVERSAMPLING = 8
_STRONG_COMPONENT_THRESHOLD = 1.25
_MAX_DAMPING = 8


class Passages:
    """A sparse term-count matrix for a batch of texts, with one row per passage.

    Terms are deduplicated within each block so that a heavily repeated word cannot dominate a passage.
    """

    def __init__(self, texts: Sequence[np.ndarray]):
        block_counts = np.array(
            [max(2, -(-len(text) // BLOCK_WORDS)) for text in texts]
        )
        block_offsets = np.cumsum(block_counts) - block_counts
        terms = np.full(block_counts.sum() * BLOCK_WORDS, BLANK, np.int32)
        for text, start in zip(texts, block_offsets * BLOCK_WORDS):
            terms[start : start + len(text)] = text
        self._blocks = np.sort(terms.reshape(-1, BLOCK_WORDS)).astype(TERM_TYPE)
        next_terms = self._blocks[:, 1:]
        next_terms *= (next_terms != self._blocks[:, :-1]) | (next_terms == FOREIGN)
        self._first = np.delete(
            np.arange(len(self._blocks)), block_offsets + block_counts - 1
        )
        # Per passage: the index of its source text and its starting word offset in that text.
        self.text = np.repeat(np.arange(len(texts)), block_counts - 1)
        self.start = (self._first - block_offsets[self.text]) * BLOCK_WORDS

    def __len__(self) -> int:
        return len(self._first)

    def terms(self, indices: np.ndarray) -> np.ndarray:
        """Return the term IDs of the given passages, deduplicated per block, with one row per passage."""
        return np.hstack(
            [self._blocks[self._first[indices]], self._blocks[self._first[indices] + 1]]
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matrix in COO format as (passage, term, count) arrays. Each OOV word is a separate entry."""
        terms = np.sort(self.terms(np.arange(len(self))).astype(np.int32)).ravel()
        is_entry_start = terms == FOREIGN
        is_entry_start[1:] |= terms[1:] != terms[:-1]
        is_entry_start[::PASSAGE_WORDS] = True
        offsets = np.flatnonzero(is_entry_start)
        return (
            offsets // PASSAGE_WORDS,
            terms[offsets],
            np.diff(offsets, append=len(terms)),
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each TF-IDF row as a column vector, using 1 for all-zero rows."""
        passage_idx, term_ids, counts = self.entries()
        squared_norms = np.bincount(passage_idx, np.square(counts * idf[term_ids]))
        return np.sqrt(np.where(squared_norms > 0, squared_norms, 1), dtype=np.float32)[
            :, None
        ]

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by `term_matrix`, which has one row per term."""
        block_sums = term_matrix.take(self._blocks[:, 0], axis=0)
        for terms in self._blocks.T[1:]:
            block_sums += term_matrix.take(terms, axis=0)
        return block_sums[self._first] + block_sums[self._first + 1]

    def add_transposed_times(
        self, passage_matrix: np.ndarray, term_matrix: np.ndarray
    ) -> None:
        """Add this matrix's transpose times `passage_matrix` to `term_matrix` in place, skipping the padding and OOV rows."""
        block_matrix = np.zeros(
            (len(self._blocks), passage_matrix.shape[1]), passage_matrix.dtype
        )
        block_matrix[self._first] = passage_matrix
        block_matrix[self._first + 1] += passage_matrix
        terms = self._blocks.ravel()
        positions = np.argsort(terms, kind="stable")[
            np.count_nonzero(terms < FIRST_TERM) :
        ]
        group_starts = np.flatnonzero(np.diff(terms[positions], prepend=BLANK))
        if len(positions):
            term_matrix[terms[positions[group_starts]]] += np.add.reduceat(
                block_matrix.take(positions // BLOCK_WORDS, axis=0), group_starts
            )


class LatentSpace(NamedTuple):
    """Per-term IDF values and the IDF-weighted projection matrix."""

    idf: np.ndarray
    projection: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings of the passages' L2-normalised TF-IDF vectors, and the norms used to normalise them."""
        norms = passages.lengths(self.idf)
        return passages.times(self.projection) / norms, norms


def fit_latent_space(
    corpus: DataFrame, queries: Passages, num_terms: int, rank: int, passes: int
) -> LatentSpace:
    """Fit a latent space on `queries` and all passages of `corpus`, whose only column holds each text's term IDs as bytes.

    Queries are upweighted to match the total corpus weight; otherwise the space would capture only the most frequent words.
    """
    idf, num_passages = compute_idf(corpus, queries, num_terms)
    basis, singular_values = compute_latent_basis(
        corpus, queries, max(num_passages / len(queries), 1), idf, rank, passes
    )
    # Damp the top components: they capture each language's common words, which make all its passages look similar.
    damping = np.clip(
        singular_values
        / np.median(singular_values[: len(queries)])
        / _STRONG_COMPONENT_THRESHOLD,
        1,
        _MAX_DAMPING,
    )
    return LatentSpace(
        idf, (idf[:, None] * basis / np.sqrt(damping)).astype(np.float32)
    )


def batch_texts(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Yield batches of consecutive texts, large enough to vectorise efficiently and small enough to fit in the CPU cache."""
    batch, num_words = [], 0
    for text in texts:
        batch.append(text)
        if (num_words := num_words + len(text) + PASSAGE_WORDS) >= _WORDS_PER_BATCH:
            yield batch
            batch, num_words = [], 0
    if batch:
        yield batch


def compute_idf(
    corpus: DataFrame, queries: Passages, num_terms: int
) -> tuple[np.ndarray, float]:
    """Return the smoothed IDF of each term ID over all passages of `corpus`, and the passage count.

    A term's IDF among the queries is used as a lower bound, since it may be frequent in the corpus
    only because a query is widely quoted. OOV words cannot increase similarity to a query, so they
    contribute only to the norm, using the median IDF.
    """

    def add_doc_frequencies(passages: Passages, totals: np.ndarray) -> None:
        _, term_ids, _ = passages.entries()
        totals[:, 0] += np.bincount(term_ids[term_ids != BLANK], minlength=num_terms)
        totals[BLANK] += len(passages)

    frequencies = np.hstack(
        [
            _sum_over_passages(corpus, add_doc_frequencies, num_terms, 1),
            np.zeros((num_terms, 1)),
        ]
    )
    add_doc_frequencies(queries, frequencies[:, 1:])
    idf = 1 + np.log((1 + frequencies[BLANK]) / (1 + frequencies)).max(axis=1)
    idf[[BLANK, FOREIGN]] = 0, np.median(idf[FIRST_TERM:])
    return idf.astype(np.float32), frequencies[BLANK, 0]


def compute_latent_basis(
    corpus: DataFrame,
    queries: Passages,
    query_weight: float,
    idf: np.ndarray,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors of the normalised TF-IDF matrix (one row per term) and the sketch's singular values.

    Uses subspace iteration with Gaussian initialisation (Halko, Martinsson and Tropp, 2011), with one
    pass over the corpus per iteration. Each passage in `queries` is weighted by `query_weight`.
    """
    basis = np.random.default_rng(0).standard_normal(
        (len(idf), min(rank + _OVERSAMPLING, len(idf) - FIRST_TERM))
    )
    basis[:FIRST_TERM] = 0
    for _ in range(passes):
        add_product = partial(
            _add_gram_product, idf, (idf[:, None] * basis).astype(np.float32)
        )
        query_product = np.zeros(basis.shape)
        add_product(queries, query_product)
        sketch = idf[:, None] * (
            _sum_over_passages(corpus, add_product, *basis.shape)
            + query_weight * query_product
        )
        basis[FIRST_TERM:], singular_values, _ = np.linalg.svd(
            sketch[FIRST_TERM:], full_matrices=False
        )
    return basis[:, :rank], singular_values[:rank]


def _add_gram_product(
    idf: np.ndarray, weighted_basis: np.ndarray, passages: Passages, totals: np.ndarray
) -> None:
    passages.add_transposed_times(
        passages.times(weighted_basis) / np.square(passages.lengths(idf)), totals
    )


def _sum_over_passages(
    corpus: DataFrame,
    accumulate: Callable[[Passages, np.ndarray], None],
    num_terms: int,
    num_cols: int,
) -> np.ndarray:
    """Aggregate all corpus passages into a `num_terms` by `num_cols` matrix. `accumulate` adds each batch in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_terms, num_cols))
        texts = (
            np.frombuffer(text.as_py(), TERM_TYPE)
            for batch in batches
            for text in batch[0]
        )
        for text_batch in batch_texts(texts):
            accumulate(Passages(text_batch), totals)
        nonzero_terms = np.flatnonzero(totals.any(axis=1))
        sums = pa.FixedSizeListArray.from_arrays(
            totals[nonzero_terms].ravel(), num_cols
        ).cast(pa.list_(pa.float64()))
        yield pa.record_batch({"term": nonzero_terms, "sums": sums})

    partials_by_term = corpus.mapInArrow(
        sum_partition, "term bigint, sums array<double>"
    ).groupBy("term")
    term_sums = partials_by_term.agg(
        array(*(F.sum(col("sums")[i]) for i in range(num_cols))).alias("sums")
    ).toArrow()
    totals = np.zeros((num_terms, num_cols))
    totals[term_sums["term"].to_numpy()] = (
        term_sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, num_cols)
    )
    return totals
