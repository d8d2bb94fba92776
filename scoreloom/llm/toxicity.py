"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small vector of latent factors. A text's log-odds are the sum of its term
weights plus the pairwise dot products of their factors. This captures interactions that a linear model
cannot: an insult and the name of a group can be toxic together even if each is harmless alone.

Features are binary (term presence), so a few toxic words are not diluted in a long text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    log,
    when,
)
from xxhash import xxh32_intdigest

from scoreloom.llm.columns import apply_text_udf
from scoreloom.llm.labelled import sample_training_data
from scoreloom.llm.odds import sigmoid
from scoreloom.llm.words import tokenize_words
from scoreloom.sources.scratch import Scratch

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 << 20

_STEM_PREFIX_BYTES = 4
_MAX_DISCRIMINATIVE_TERMS = 4096
_MAX_FREQUENT_TERMS = 256
# Critical value of the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83

_TRAINING_STEPS = 3000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_L1_PENALTY = 1e-4
_FACTOR_L1_PENALTY = 2e-3
_FACTOR_INIT_STDDEV = 0.05
# Fraction of terms dropped at each step, so the model does not rely on many toxic words co-occurring.
_DROPOUT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine: sorted term hashes (`terms`) with their `weights` and `factors`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that a UTF-8 text is toxic."""
        term_indices = _positions(self.terms, hashed_terms(text))
        factors = self.factors[term_indices]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return float(
            sigmoid(self.bias + self.weights[term_indices].sum() + interactions)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of each full text. Null and empty texts score as having no known terms.

        The score depends only on the text, so duplicate rows get the same score and other columns are ignored.
        """
        return apply_text_udf(self.probability, "double", text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rank: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model with `rank` factors per term to `(doc_id, text)` and `(doc_id, <label>)`.

    Trains on a sample from `sample_training_data`, capped at `max_rows` and `max_bytes`. Spark counts its
    terms and selects the most discriminative ones, plus the most frequent, which may matter only in
    interactions. With no documents or labels, every text scores below 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_training_data(docs, labels, label, max_rows, max_bytes, scratch)
        terms = _select_terms(sample)
        term_indices = apply_text_udf(
            lambda text: _positions(terms, hashed_terms(text)),
            "array<smallint>",
            "text",
        )
        rows = (
            sample.select("draw", "label", term_indices.alias("present"))
            .toArrow()
            .sort_by("draw")
        )
    return _fit(
        terms,
        [row.values.to_numpy() for row in rows["present"]],
        rows["label"].to_numpy(),
        rank,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving duplicates and all columns."""
    return docs.filter(model.score() < threshold)


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the distinct 32-bit hashes of a text's words and their prefix stems, which match inflected forms."""
    words = set(tokenize_words(text))
    words.update(
        [
            word[:_STEM_PREFIX_BYTES] + b"-"
            for word in words
            if len(word) > _STEM_PREFIX_BYTES
        ]
    )
    return np.fromiter(set(map(xxh32_intdigest, words)), np.int64)


def _positions(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` in the sorted `terms`, skipping any that are not found."""
    hashes = np.sort(hashes)
    indices = np.searchsorted(terms, hashes)
    return (
        indices[terms.take(indices, mode="clip") == hashes]
        if len(terms)
        else indices[:0]
    )


def _select_terms(sample: DataFrame) -> np.ndarray:
    n_docs, n_toxic = sample.agg(count("*"), coalesce(F.sum("label"), lit(0.0))).first()
    doc_terms = sample.select(
        "label", apply_text_udf(hashed_terms, "array<bigint>", "text").alias("terms")
    )
    counts = doc_terms.select("label", explode_outer("terms").alias("term")).groupBy(
        "term"
    )
    counts = counts.agg(
        count("*").alias("texts"), F.sum("label").alias("toxic")
    ).dropna()

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(n > 1e-9, n * log(n / total)).otherwise(0.0)
            for n in (positives, total - positives)
        )

    with_term = log_likelihood(col("toxic"), col("texts"))
    without_term = log_likelihood(n_toxic - col("toxic"), n_docs - col("texts"))
    stats = counts.withColumn(
        "g", 2 * (with_term + without_term - log_likelihood(lit(n_toxic), lit(n_docs)))
    )
    discriminative = (
        stats.filter(col("g") >= _CHI_SQUARE_THRESHOLD)
        .orderBy(desc(F.round("g", 6)), "term")
        .limit(_MAX_DISCRIMINATIVE_TERMS)
    )
    frequent = stats.orderBy(desc("texts"), desc(F.round("g", 6)), "term").limit(
        _MAX_FREQUENT_TERMS
    )
    return np.unique(discriminative.unionByName(frequent).toArrow()["term"].to_numpy())


def _fit(
    terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, rank: int
) -> ToxicityModel:
    """Minimise the logistic loss with mini-batch AdaGrad, using an L1 penalty to zero out irrelevant terms."""
    rng = np.random.default_rng(0)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    weights = np.zeros(len(terms))
    factors = rng.normal(0, _FACTOR_INIT_STDDEV, (len(terms), rank))
    optimisers = [_AdaGrad(values) for values in (bias, weights, factors)]

    # Scale each term's weight by its log-count ratio (Wang and Manning, 2012).
    counts = np.ones((2, len(terms)))
    for features, label in zip(rows, labels):
        counts[:, features] += [[label], [1 - label]]
    scale = np.abs(np.log(counts[0] / counts[1]) - bias)

    for _ in range(_TRAINING_STEPS if rows else 0):
        batch = rng.integers(len(rows), size=_BATCH_SIZE)
        features = np.zeros((_BATCH_SIZE, len(terms)))
        for feature_row, row_index in zip(features, batch):
            feature_row[rows[row_index]] = rng.random(len(rows[row_index])) >= _DROPOUT
        sums = features @ factors
        linear = scale * weights - np.square(factors).sum(axis=1) / 2
        errors = (
            sigmoid(bias + features @ linear + np.square(sums).sum(axis=1) / 2)
            - labels[batch]
        ) / _BATCH_SIZE
        term_gradient = errors @ features
        factor_gradient = (
            features.T @ (errors[:, None] * sums) - term_gradient[:, None] * factors
        )
        optimisers[0].step(errors.sum())
        optimisers[1].step(scale * term_gradient, lasso=_L1_PENALTY)
        optimisers[2].step(factor_gradient, lasso=_FACTOR_L1_PENALTY)
    return ToxicityModel(terms, bias.item(), scale * weights, factors)


class _AdaGrad:
    """Updates `values` in place, with per-parameter learning rates that decay as squared gradients accumulate."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._squares = np.full(values.shape, _LEARNING_RATE**2)

    def step(self, gradient: np.ndarray, lasso: float = 0.0) -> None:
        self._squares += np.square(gradient)
        rate = _LEARNING_RATE / np.sqrt(self._squares)
        self._values -= rate * gradient
        self._values -= np.clip(self._values, -rate * lasso, rate * lasso)
