"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Word unigrams, word bigrams and character n-grams are hashed into buckets, each with a learned
embedding. A document's embeddings are mean-pooled and passed through a softmax layer to get label
probabilities. Case and punctuation are preserved because they are strong quality signals.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh32_intdigest

from scoreloom.llm.columns import apply_text_udf
from scoreloom.llm.labelled import sample_training_data
from scoreloom.llm.odds import sigmoid
from scoreloom.sources.scratch import Scratch

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 12 << 20

_BUCKET_BITS = 17
_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 5
# An odd multiplier with good bit mixing: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# All bigrams of two identical words share one feature, so repetition is detected regardless of the word.
_REPEATED_WORD_FEATURE = np.uint32(1)

_EPOCHS = 3
_MIN_STEPS = 4000
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and a softmax layer over labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null and blank texts embed as the zero vector.

        Scores depend only on the text, so duplicate rows get the same score and other columns are ignored.
        """
        # Mean pooling and the output layer are both linear, so tasks only need the per-bucket log-odds.
        log_odds = self.vectors @ (self.output[1] - self.output[0])
        bias = self.bias[1] - self.bias[0]

        def predict_proba(data: bytes) -> float:
            group_means = [
                log_odds.take(buckets).mean() for buckets in hashed_features(data)
            ]
            return sigmoid(float(bias + sum(group_means) / max(len(group_means), 1)))

        return apply_text_udf(predict_proba, "double", text)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dimensions: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit a model to `(doc_id, text)` and `(doc_id, <label>)` by stochastic gradient descent.

    Only the sample from `sample_training_data`, capped at `max_rows` and `max_bytes`, is collected
    to the driver for training. With no documents or labels, every text scores 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_training_data(docs, labels, label, max_rows, max_bytes, scratch)
        table = (
            sample.withColumn("text", sample.text.cast("binary"))
            .toArrow()
            .sort_by("draw")
        )
    return _fit(table["text"].to_pylist(), table["label"].to_numpy(), dimensions)


def hashed_features(text: bytes) -> list[np.ndarray]:
    """Return bucket indices for a UTF-8 text's unigrams, bigrams and character n-grams, omitting empty groups.

    The three feature groups are weighted equally in the mean so that the numerous n-grams do not dominate.
    """
    words = text.split()
    unigrams = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    bigrams = np.where(
        unigrams[1:] == unigrams[:-1],
        _REPEATED_WORD_FEATURE,
        unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:],
    )

    # Spaces mark word boundaries and may only appear at the start or end of an n-gram.
    padded = b" ".join([b"", *words, b""]).decode(errors="replace")
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_non_space = code_points != ord(" ")
    hashes = code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
    within_word = np.ones(len(code_points) - 1, bool)
    ngrams = []
    for length in range(3, _LONGEST_NGRAM + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        within_word = within_word[:-1] & is_non_space[length - 2 : -1]
        if length >= _SHORTEST_NGRAM:
            ngrams.append(hashes[within_word])
    feature_groups = unigrams, bigrams, np.concatenate(ngrams)
    return [
        (group * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)
        for group in feature_groups
        if len(group)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _bag_of_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct bucket indices and their mean-pooling weights."""
    feature_groups = hashed_features(text)
    if not feature_groups:
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    buckets, inverse_idx = np.unique(
        np.concatenate(feature_groups), return_inverse=True
    )
    weights = np.concatenate(
        [
            np.full(len(group), 1 / len(group) / len(feature_groups))
            for group in feature_groups
        ]
    )
    return buckets, np.bincount(inverse_idx, weights).astype(np.float32)


def _fit(texts: list[bytes], labels: np.ndarray, dimensions: int) -> QualityModel:
    """Run SGD with one document per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, 1, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(_EPOCHS, -(-_MIN_STEPS // len(texts))) if texts else 0
    order = [row for _ in range(epochs) for row in rng.permutation(len(texts))]
    for step, row in enumerate(order):
        buckets, feature_weights = _bag_of_features(texts[row])
        feature_embeddings = embeddings.take(buckets, axis=0)
        pooled = feature_weights @ feature_embeddings
        target = np.array([1 - labels[row], labels[row]], np.float32)
        delta = (
            _LEARNING_RATE
            * (1 - step / len(order))
            * (target - _softmax(output_weights @ pooled + bias))
        )
        embeddings[buckets] = feature_embeddings + np.outer(
            feature_weights, delta @ output_weights
        )
        output_weights += np.outer(delta, pooled)
        bias += delta / 100
    return QualityModel(embeddings, output_weights, bias)
