"""Weak supervision from labelers that vote +1, -1 or 0 (abstain), without ground-truth labels.

Both models are fitted on distinct vote patterns and their counts, which Spark aggregates over the full corpus.
"""

import numpy as np

from scoreloom.llm.odds import logit, sigmoid

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.9
_PRIOR_PSEUDO_COUNT = 50
# Clip accuracies so that no labeler is treated as worse than chance or as perfect.
_ACCURACY_RANGE = (0.5, 0.99)

_RIDGE_PENALTY = 10.0
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when not abstaining, by expectation-maximisation (Dawid and Skene, 1979).

    `votes` has a row per pattern and a column per labeler. `known_positive` marks patterns fixed as positive.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes) + _PRIOR_PSEUDO_COUNT
    for _ in range(_MAX_ITERATIONS):
        posterior = np.where(known_positive, 1.0, sigmoid(votes @ logit(accuracies)))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        prev_accuracies = accuracies
        accuracies = np.clip(
            (n_correct + PRIOR_ACCURACY * _PRIOR_PSEUDO_COUNT) / n_votes,
            *_ACCURACY_RANGE
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft `targets`. With little data, an L2 penalty keeps it near `prior_weights`."""
    # A fixed bound on the Hessian guarantees that every step improves the fit (Boehning and Lindsay, 1988).
    inv_hessian = np.linalg.inv(
        (features.T * counts) @ features / 4
        + _RIDGE_PENALTY * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        errors = counts * (targets - sigmoid(features @ weights))
        delta = inv_hessian @ (
            features.T @ errors - _RIDGE_PENALTY * (weights - prior_weights)
        )
        weights = weights + delta
        if np.abs(delta).max() < _TOLERANCE:
            break
    return weights
