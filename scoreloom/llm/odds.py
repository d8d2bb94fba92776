"""Conversions between probabilities and log-odds."""

import numpy as np


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to a probability, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
