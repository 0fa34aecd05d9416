"""Logistic regression on small count tables aggregated from a corpus by Spark."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds; the inverse of :func:`sigmoid`."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float,
    iterations: int = 50,
) -> np.ndarray:
    """Fit coefficients to soft ``targets`` by Newton's method, weighting rows by ``counts``."""
    weights = np.zeros(features.shape[1])
    for _ in range(iterations):
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
