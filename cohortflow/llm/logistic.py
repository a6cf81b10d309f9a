"""Logistic regression on a small table of statistics pre-aggregated by Spark."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, with ``counts`` as sample weights.

    Targets may be soft labels in [0, 1]. Returns the model weights, which are all 0 for empty input.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max(initial=0) < 1e-8:
            break
    return weights
