"""Numerical optimization routines shared by the trained models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros(param.shape) for param in weights]
        self._squares = [np.zeros(param.shape) for param in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the weights in place with one gradient descent step."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= np.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        param_states = zip(
            self._weights, gradients, self._means, self._squares, strict=True
        )
        for weights, gradient, first_moment, second_moment in param_states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: np.ndarray
) -> np.ndarray:
    """Fit weights for a small feature set by Newton's method, with a per-feature ``l2_penalty``."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + l2_penalty * weights
        hessian = features.T * (predicted * (1 - predicted)) @ features + np.diag(
            l2_penalty
        )
        newton_step = np.linalg.solve(hessian, gradient)
        weights -= newton_step / max(np.abs(newton_step).max(), 1)
    return weights
