"""Logistic regression on small dense matrices."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights, the intercept last, that minimise the log loss plus `penalty` / 2 times the squared weights (Newton's method)."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = predict_logistic(features, weights)
        gradient = x.T @ (p - labels) + ridge * weights
        curve = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, gradient)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 per row."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
