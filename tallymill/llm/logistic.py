"""Logistic regression on small in-memory datasets, for calibrating and combining scores."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    *,
    ridge: float,
    counts: np.ndarray | float = 1.0,
    centre: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit weights to targets in [0, 1] using Newton's method, with L2 penalty ``ridge`` centred on ``centre``."""
    weights = np.zeros(features.shape[1]) + centre
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (
            weights - centre
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
