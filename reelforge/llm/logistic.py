"""Logistic regression on a sample that fits in memory."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-12


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_logistic_loss(
    features: np.ndarray, l2_penalty: float, sample_weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the weights `w` minimising `mean(log(1 + exp(-x @ w))) + l2_penalty * w @ w / 2`.

    Each `x` is a row of `features`. To fit binary labels, negate the rows with label 0. Empty input
    returns all-zero weights.
    """
    sample_probs = np.ones(len(features)) if sample_weights is None else sample_weights
    sample_probs = sample_probs / sample_probs.sum()

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_probs @ np.logaddexp(0, -(features @ weights))
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        errors = sigmoid(-(features @ weights))
        gradient = l2_penalty * weights - (sample_probs * errors) @ features
        hessian = (
            features.T * (sample_probs * errors * (1 - errors))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
