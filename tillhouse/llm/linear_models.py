"""Linear SVM and logistic regression solvers for the classifiers. Both expect a sample or aggregate of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def fit_hinge(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    Each example is an array of distinct feature indices. Values come from ``scales`` and are L2-normalised per example.
    """
    signs = np.where(labels > 0, 1.0, -1.0).tolist()
    norms = [float(np.linalg.norm(scales[features])) for features in examples]
    weights = np.zeros(len(scales))
    scaled_weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, sign, norm = examples[index], signs[index], norms[index]
            gradient = (
                sign
                * (float(scaled_weights.take(features).sum()) / (norm or 1.0) + bias)
                - 1.0
            )
            # The bias is an extra feature with value 1, so an example's squared norm is 2, or 1 if it is empty.
            dual = min(max(duals[index] - gradient / (2.0 if norm else 1.0), 0.0), cost)
            if step := sign * (dual - duals[index]):
                duals[index], bias = dual, bias + step
                values = scales.take(features)
                weights[features] += step / (norm or 1.0) * values
                scaled_weights[features] = weights.take(features) * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with ``counts`` as sample weights and a unit Gaussian prior centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + np.square(weights - prior).sum() / 2
        )

    weights = np.array(prior, float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
