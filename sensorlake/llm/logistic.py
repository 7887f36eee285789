"""Calibrated logistic regression on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

L2_PENALTY = 1.0
# Floor on the standard deviation, so that scaling does not amplify noise in low-variance features.
MIN_STD = 0.05
NEWTON_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    """Linear model for the log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit an L2-regularised logistic regression on standardised features.

    Empty input returns a model that always predicts a probability of 0.5.
    """
    if not len(labels):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), MIN_STD)
    weights, bias = _fit_newton((features - mean) / std, labels, np.zeros(len(labels)))
    return LinearModel(weights / std, bias - weights / std @ mean)


def calibrate(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling using held-out data. Empty input leaves the model unchanged."""
    logits = model.log_odds(features)
    [scale_delta], shift = _fit_newton(logits[:, None], labels, logits)
    return LinearModel(
        model.weights * (1 + scale_delta), model.bias * (1 + scale_delta) + shift
    )


def _fit_newton(
    features: np.ndarray, labels: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, float]:
    design = np.column_stack([features, np.ones(len(labels))])
    coefficients = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = offset + design @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + L2_PENALTY / 2 * candidate @ candidate
        )

    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(offset + design @ coefficients)
        gradient = design.T @ (probabilities - labels) + L2_PENALTY * coefficients
        weighted = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted.T @ weighted + L2_PENALTY * np.eye(len(coefficients)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients[:-1], float(coefficients[-1])
