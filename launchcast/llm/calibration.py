"""Probability calibration of classifiers on held-out data.

Both methods apply Laplace smoothing to their targets, so perfectly separable data still gives finite results.
"""

from bisect import bisect_left
from itertools import pairwise

import numpy as np

TEMPERATURES = np.geomspace(1 / 32, 32, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping margins to log-odds (Platt, 1999), or the identity if a class is missing."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params, improvement = np.zeros(2), np.inf
    while improvement > 1e-10:
        predicted = sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (predicted * (1 - predicted))[:, None])
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - predicted))[0]
        new_params = min(
            (params + step / 2**halvings for halvings in range(8)), key=loss
        )
        params, improvement = new_params, loss(params) - loss(new_params)
    return float(params[0]), float(params[1])


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input."""
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    smoothed_targets = (n_rows * (targets[:, None] == np.arange(n_classes)) + 1) / (
        n_rows + n_classes
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp.reduce(logits / temperature, axis=1).sum()
            - (smoothed_targets * logits).sum() / temperature
        )

    # The loss is unimodal, so binary search finds the minimum.
    best_index = bisect_left(
        list(pairwise(TEMPERATURES)),
        True,
        key=lambda pair: loss(pair[0]) <= loss(pair[1]),
    )
    return float(TEMPERATURES[best_index])
