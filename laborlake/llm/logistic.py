"""Logistic regression on sparse 0/1 features, small enough for one process."""

from __future__ import annotations

import numpy as np


def _row_sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[begin[1:]] - sums[begin[:-1]]


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_logistic(
    index: np.ndarray,
    begin: np.ndarray,
    target: np.ndarray,
    size: int,
    row_weight: np.ndarray | None = None,
    ridge: float = 1e-4,
    equal: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    equal_weight: float = 1.0,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Weights and intercept.

    Row r has the features ``index[begin[r]:begin[r + 1]]`` of ``size``.
    ``equal`` holds changes of feature vectors that should not move the score:
    (feature, +1 or -1, first entry of each change); the mean squared score
    change is added to the loss, times ``equal_weight``.
    """
    w, b = np.zeros(size + 1), 0.0
    if not len(target):
        return w[:-1], b
    share = np.ones(len(target)) if row_weight is None else row_weight
    share = share / share.sum()
    rows = np.repeat(np.arange(len(target)), np.diff(begin))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        error = share * (probability(_row_sums(w[index], begin) + w[-1]) - target)
        slope = np.bincount(index, error[rows], size + 1) + ridge * w
        slope[-1] = error.sum()
        if equal is not None and len(equal[2]) > 1:
            feature, sign, start = equal
            change = _row_sums(w[feature] * sign, start) / (len(start) - 1)
            slope += 2 * equal_weight * np.bincount(feature, sign * np.repeat(change, np.diff(start)), size + 1)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])
