"""Hashed character n-gram features and small linear models for text classifiers."""

from __future__ import annotations

import numpy as np

#: Odd multipliers that spread the characters of an n-gram over the table.
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def ngram_profile(text: str, dims: int, lower: bool = True) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams, over the whole text (length 1, or all 0)."""
    codes = np.frombuffer((text.lower() if lower else text).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    a, b, c = codes[:-2] * MULTIPLIERS[0], codes[1:-1] * MULTIPLIERS[1], codes[2:] * MULTIPLIERS[2]
    hashed = a + b + c
    hashed ^= hashed >> np.uint32(15)
    counts = np.bincount(hashed % np.uint32(dims), minlength=dims)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def linear_svm(x: np.ndarray, positive: np.ndarray, c: float = 10.0, epochs: int = 40) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine, by dual coordinate descent.

    Passes over the rows in a fixed random order, so equal input gives an equal model.
    """
    rows = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    norms = (rows ** 2).sum(axis=1) + 0.5 / c
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = y[i] * (rows[i] @ weights) - 1 + alpha[i] * 0.5 / c
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * rows[i]
                largest = max(largest, abs(new - alpha[i]))
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights


def logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (bias last) of a logistic regression, by accelerated gradient steps."""
    rows = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    rate = 4.0 / max(1e-9, np.linalg.norm(rows, 2) ** 2 / len(rows) + 4 * ridge)
    weights = ahead = np.zeros(rows.shape[1])
    for step in range(1, steps + 1):
        gradient = rows.T @ (sigmoid(rows @ ahead) - target) / len(rows) + ridge * ahead
        new = ahead - rate * gradient
        ahead, weights = new + (new - weights) * (step - 1) / (step + 2), new
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]
