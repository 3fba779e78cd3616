"""Follow-the-regularised-leader training of sparse logistic models."""

from __future__ import annotations

import numpy as np

#: A sparse vector: feature numbers and their values.
Sparse = tuple[np.ndarray, np.ndarray]


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, or the logistic function of a single column."""
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(examples: list[Sparse], targets: np.ndarray, features: int, rate: float = 0.5, l1: float = 0.0,
          l2: float = 0.0, epochs: int = 3) -> np.ndarray:
    """Weights (``features`` x columns of ``targets``) after FTRL-proximal updates,
    one per example. One target column trains a binary model, more a multinomial one.
    ``l1`` and ``l2`` are the elastic-net penalties; ``l1`` keeps weights at zero."""
    sums = np.zeros((features, targets.shape[1]))
    squares = np.zeros_like(sums)

    def weights(rows) -> np.ndarray:
        z = sums[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[rows])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            rows, values = examples[k]
            now = weights(rows)
            gradient = values[:, None] * (probabilities(values @ now) - targets[k])
            more = squares[rows] + gradient ** 2
            sums[rows] += gradient - (np.sqrt(more) - np.sqrt(squares[rows])) / rate * now
            squares[rows] = more
    return weights(slice(None)).astype(np.float32)
