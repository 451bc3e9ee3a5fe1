"""Sparse multinomial logistic regression by the follow-the-regularised-leader method.

Rows are pairs of numpy arrays: feature numbers and their values. Training runs on a
bounded sample where the job is planned; the weights travel with the scoring job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Row = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class Linear:
    weights: np.ndarray  # features x classes
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, row: Row) -> np.ndarray:
        index, value = row
        return (self.bias + value @ self.weights[index]) / self.temperature

    def chances(self, row: Row) -> np.ndarray:
        return softmax(self.logits(row))

    def calibrate(self, rows: list[Row], labels: np.ndarray) -> None:
        """Divide logits by the temperature under which held-out labels are most likely."""
        if len(rows) == 0:
            return
        logits, at = np.array([self.logits(row) for row in rows]), np.arange(len(rows))
        steps = np.geomspace(0.05, 20, 120)
        losses = [-np.log(softmax(logits / t)[at, labels] + 1e-12).sum() for t in steps]
        self.temperature *= float(steps[int(np.argmin(losses))])


def fit(rows: list[Row], labels: np.ndarray, features: int, classes: int, epochs: int = 5, rate: float = 0.5,
        l1: float = 0.1, l2: float = 1e-3, seed: int = 0) -> Linear:
    """Elastic-net weights; ``l1`` keeps weights of rare or useless features at exactly zero."""
    z, n = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(seed)
    rows = [(np.append(index, features), np.append(value, 1.0)) for index, value in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, value = rows[i]
            zi, ni = z[index], n[index]
            weights = solved(zi, ni)
            error = softmax(value @ weights)
            error[labels[i]] -= 1
            gradient = value[:, None] * error
            more = ni + gradient * gradient
            z[index] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / rate * weights
            n[index] = more
    weights = solved(z, n)
    return Linear(weights[:-1], weights[-1])
