"""One-versus-one linear support vector machines, for samples of bounded size."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np


def fit_machine(features: np.ndarray, positive: np.ndarray, regularisation: float = 1e-3, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the mean squared hinge loss plus ``regularisation`` times the squared weights.

    Only rows inside the margin matter to the solution; each round solves for the
    present ones, and the rows soon stay the same.  Both kinds weigh equally.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    side = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    ridge = np.full(rows.shape[1], regularisation)
    ridge[-1] = 1e-9

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.maximum(0, 1 - side * (rows @ w)) ** 2 + ridge @ w**2)

    w, before = np.zeros(rows.shape[1]), None
    for _ in range(rounds):
        inside = side * (rows @ w) < 1
        if before is not None and (inside == before).all():
            break
        own = rows[inside] * weight[inside, None]
        step = np.linalg.solve(rows[inside].T @ own + np.diag(ridge), own.T @ side[inside]) - w
        size, now = 1.0, loss(w)
        while size > 1e-3 and loss(w + size * step) > now:
            size /= 2
        w, before = w + size * step, inside
    return w[:-1], float(w[-1])


class Machines(NamedTuple):
    """Weights and offset of a machine per pair of classes; positive values vote for the second."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def votes(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class per row, and a confidence between 0 and 1."""
        if not self.pairs:
            return np.zeros(len(features), int), np.ones(len(features))
        support = np.zeros((len(features), len(self.classes)))
        chance = 1 / (1 + np.exp(-np.clip(4 * (features @ self.weights + self.offsets), -50, 50)))
        for k, (a, b) in enumerate(self.pairs):
            support[:, a] += 1 - chance[:, k]
            support[:, b] += chance[:, k]
        return support.argmax(axis=1), support.max(axis=1) / (len(self.classes) - 1)


def fit_machines(features: np.ndarray, labels: np.ndarray, classes: list[str]) -> Machines:
    """A machine for each pair of ``classes``, learned from the rows of those two."""
    pairs = list(combinations(range(len(classes)), 2))
    found = []
    for a, b in pairs:
        own = (labels == classes[a]) | (labels == classes[b])
        found.append(fit_machine(features[own], labels[own] == classes[b]))
    weights = np.stack([w for w, _ in found], axis=1) if found else np.zeros((features.shape[1], 0))
    return Machines(classes, pairs, weights, np.array([b for _, b in found]))
