"""The arithmetic of sparse multinomial logistic regression, for one task's examples."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

TEMPERATURES = np.geomspace(0.02, 20, 121)
# Losses are whole numbers of this unit, so that their sum is the same in any order.
LOSS_UNIT = 1e-6


@dataclass(frozen=True)
class SparseMatrices:
    """Matrices of one ``shape`` that are 0 but for the same ``cells``, numbered row by row.

    The last axis of ``values`` goes with the cells, and any before it with the matrices.
    """

    shape: tuple[int, int]
    cells: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        """The matrices written out."""
        stacked = self.values.shape[:-1]
        flat = np.zeros((*stacked, self.shape[0] * self.shape[1]), np.float32)
        flat[..., self.cells] = self.values
        return flat.reshape(*stacked, *self.shape)


@dataclass(frozen=True)
class Ftrl:
    """Proximal follow-the-regularised-leader with an elastic net (McMahan and others, 2013).

    Per weight, ``pull`` sums the gradients less the proximal terms and ``squares`` their squares.
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The minimiser in closed form, which is exactly 0 wherever the pull is within ``l1``."""
        excess = np.clip(pull, -self.l1, self.l1) - pull
        return excess / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2)

    def learn(
        self,
        pull: np.ndarray,
        squares: np.ndarray,
        examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
    ) -> None:
        """Update the state in place from distinct features, their values and a class each."""
        for features, values, label in examples:
            before = squares[features]
            weights = self.weights(pull[features], before)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            after = before + gradient * gradient
            pull[features] += (
                gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
            )
            squares[features] = after


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def temperature_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The log loss of these examples at each of the ``TEMPERATURES``, in ``LOSS_UNIT``."""

    def loss(temperature: float) -> int:
        right = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return np.rint(-np.log(right + 1e-300) / LOSS_UNIT).astype(np.int64).sum()

    return np.array(list(map(loss, TEMPERATURES)))


def select_temperature(losses: np.ndarray) -> float:
    """The divisor of the logits with the least loss on examples that training did not see.

    A weak prior around 1 keeps a sample without a single error from asking for infinite
    confidence, and decides where there are no losses at all.
    """
    if not len(losses):
        return 1.0
    return float(
        TEMPERATURES[np.argmin(np.log(TEMPERATURES) ** 2 / 2 + losses * LOSS_UNIT)]
    )
