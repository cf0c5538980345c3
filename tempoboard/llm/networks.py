"""Numerical utilities shared by the two neural classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

Weights = dict[str, np.ndarray]


class Classifier(Protocol):
    """A trained binary text classifier."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must not be null."""


class TrainingExamples(NamedTuple):
    """Texts with binary labels, and the prior log odds of label 1 in the data they came from.

    Training uses balanced classes, so a network adds the prior log odds afterwards.
    """

    texts: pa.Array
    labels: np.ndarray
    log_odds: float = 0.0


def balanced_batches(
    labels: np.ndarray, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield class-balanced batches of example indices, or nothing if there are no examples."""
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(steps if class_indices else 0):
        yield np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )


class Adam:
    """The Adam optimizer, with a learning rate that decays linearly to zero."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to the weights in place."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            denominator = np.sqrt(self._square[name] / (1 - 0.99**self._done)) + 1e-6
            self._weights[name] -= (
                learning_rate * self._mean[name] / (1 - 0.9**self._done) / denominator
            )


def init_random_weights(
    rng: np.random.Generator, scale: float, *shape: int
) -> np.ndarray:
    """Return normally distributed initial weights."""
    return rng.normal(0, scale, shape).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ConstantClassifier:
    """A fallback that predicts a constant probability when the training data lacks a class."""

    probability: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.probability)
