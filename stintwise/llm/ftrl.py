"""Multinomial logistic regression using FTRL-Proximal with an elastic-net penalty (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np

from stintwise.llm.sparse import Csr


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimiser state holds the sums of gradients and squared gradients per feature and class.

    Attributes:
        rate: Scales the per-coordinate learning rate, which decays as squared gradients accumulate.
        smoothing: Keeps the initial learning rate finite.
        l1: L1 penalty. A weight is exactly zero until the magnitude of its gradient sum exceeds this value.
        l2: L2 penalty, which shrinks the non-zero weights.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective over the accumulated gradients."""
        grad_sums, squared_sums = state
        thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, vectors: Csr, labels: np.ndarray) -> None:
        """Update `state` in place, one row at a time. Each update affects only the features present in that row."""
        for start, end, label in zip(vectors.bounds, vectors.bounds[1:], labels):
            features = vectors.columns[start:end]
            values = vectors.values[start:end]
            sums = state[:, features]
            weights = self.weights(sums)
            logits = values @ weights
            errors = np.exp(logits - np.logaddexp.reduce(logits))
            errors[label] -= 1
            gradients = np.outer(values, errors)
            squared_sums = sums[1] + gradients * gradients
            state[0, features] = (
                sums[0]
                + gradients
                - (np.sqrt(squared_sums) - np.sqrt(sums[1])) / self.rate * weights
            )
            state[1, features] = squared_sums
