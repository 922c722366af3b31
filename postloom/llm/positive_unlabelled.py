"""Train a linear classifier with positive-unlabelled (PU) learning, without negative labels.

The negative-class risk is estimated as the risk on unlabelled examples minus the expected
contribution of the positives among them, given the class prior. A flexible model can drive this
estimate below zero by overfitting the labelled positives. The non-negative estimator (nnPU, Kiryo
et al., 2017) prevents this by taking a gradient ascent step on the estimate when it is negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from postloom.llm.batches import sum_segments

N_STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 3e-5


@dataclass(frozen=True)
class Examples:
    """Binary CSR features (indices ``columns``, row offsets ``bounds``) plus ``dense`` features."""

    columns: np.ndarray
    bounds: np.ndarray
    dense: np.ndarray
    n_columns: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's logit. Sparse feature weights come first in ``weights``."""
        sparse_logits = sum_segments(weights[self.columns], self.bounds)
        return sparse_logits + self.dense @ weights[self.n_columns :]

    def gradient(self, logit_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the per-example logits to the weights."""
        sparse_grads = np.bincount(
            self.columns, np.repeat(logit_grads, np.diff(self.bounds)), self.n_columns
        )
        return np.append(sparse_grads, logit_grads @ self.dense)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit(
    examples: Examples, is_positive: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimize the non-negative logistic risk with Adam and return the weights.

    Unlabelled examples are assumed to be sampled from the full population, including positives.
    """
    positive_loss_weights = prior * is_positive / is_positive.sum()
    negative_loss_weights = is_unlabelled / is_unlabelled.sum() - positive_loss_weights
    weights = np.zeros(examples.n_columns + examples.dense.shape[1])
    decay = (np.arange(len(weights)) < examples.n_columns) * WEIGHT_DECAY
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, N_STEPS + 1):
        logits = examples.margins(weights)
        probabilities = sigmoid(logits)
        if negative_loss_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = (
                positive_loss_weights * (probabilities - 1)
                + negative_loss_weights * probabilities
            )
        else:
            logit_grads = -negative_loss_weights * probabilities
        gradient = examples.gradient(logit_grads) + decay * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights -= LEARNING_RATE * (1 - (step - 1) / N_STEPS) * update
    return weights
