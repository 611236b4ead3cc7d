"""Fit a linear classifier with the non-negative positive-unlabelled risk (Kiryo et al., 2017).

Unlabelled text is a mixture containing positives at the class prior p. The loss on negatives can
therefore be estimated without labelled negatives, and the total risk is

    p * loss(positives as positive) + max(0, loss(unlabelled as negative)
                                             - p * loss(positives as negative)).

Without the `max`, a model could push the estimate below zero by overfitting the positives. When the
term inside it is negative, the step does gradient ascent on that term instead of descent on the risk.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from lurescope.llm.adam import Adam

STEPS, LEARNING_RATE = 1000, 0.2


class Examples(NamedTuple):
    """A sparse feature matrix with `size` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each row's log-odds under a linear model."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + bias
        )

    def flagging(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the sum of predicted probabilities, followed by its bias and weight gradients.

        These sums are sufficient to compute the risk and are additive across partitions.
        """
        probabilities = sigmoid(self.margins(weights, bias))
        margin_grads = probabilities * (1 - probabilities)
        weight_grads = np.bincount(
            self.columns, self.values * margin_grads[self.rows], len(weights)
        )
        return np.concatenate([[probabilities.sum(), margin_grads.sum()], weight_grads])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def compute_risk_and_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the risk and the update gradient, given each sample's mean `Examples.flagging` output.

    Uses sigmoid loss, the probability assigned to the wrong class. Because it is bounded, the model
    can ignore a mislabelled example, whereas log loss would bias it toward false positives.
    """
    positive_risk = prior * (1 - positive[0])
    negative = unlabelled - prior * positive
    if negative[0] < 0:
        return positive_risk, -negative[1:]
    return positive_risk + negative[0], negative[1:] - prior * positive[1:]


def fit_weights(
    compute_mean_stats: Callable[[np.ndarray, float], np.ndarray],
    n_features: int,
    prior: float,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the risk plus an L1 term scaled by `penalty`.

    `compute_mean_stats` returns the mean `Examples.flagging` output: one row for the positives and
    one for the unlabelled texts. Weights are constrained to be non-negative so that harmless words
    cannot offset toxic ones.
    """
    weights = np.zeros(n_features)
    bias = np.array([np.log(prior / (1 - prior))])
    optimiser = Adam(weights, bias)
    for step in range(STEPS):
        _, gradient = compute_risk_and_gradient(
            *compute_mean_stats(weights, bias[0]), prior
        )
        optimiser.step(
            LEARNING_RATE * (1 - step / STEPS), gradient[1:] + penalty, gradient[0]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
