"""Helpers shared by all classifiers, which output log-odds margins and minimise log loss."""

import numpy as np


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the log loss per row, avoiding overflow for large margins."""
    return np.logaddexp(0, margins) - labels * margins
