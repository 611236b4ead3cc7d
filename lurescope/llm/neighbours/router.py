"""A small classifier that generalizes a sample's partitioning to the whole vector space."""

from dataclasses import dataclass

import numpy as np

from lurescope.llm.adam import Adam

HIDDEN_UNITS = 256
BATCH_ROWS = 256
EPOCHS = 20
MIN_STEPS = 300
LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the normalized inputs, hidden activations and logits."""
        inputs = np.clip((vectors - self.centre) / self.scale, -1e6, 1e6).astype(
            np.float32
        )
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, activations, activations @ self.output + self.output_bias

    def costs(self, vectors: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each partition for each vector."""
        logits = self.layers(vectors.reshape(-1, len(self.centre)))[2].astype(
            np.float64
        )
        costs = logits.max(axis=1, keepdims=True) - logits
        return costs + np.log(np.exp(-costs).sum(axis=1, keepdims=True))


def train_router(
    vectors: np.ndarray,
    neighbour_labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router with cross-entropy loss, using neighbour label distributions as soft targets."""

    def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
        weights = rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5
        return [weights, np.zeros(fan_out, np.float32)]

    centre = vectors.mean(axis=0)
    params = [
        *init_layer(vectors.shape[1], HIDDEN_UNITS),
        *init_layer(HIDDEN_UNITS, n_partitions),
    ]
    router = Router(centre, (vectors - centre).std() or 1.0, *params)
    optimiser = Adam(*params)
    n_steps = max(MIN_STEPS, EPOCHS * len(vectors) // BATCH_ROWS)
    for step in range(n_steps):
        batch_indices = rng.integers(len(vectors), size=BATCH_ROWS)
        inputs, activations, logits = router.layers(vectors[batch_indices])
        grad_logits = np.exp(
            np.maximum(logits - logits.max(axis=1, keepdims=True), -30)
        )
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        for labels in neighbour_labels[batch_indices].T:
            grad_logits[np.arange(BATCH_ROWS), labels] -= 1 / neighbour_labels.shape[1]
        grad_hidden = grad_logits @ router.output.T * (activations > 0)
        gradients = (
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(axis=0),
        )
        optimiser.step(LEARNING_RATE * (1 - step / n_steps), *gradients)
    return router
