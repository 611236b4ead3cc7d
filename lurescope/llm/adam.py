"""Adam optimiser for small models fitted on bounded samples."""

import numpy as np

MOMENTUM, DECAY, EPSILON = 0.9, 0.999, 1e-8


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray):
        self.parameters, self.steps = parameters, 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Perform one optimisation step, given a gradient for each parameter array."""
        self.steps += 1
        learning_rate *= (1 - DECAY**self.steps) ** 0.5 / (1 - MOMENTUM**self.steps)
        for param, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - DECAY) * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
