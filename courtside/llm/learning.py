"""Shared activation functions, weight initialisation and optimiser for the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = 0.5 * values
    np.tanh(result, out=result)
    result += 1
    result *= 0.5
    return result


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def init_random_weights(
    rng: np.random.Generator, scale: float, *shape: int
) -> np.ndarray:
    return rng.standard_normal(shape, np.float32) * np.float32(scale)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
