"""Gradient-based optimizer for the models trained in NumPy."""

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._epsilon = epsilon
        self._steps = 0

    def step(
        self, gradients: Sequence[np.ndarray], learning_rates: Sequence[float]
    ) -> None:
        """Apply one update. Each parameter's step size is roughly bounded by its learning rate."""
        self._steps += 1
        bias_correction1 = 1 - _MOMENTUM**self._steps
        bias_correction2 = 1 - _MEMORY**self._steps
        for (param, m, v), grad, lr in zip(self._state, gradients, learning_rates):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _MEMORY) * (grad * grad - v)
            param -= (
                lr
                / bias_correction1
                * m
                / (np.sqrt(v / bias_correction2) + self._epsilon)
            )
