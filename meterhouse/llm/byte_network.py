"""A small convolutional network over fixed-length byte windows (based on Kim, 2014).

Convolutions of several widths are followed by global max pooling and a softmax layer. Input bytes
are one-hot encoded, so each convolution reduces to a sum of table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Token ID that pads a window after the end of its text.
PADDING = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and Adam hyperparameters. ``filters`` is the filter count for each of the ``widths``."""

    window_bytes: int = 128
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters: int = 32
    epochs: int = 2
    min_steps: int = 200
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= min(self.widths) <= max(self.widths) <= self.window_bytes:
            raise ValueError("filter widths must be from 1 to window_bytes")


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN classifier over rows of padded bytes. Each of the ``kernels`` has shape (width, 257, filters)."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, config: TrainingConfig, rng: np.random.Generator
    ) -> ByteNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = [
            init_weights(width, PADDING + 1, config.filters) for width in config.widths
        ]
        return cls(
            kernels,
            init_weights(len(kernels) * config.filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities, one row per window."""
        inputs = _to_position_major(windows)
        return self._classify(
            [_convolve(kernel, inputs).max(axis=0) for kernel in self.kernels]
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of the ``parameters``.

        Max pooling routes each filter's gradient to the position of its highest activation.
        """
        inputs = _to_position_major(windows)
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        pooled = [feature_map.max(axis=0) for feature_map in feature_maps]
        features, logit_grads = self._classify(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        kernel_grads = []
        pooled_grads = np.split(
            (logit_grads @ self.weights.T) * (features > 0), len(self.kernels), axis=1
        )
        for kernel, feature_map, max_activation, pooled_grad in zip(
            self.kernels, feature_maps, pooled, pooled_grads
        ):
            kernel_grads.append(np.zeros_like(kernel))
            starts = (feature_map == max_activation).argmax(axis=0)
            filters = np.arange(kernel.shape[2])
            for shift, table_grad in enumerate(kernel_grads[-1]):
                np.add.at(
                    table_grad,
                    (np.take_along_axis(windows, starts + shift, axis=1), filters),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _classify(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, num_classes: int, config: TrainingConfig
) -> ByteNetwork:
    """Fit a network to labelled windows. About half of each batch is truncated so it also learns short texts."""
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(num_classes, config, rng)
    num_steps = (
        max(config.epochs * len(windows) // config.batch_size, config.min_steps)
        if num_classes > 1
        else 0
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter))
        for parameter in network.parameters
    ]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(windows), size=config.batch_size)
        lengths = rng.integers(
            max(config.widths), 2 * config.window_bytes, (config.batch_size, 1)
        )
        batch = np.where(
            np.arange(config.window_bytes) < lengths, windows[batch_indices], PADDING
        )
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(batch, labels[batch_indices])
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, np.intp)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return activations with shape (position, window, filter), so that pooling reduces over contiguous rows."""
    output_length = len(inputs) - len(kernel) + 1
    activations = kernel[0].take(inputs[:output_length], axis=0)
    for shift in range(1, len(kernel)):
        activations += kernel[shift].take(inputs[shift : shift + output_length], axis=0)
    return activations
