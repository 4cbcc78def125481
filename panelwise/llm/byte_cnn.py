"""A small NumPy CNN for classifying fixed-length byte windows (based on Kim 2014).

Bytes are one-hot encoded, so a filter is a lookup table with one weight per offset and byte, and
convolution is a sum of table rows. Each feature map goes through ReLU and max pooling over the
window, and a softmax layer classifies the pooled features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelwise.llm.arrays import concat_ranges

# Pads a window past the end of its text.
PAD_SYMBOL = 256
# Convolution batch size, small enough to keep the feature maps in the CPU cache.
WINDOWS_PER_BATCH = 64


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return one row per byte range, padded to `size` symbols."""
    windows = np.full((len(starts), size), PAD_SYMBOL, np.int16)
    windows[np.arange(size) < lengths[:, None]] = data[concat_ranges(starts, lengths)]
    return windows


@dataclass
class ByteCnn:
    """A byte-level CNN. `banks` has one array per filter width, shaped (width, symbols, filters)."""

    banks: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(
        cls,
        widths: Sequence[int],
        n_filters: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> Self:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = [init_weights(width, PAD_SYMBOL + 1, n_filters) for width in widths]
        return cls(
            banks,
            init_weights(len(widths) * n_filters, n_classes),
            np.zeros(n_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.banks, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = [feature_map.max(axis=0) for feature_map in self._convolve(windows)]
        return self._classify(np.maximum(np.hstack(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of `parameters`."""
        feature_maps = self._convolve(windows)
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._classify(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            # Max pooling backpropagates only to the bytes at each filter's maximum activation.
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(pooled_grad.shape[1])
            for offset, table in enumerate(bank_grad):
                np.add.at(
                    table,
                    (np.take_along_axis(windows, max_positions + offset, 1), filters),
                    pooled_grad,
                )
        return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        learning_rate: float = 0.02,
    ) -> None:
        """Fit with Adam and learning rate decay, truncating half the windows to mimic short texts."""
        size = windows.shape[1]
        first_moments = [np.zeros_like(param) for param in self.parameters]
        second_moments = [np.zeros_like(param) for param in self.parameters]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=WINDOWS_PER_BATCH)
            lengths = 2 * (size / 2) ** rng.uniform(0, 2, (WINDOWS_PER_BATCH, 1))
            batch = np.where(
                np.arange(size) < lengths, windows[batch_indices], PAD_SYMBOL
            )
            step_size = (
                learning_rate
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(batch, labels[batch_indices])
            for param, grad, m, v in zip(
                self.parameters, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return each filter bank's feature map, shaped (positions, windows, filters)."""
        symbols = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for bank in self.banks:
            n_positions = len(symbols) - len(bank) + 1
            feature_map = bank[0].take(symbols[:n_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    symbols[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        # Use double precision so that a window's result does not depend on the rest of its batch.
        logits = pooled.astype(np.float64) @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
