"""A small convolutional classifier for byte windows, based on Kim (2014).

The architecture is a byte embedding, 1D convolutions of several widths, global max pooling and a
softmax output layer.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WIDTHS = (1, 2, 3, 5)
BATCH_SIZE = 64
_MAX_WIDTH = max(WIDTHS)
_EMBEDDING_DIM = 8
_CHUNK_BYTES = 8192


class ByteConvNet(NamedTuple):
    """Network weights. Narrow filters are zero-padded so one matrix multiply applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        chunk_size = max(1, _CHUNK_BYTES // windows.shape[1])
        pooled = np.empty((len(windows), len(self.filters)), np.float32)
        for start in range(0, len(windows), chunk_size):
            chunk = slice(start, start + chunk_size)
            pooled[chunk] = self._convolve(_pad_windows(windows[chunk]))[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteConvNet":
        """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
        padded = _pad_windows(windows)
        rows = np.arange(len(windows))
        patches, activations = self._convolve(padded)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling propagates the gradient only to the patch with the highest activation.
        max_positions = activations.argmax(axis=0)
        grad_filters = np.einsum(
            "nf,nfp->fp", grad_pooled, patches[max_positions, rows[:, None]]
        )
        byte_ids = padded[
            rows[:, None, None], max_positions[:, :, None] + np.arange(_MAX_WIDTH)
        ].ravel()
        grad_bytes = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [np.bincount(byte_ids, column, 256) for column in grad_bytes.T], axis=1
        )
        grad_filters *= _width_mask(len(grad_filters))
        return ByteConvNet(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by (position, window)."""
        embedded = self.embedding.take(padded, axis=0).reshape(len(padded), -1)
        views = sliding_window_view(embedded, _MAX_WIDTH * _EMBEDDING_DIM, axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        patches = np.ascontiguousarray(views.swapaxes(0, 1))
        activations = patches.reshape(-1, patches.shape[2]) @ self.filters.T
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_convnet(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    filters_per_width: int,
    steps: int,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = 0.02,
) -> ByteConvNet:
    """Train a network with Adam and linear learning rate decay, using a fixed random seed."""
    rng = np.random.default_rng(0)
    n_filters = filters_per_width * len(WIDTHS)
    n_classes = int(labels.max()) + 1

    def init_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = ByteConvNet(
        init_normal(0.3, 256, _EMBEDDING_DIM),
        init_normal(0.2, n_filters, _MAX_WIDTH * _EMBEDDING_DIM)
        * _width_mask(n_filters),
        init_normal(0, n_filters),
        init_normal(0.1, n_filters, n_classes),
        init_normal(0, n_classes),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.concatenate(
        (windows, np.zeros((len(windows), _MAX_WIDTH - 1), np.uint8)), axis=1
    )


def _width_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(WIDTHS, n_filters // len(WIDTHS))
    return np.arange(_MAX_WIDTH * _EMBEDDING_DIM) < widths[:, None] * _EMBEDDING_DIM
