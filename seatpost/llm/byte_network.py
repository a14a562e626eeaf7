"""A small convolutional network that classifies fixed-length windows of bytes, in NumPy."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from seatpost.llm.arrays import (
    Texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Inference batch size, small enough to keep the activations in the CPU cache.
_WINDOWS_PER_STEP = 32


@dataclass(frozen=True)
class Architecture:
    """Network shape: ``filters`` filters per kernel width, applied at ``positions`` offsets."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    embedding: int = 8
    positions: int = 64

    @property
    def window_bytes(self) -> int:
        """Window size, including the overlap the widest filter needs at the last position."""
        return self.positions + max(self.widths) - 1

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return padded windows covering all texts and each text's offset into them."""
        offsets = lengths_to_offsets(-(-np.diff(texts.offsets) // self.positions))
        text_idx = offsets_to_parent_indices(offsets)
        starts = texts.offsets[text_idx] + self.positions * concat_ranges(
            0, np.diff(offsets)
        )
        data = np.frombuffer(texts.data + bytes(self.window_bytes), np.uint8)
        windows = sliding_window_view(data, self.window_bytes)[starts]
        return _truncate_windows(windows, texts.offsets[text_idx + 1] - starts), offsets


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    short_rows = np.flatnonzero(lengths < windows.shape[1])
    padding_mask = np.arange(windows.shape[1]) >= lengths[short_rows, None]
    windows[short_rows] = np.where(padding_mask, np.uint8(PADDING), windows[short_rows])
    return windows


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling, ReLU and a softmax layer.

    All filters share one weight matrix, with narrower filters zero-padded to the maximum width,
    so the whole convolution is a single matrix multiplication.
    """

    def __init__(self, shape: Architecture, classes: int, seed: int = 0):
        self.shape = shape
        self._random = np.random.default_rng(seed)
        fan_in = np.repeat(shape.widths, shape.filters) * shape.embedding
        self._mask = np.arange(fan_in.max())[:, None] < fan_in
        normal = self._random.standard_normal
        weights = {
            "embedding": normal((256, shape.embedding)),
            "filters": normal(self._mask.shape) * self._mask / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": normal((len(fan_in), classes)) / len(fan_in),
            "output_bias": np.zeros(classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by (position, window)."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._mask), axis=1)[
            :, :: self.shape.embedding
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        activations = patches.reshape(-1, len(self._mask)) @ self.weights["filters"]
        return patches, activations.reshape(self.shape.positions, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        return hidden, log_softmax(
            hidden @ self.weights["output"] + self.weights["output_bias"]
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class log-probabilities for each window."""
        pooled = np.empty(
            (len(windows), self._mask.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, classes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        hidden, log_probabilities = self._classify(activations.max(axis=0))
        d_logits = np.exp(log_probabilities)
        d_logits[rows[:, 0], classes] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.weights["output"].T) * (hidden > 0)

        patch_bytes = sliding_window_view(windows, max(self.shape.widths), axis=1)[
            rows, max_idx
        ]
        d_patches = d_pooled[:, :, None] * self.weights["filters"].T
        d_embedding = [
            np.bincount(patch_bytes.ravel(), d_dimension, 256)
            for d_dimension in d_patches.reshape(-1, self.shape.embedding).T
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1),
            "filters": np.einsum("wfi,wf->if", patches[max_idx, rows], d_pooled)
            * self._mask,
            "filter_bias": d_pooled.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def train(
        self, windows: np.ndarray, classes: np.ndarray, steps: int, batch_size: int = 64
    ) -> "ByteNetwork":
        """Train with Adam and linear learning rate decay.

        Windows are randomly truncated so that the model also handles short texts.
        """
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            idx = self._random.integers(len(windows), size=batch_size)
            lengths = self._random.integers(4, 3 * self.shape.window_bytes, batch_size)
            lr = (
                0.02
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(
                _truncate_windows(windows[idx], lengths), classes[idx]
            )
            for name, gradient in gradients.items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return self
