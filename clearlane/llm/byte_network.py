"""A small convolutional network that classifies byte windows.

The architecture is a byte embedding, 1D convolutions of several widths, global max pooling with ReLU,
and a softmax output layer.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clearlane.llm.batches import LOWERCASE_TABLE, sizes_to_offsets

FILTER_WIDTHS = (2, 3, 5)
WINDOW_BYTES = 64
# Adjacent windows overlap so that n-grams spanning a window boundary are not missed.
RECEPTIVE_FIELD_BYTES = WINDOW_BYTES + max(FILTER_WIDTHS) - 1

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_PADDING_ID = 256
# Small enough for all intermediate arrays to fit in the CPU cache.
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one row of token ids per start offset: ASCII-lowercased bytes, padded past the end of the text."""
    positions = starts[:, None] + np.arange(RECEPTIVE_FIELD_BYTES)
    return np.where(
        positions < text_ends[:, None],
        LOWERCASE_TABLE[data.take(positions, mode="clip")],
        np.intp(_PADDING_ID),
    )


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each parameter, in field order."""
        token_ids, patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_embeddings = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        pooled_token_ids = token_ids[max_indices].ravel()
        return [
            np.stack(
                [
                    np.bincount(pooled_token_ids, column, _PADDING_ID + 1)
                    for column in grad_embeddings.T
                ],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches[max_indices], grad_pooled) * _filter_mask(),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, embedded patches and filter activations, each indexed by (position, window)."""
        token_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1).swapaxes(
            0, 1
        )
        patches = self.embedding.take(token_ids, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return token_ids, patches, activations.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes weights beyond each filter's width, as all share a matrix sized for the widest."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(max(FILTER_WIDTHS) * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on windows labelled 0, 1, ... using Adam with linear learning rate decay.

    Classes are sampled uniformly to offset class imbalance. About a third of each batch is randomly
    truncated, since the network would otherwise rarely see very short texts.
    """
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    n_classes = labels.max() + 1
    initial_params = (
        rng.normal(size=(_PADDING_ID + 1, _EMBEDDING_SIZE)) * 0.3,
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(size=(mask.shape[1], n_classes)) / np.sqrt(mask.shape[1]),
        np.zeros(n_classes),
    )
    params = [param.astype(np.float32) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    network = ByteNetwork(*params)
    indices_by_class = np.argsort(labels, kind="stable")
    class_offsets = sizes_to_offsets(np.bincount(labels))
    for step in range(1, steps + 1):
        sampled_classes = rng.integers(n_classes, size=_BATCH_SIZE)
        batch = indices_by_class[
            rng.integers(
                class_offsets[sampled_classes], class_offsets[sampled_classes + 1]
            )
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        length_mask = np.arange(RECEPTIVE_FIELD_BYTES) < rng.integers(
            3, 3 * WINDOW_BYTES, (_BATCH_SIZE, 1)
        )
        gradients = network.gradients(
            np.where(length_mask, windows[batch], _PADDING_ID), labels[batch]
        )
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
