"""A character-level convolutional network that classifies a candidate secret using its context.

Characters have separate embeddings inside and outside the candidate and pass through one convolution. Global max
pooling detects cues such as a key name or prefix; mean pooling over the candidate captures overall properties such as
randomness. A hidden layer combines both. Long candidates are split into overlapping tiles rather than truncated, and
are scored by their highest tile logit.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courtside.llm.learning import Adam, Weights, init_random_weights, sigmoid
from courtside.llm.secret_candidates import CONTEXT_AFTER, CONTEXT_BEFORE

# The text before a candidate, the candidate, and the text after it.
ValueWithContext = tuple[str, str, str]

_TILE_SIZE = 64
_INPUT_WIDTH = CONTEXT_BEFORE + _TILE_SIZE + CONTEXT_AFTER
# Code 0 is padding, and all non-ASCII characters map to the last code.
_ALPHABET_SIZE = 128
_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_BATCH, _LEARNING_RATE = 64, 0.015


def train_network(
    examples: Sequence[ValueWithContext], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": init_random_weights(rng, 0.5, 2 * _ALPHABET_SIZE, _EMBEDDING),
        "filters": init_random_weights(
            rng, (_KERNEL * _EMBEDDING) ** -0.5, _KERNEL * _EMBEDDING, _FILTERS
        ),
        "filter_bias": np.zeros(_FILTERS, np.float32),
        "hidden": init_random_weights(rng, _FILTERS**-0.5, 2 * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": init_random_weights(rng, _HIDDEN**-0.5, _HIDDEN),
    }
    example_indices, codes = map(np.concatenate, zip(*_iter_tile_batches(examples)))
    optimiser = Adam(weights)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist():
        batch = rng.integers(len(codes), size=_BATCH)
        optimiser.step(
            ForwardPass(weights, codes[batch]).gradients(
                labels[example_indices[batch]]
            ),
            learning_rate,
        )
    return weights


def predict_logits(
    weights: Weights, examples: Sequence[ValueWithContext]
) -> np.ndarray:
    logits = np.full(len(examples), -np.inf)
    for example_indices, codes in _iter_tile_batches(examples):
        np.maximum.at(logits, example_indices, ForwardPass(weights, codes).logits)
    return logits


class ForwardPass:
    """The forward pass over tiles of character codes."""

    def __init__(self, weights: Weights, codes: np.ndarray) -> None:
        self._weights, self._codes = weights, codes
        patches = weights["embedding"].take(
            sliding_window_view(codes, _KERNEL, axis=1), axis=0
        )
        self._patches = patches.reshape(len(codes), -1, _KERNEL * _EMBEDDING)
        self._responses = np.maximum(
            self._patches @ weights["filters"] + weights["filter_bias"], 0
        )
        candidate_mask = (
            codes[:, _KERNEL // 2 : -(_KERNEL // 2)] >= _ALPHABET_SIZE
        ).astype(patches.dtype)
        self._shares = candidate_mask / np.maximum(
            candidate_mask.sum(axis=1, keepdims=True), 1
        )
        self._pooled = np.hstack(
            [
                self._responses.max(axis=1),
                (self._shares[:, None] @ self._responses)[:, 0],
            ]
        )
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean logistic loss with respect to the weights."""
        weights, (n_tiles, n_patches, _) = self._weights, self._patches.shape
        grad_logits = (sigmoid(self.logits) - labels) / n_tiles
        grad_hidden = np.outer(grad_logits, weights["output"]) * (self._hidden > 0)
        grad_max, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
        grad_responses = self._shares[:, :, None] * grad_mean[:, None]
        grad_responses[
            np.arange(n_tiles)[:, None],
            self._responses.argmax(axis=1),
            np.arange(_FILTERS),
        ] += grad_max
        grad_responses = (grad_responses * (self._responses > 0)).reshape(-1, _FILTERS)

        grad_patches = (weights["filters"] @ grad_responses.T).reshape(
            _KERNEL, _EMBEDDING, n_tiles, n_patches
        )
        grad_chars = np.zeros((_EMBEDDING, *self._codes.shape), grad_patches.dtype)
        for shift in range(_KERNEL):
            grad_chars[:, :, shift : shift + n_patches] += grad_patches[shift]
        grad_embedding = [
            np.bincount(self._codes.ravel(), channel.ravel(), 2 * _ALPHABET_SIZE)
            for channel in grad_chars
        ]
        return {
            "embedding": np.column_stack(grad_embedding),
            "filters": self._patches.reshape(len(grad_responses), -1).T
            @ grad_responses,
            "filter_bias": grad_responses.sum(axis=0),
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ self._hidden,
        }


def _iter_tile_batches(
    examples: Sequence[ValueWithContext],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (example indices, character codes) for batches of up to 256 tiles."""
    tiles = (
        (
            example_index,
            before[-CONTEXT_BEFORE:],
            value[start : start + _TILE_SIZE],
            after[:CONTEXT_AFTER],
        )
        for example_index, (before, value, after) in enumerate(examples)
        for start in [
            *range(0, len(value) - _TILE_SIZE, _TILE_SIZE - _KERNEL),
            max(len(value) - _TILE_SIZE, 0),
        ]
    )
    while batch := list(islice(tiles, 256)):
        rows = (
            before.rjust(CONTEXT_BEFORE, "\0") + value + after
            for _, before, value, after in batch
        )
        code_points = np.frombuffer(
            "".join(row.ljust(_INPUT_WIDTH, "\0") for row in rows).encode("utf-32-le"),
            np.uint32,
        )
        codes = (
            np.minimum(code_points, _ALPHABET_SIZE - 1)
            .astype(np.uint8)
            .reshape(-1, _INPUT_WIDTH)
        )
        lengths = np.array([len(value) for _, _, value, _ in batch])
        codes[:, CONTEXT_BEFORE:][
            np.arange(_INPUT_WIDTH - CONTEXT_BEFORE) < lengths[:, None]
        ] += _ALPHABET_SIZE
        yield np.array([tile[0] for tile in batch]), codes
