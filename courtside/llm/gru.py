"""A gated recurrent network (GRU; Cho et al., 2014) over a stream of symbols, with a class-factored softmax.

With n classes of n symbols, symbol s is member `s % n` of class `s // n`, and its probability is
P(class) * P(member | class), so a step costs 2n logits instead of n * n. `END_SYMBOL` terminates a document and resets
the hidden state. A stream is split into a batch of sequences that are processed in parallel, one window of steps at a
time. The hidden state carries over between windows, but gradients do not (truncated backpropagation through time).

Arrays over a window are laid out as (step, feature, batch), which keeps every gate contiguous.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from courtside.llm.batches import find_run_offsets
from courtside.llm.learning import Adam, Weights, init_random_weights, sigmoid

END_SYMBOL = 0
BPTT_WINDOW = 16

_MAX_BATCH_SIZE = 800
_MIN_BATCH_SIZE = 16
_TARGET_UPDATES = 64
# Hidden states lie within [-1, 1], so these limits keep exp(logit) within the float32 range.
_LOGIT_LIMIT, _BIAS_LIMIT = 48, 30


def init_weights(frequencies: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialise the network to the unigram model of `frequencies`, a square array indexed by (class, member)."""
    rng = np.random.default_rng(seed)
    n_classes = len(frequencies)
    # The last feature of an output layer's input is always 1, so its weight is the bias.
    class_weights = np.zeros((hidden_size + 1, n_classes), "f")
    member_weights = np.zeros((n_classes, hidden_size + 1, n_classes), "f")
    class_weights[-1] = np.log(frequencies.sum(axis=1) / frequencies.sum())
    member_weights[:, -1] = np.log(frequencies / frequencies.sum(axis=1, keepdims=True))
    return {
        "embedding": init_random_weights(rng, 0.1, n_classes * n_classes, hidden_size),
        "input": init_random_weights(
            rng, hidden_size**-0.5, 3 * hidden_size, hidden_size
        ),
        "recurrent": init_random_weights(
            rng, 0.5 * hidden_size**-0.5, 3 * hidden_size, hidden_size
        ),
        # Spread the update gate biases over time scales from one word to a few dozen.
        "bias": np.concatenate(
            [np.linspace(-1, 3, hidden_size), np.zeros(2 * hidden_size)]
        ).astype("f")[:, None],
        "class": class_weights,
        "member": member_weights,
    }


def train(
    weights: Weights, optimiser: Adam, stream: np.ndarray, learning_rate: float
) -> None:
    """Train `weights` in place for one pass over a stream of complete documents, with one update per window."""
    batch_size = int(
        np.clip(
            len(stream) // (BPTT_WINDOW * _TARGET_UPDATES),
            _MIN_BATCH_SIZE,
            _MAX_BATCH_SIZE,
        )
    )
    for _, window in _forward_windows(
        weights, stream, np.linspace(0, len(stream), batch_size + 1).astype(np.int64)
    ):
        optimiser.step(window.gradients(), learning_rate)
        for layer in (weights["class"], weights["member"]):
            kernel = layer[..., :-1, :]
            biases = layer[..., -1, :]
            for params, limit in (
                (kernel, _LOGIT_LIMIT / kernel.shape[-2]),
                (biases, _BIAS_LIMIT),
            ):
                np.clip(params, -limit, limit, out=params)


def log_probabilities(weights: Weights, stream: np.ndarray) -> np.ndarray:
    """Return each symbol's natural log probability, conditioned on the preceding symbols in its document."""
    document_offsets = np.append(0, np.flatnonzero(stream == END_SYMBOL) + 1)
    sequence_offsets = document_offsets[
        np.searchsorted(
            document_offsets, np.linspace(0, len(stream), _MAX_BATCH_SIZE + 1)
        )
    ]
    log_probs = np.empty(len(stream), weights["class"].dtype)
    for positions, window in _forward_windows(weights, stream, sequence_offsets):
        log_probs[positions] = window.log_probabilities()
    return log_probs


def _forward_windows(
    weights: Weights, stream: np.ndarray, sequence_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, "Window"]]:
    """Run the forward pass window by window, yielding the stream positions of the targets and the window."""
    longest_first = np.argsort(-np.diff(sequence_offsets), kind="stable")
    starts = sequence_offsets[longest_first]
    lengths = np.diff(sequence_offsets)[longest_first]
    state = np.zeros(
        (weights["recurrent"].shape[1], len(starts)), weights["recurrent"].dtype
    )
    for window_start in range(0, lengths[0], BPTT_WINDOW):
        n_active = np.count_nonzero(lengths > window_start)
        steps = np.arange(window_start, window_start + BPTT_WINDOW)[:, None]
        positions = np.minimum(starts[:n_active] + steps, len(stream) - 1)
        # At position 0, the input index wraps around to the stream's last symbol, which is always END_SYMBOL.
        window = Window(
            weights,
            stream[positions - 1],
            stream[positions],
            steps < lengths[:n_active],
            state[:, :n_active],
        )
        state = window.last_state
        yield positions.ravel()[window.order], window


class Window:
    """The forward pass over `inputs` (step, batch) from `state`, predicting the `targets` selected by `mask`."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> None:
        self._weights, self._inputs = weights, inputs
        hidden_size = len(state)
        self._embedded = weights["embedding"].take(inputs, axis=0)
        self._continues = (inputs != END_SYMBOL).astype(state.dtype)
        features = np.ones((*inputs.shape, hidden_size + 1), state.dtype)
        self._steps = []
        for step, embedded in enumerate(self._embedded):
            input_proj = weights["input"] @ embedded.T + weights["bias"]
            prev_state = state * self._continues[step]
            recurrent_proj = weights["recurrent"] @ prev_state
            gates = sigmoid(
                input_proj[: 2 * hidden_size] + recurrent_proj[: 2 * hidden_size]
            )
            candidate = np.tanh(
                input_proj[2 * hidden_size :]
                + gates[hidden_size:] * recurrent_proj[2 * hidden_size :]
            )
            state = candidate + gates[:hidden_size] * (prev_state - candidate)
            features[step, :, :hidden_size] = state.T
            self._steps.append(
                (prev_state, recurrent_proj[2 * hidden_size :], gates, candidate)
            )
        self.last_state = state

        # Sort predictions by target class so that each class needs only one matrix product.
        positions = np.flatnonzero(mask)
        self.order = positions[np.argsort(targets.ravel()[positions], kind="stable")]
        self._features = features.reshape(-1, hidden_size + 1).take(self.order, axis=0)
        n_classes = len(weights["member"])
        classes, members = np.divmod(targets.ravel()[self.order], n_classes)
        self._groups = [
            (classes[start], slice(start, end))
            for start, end in pairwise(find_run_offsets(classes).tolist())
        ]
        self._odds = np.empty((2, len(positions), n_classes), state.dtype)
        np.matmul(self._features, weights["class"], out=self._odds[0])
        for class_id, rows in self._groups:
            np.dot(
                self._features[rows],
                weights["member"][class_id],
                out=self._odds[1, rows],
            )
        np.exp(self._odds, out=self._odds)
        self._totals = self._odds @ np.ones(n_classes, state.dtype)
        self._right = np.arange(2 * len(positions)) * n_classes + np.concatenate(
            [classes, members]
        )

    def log_probabilities(self) -> np.ndarray:
        return (
            np.log(self._odds.take(self._right).reshape(2, -1)) - np.log(self._totals)
        ).sum(axis=0)

    def gradients(self) -> Weights:
        """Return the gradients of the mean negative log-likelihood.

        This overwrites the cached forward pass, so the window cannot be reused.
        """
        weights, (n_steps, batch_size), hidden_size = (
            self._weights,
            self._inputs.shape,
            len(self.last_state),
        )
        grad_logits = np.multiply(
            self._odds, 1 / self._totals[..., None], out=self._odds
        )
        grad_logits.ravel()[self._right] -= 1
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        gradients["class"] = self._features.T @ grad_logits[0]
        grad_output = grad_logits[0] @ weights["class"][:-1].T
        member_kernels = weights["member"][:, :-1].transpose(0, 2, 1).copy()
        for class_id, rows in self._groups:
            np.dot(
                self._features[rows].T,
                grad_logits[1, rows],
                out=gradients["member"][class_id],
            )
            grad_output[rows] += np.dot(grad_logits[1, rows], member_kernels[class_id])
        grad_output_by_step = np.zeros(
            (n_steps, batch_size, hidden_size), grad_output.dtype
        )
        grad_output_by_step.reshape(-1, hidden_size)[self.order] = grad_output

        grad_embedded = np.empty((hidden_size, n_steps, batch_size))
        grad_state = np.zeros_like(self.last_state)
        grad_proj = np.empty((3 * hidden_size, batch_size), grad_output.dtype)
        batch_ones = np.ones((batch_size, 1), grad_proj.dtype)
        for step in reversed(range(n_steps)):
            prev_state, recurrent_proj, gates, candidate = self._steps[step]
            grad_state += grad_output_by_step[step].T
            grad_carry = grad_state * gates[:hidden_size]
            np.multiply(
                grad_state - grad_carry,
                1 - candidate * candidate,
                out=grad_proj[2 * hidden_size :],
            )
            np.multiply(grad_state, prev_state - candidate, out=grad_proj[:hidden_size])
            np.multiply(
                grad_proj[2 * hidden_size :],
                recurrent_proj,
                out=grad_proj[hidden_size : 2 * hidden_size],
            )
            grad_proj[: 2 * hidden_size] *= gates * (1 - gates)
            gradients["bias"] += grad_proj @ batch_ones
            gradients["input"] += grad_proj @ self._embedded[step]
            grad_embedded[:, step] = weights["input"].T @ grad_proj
            grad_proj[2 * hidden_size :] *= gates[hidden_size:]
            gradients["recurrent"] += grad_proj @ prev_state.T
            grad_state = (
                grad_carry + weights["recurrent"].T @ grad_proj
            ) * self._continues[step]

        inputs = self._inputs.ravel().astype(np.intp)
        for column, grad_feature in zip(gradients["embedding"].T, grad_embedded):
            column[:] = np.bincount(inputs, grad_feature.ravel(), len(column))
        return {
            name: gradient / len(self.order) for name, gradient in gradients.items()
        }
