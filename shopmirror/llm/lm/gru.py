"""A GRU language model over symbols, with a class-factored softmax (Cho et al., 2014).

The next symbol's probability is P(class) * P(symbol | class), so a prediction needs
``classes + class_size`` outputs rather than their product. Symbol 0 is the end-of-sequence (EOS)
marker. As an input it resets the hidden state, and it is the first input of every text.

Hidden states have one column per text to keep NumPy's inner loops long. Biases are stored as the
weights of a constant input, and the output weights produce base-2 logits. Gates and probabilities
all use ``exp``, because NumPy's ``tanh`` and ``exp2`` take twice as long on CPUs without AVX-512.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log, prod, sqrt

import numpy as np

from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets

EOS_ID = 0

# Backpropagation is truncated to one window. The batch size is chosen to leave enough updates.
_WINDOW = 16
_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 120
_SCORING_BATCH_SIZE = 4096

# Adam's beta1, beta2 and epsilon.
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.99
_FLOOR = 1e-5

# Hidden states are in [-1, 1], so clipping the output weights keeps exp(logit) finite in float32.
_MAX_LOGIT = 90


@dataclass(frozen=True)
class GruShape:
    """Layer dimensions of a network over ``classes * class_size`` symbols."""

    classes: int = 32
    class_size: int = 64
    embedding: int = 16
    hidden: int = 24

    @property
    def symbols(self) -> int:
        """Number of distinct input and output symbols."""
        return self.classes * self.class_size


class Gru:
    """A GRU network whose parameters are named views into one flat ``weights`` vector.

    ``cell`` maps the hidden state, symbol embedding and bias input to four blocks: the update gate,
    the reset gate, and the recurrent and input terms of the candidate state.
    """

    def __init__(self, shape: GruShape, weights: np.ndarray | None = None):
        param_shapes = [
            (shape.symbols, shape.embedding),
            (4 * shape.hidden, shape.hidden + shape.embedding + 1),
            (shape.classes, shape.hidden + 1),
            (shape.classes, shape.hidden + 1, shape.class_size),
        ]
        offsets = lengths_to_offsets([prod(dims) for dims in param_shapes])
        self.shape = shape
        self.weights = (
            np.zeros(offsets[-1], np.float32) if weights is None else weights.copy()
        )
        params = (
            param.reshape(dims)
            for param, dims in zip(Ragged(self.weights, offsets), param_shapes)
        )
        self.embedding, self.cell, self.to_class, self.to_place = params
        self._disconnect()

    @classmethod
    def untrained(cls, shape: GruShape, frequencies: np.ndarray) -> "Gru":
        """Initialize a network as a unigram model of ``frequencies``, which must be positive."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        network.cell[:, :-1] = rng.normal(0, 0.1, network.cell[:, :-1].shape)
        # Vary the update gate biases so that hidden units start with different time scales.
        network.cell[: shape.hidden, -1] = np.linspace(-1, 1.5, shape.hidden)
        freqs_by_class = frequencies.reshape(shape.classes, shape.class_size)
        network.to_class[:, -1] = np.log2(freqs_by_class.sum(1) / freqs_by_class.sum())
        network.to_place[:, -1] = np.log2(
            freqs_by_class / freqs_by_class.sum(1, keepdims=True)
        )
        return cls(shape, network.weights)

    def log_likelihoods(self, texts: Ragged) -> np.ndarray:
        """Return each symbol's natural log probability given all preceding symbols in its text."""
        log_probs = np.empty(len(texts.values))
        output_layer = _OutputLayer(self)
        with np.errstate(over="ignore"):
            for positions, states in self._windows_of_states(texts):
                log_probs[positions] = output_layer.predict(
                    states, texts.values.take(positions)
                )[0]
        return log_probs

    def train(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated texts."""
        batch_size = int(
            np.clip(len(symbols) // (_WINDOW * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        seq_len = ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(s, (batch_size, seq_len)).T.copy()
            for s in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        first_moment, second_moment, delta = np.zeros(
            (3, len(self.weights)), self.weights.dtype
        )
        for step, start in enumerate(range(0, seq_len, _WINDOW), 1):
            window = slice(start, start + _WINDOW)
            _, gradient, state = self.backpropagate(
                inputs[window], targets[window], state
            )
            # Moments are decayed sums; their normalization is folded into epsilon and step size.
            first_moment *= _MOMENTUM
            first_moment += gradient
            second_moment *= _SCALE_MOMENTUM
            second_moment += np.square(gradient, out=gradient)
            rms_scale = sqrt((1 - _SCALE_MOMENTUM) / (1 - _SCALE_MOMENTUM**step))
            step_size = (
                learning_rate
                * (1 - start / seq_len)
                * (1 - _MOMENTUM)
                / (1 - _MOMENTUM**step)
            )
            np.sqrt(second_moment, out=delta)
            delta += _FLOOR / rms_scale
            np.divide(first_moment, delta, out=delta)
            delta *= step_size / rms_scale
            self.weights -= delta
        max_weight = _MAX_LOGIT / self.shape.hidden
        for matrix in (self.to_class[:, :-1], self.to_place[:, :-1]):
            np.clip(matrix, -max_weight, max_weight, out=matrix)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch) window."""
        hidden_size = self.shape.hidden
        cell = _GruCell(self)
        activation_cache = []
        eos_indices = [is_eos.nonzero()[0] for is_eos in inputs == EOS_ID]
        cell_inputs = np.empty(
            (len(inputs), self.cell.shape[1], inputs.shape[1]), state.dtype
        )
        cell_inputs[:, hidden_size:-1], cell_inputs[:, -1] = (
            self.embedding.take(inputs, axis=0).mT,
            1,
        )
        states = np.empty((*inputs.shape, hidden_size + 1), state.dtype)
        states[..., -1] = 1
        with np.errstate(over="ignore"):
            for cell_input, step_eos_indices, step_states in zip(
                cell_inputs, eos_indices, states
            ):
                cell_input[:hidden_size] = state
                if len(step_eos_indices):
                    cell_input[:hidden_size, step_eos_indices] = 0
                state, activations = cell.step(cell_input)
                step_states[:, :-1] = state.T
                activation_cache.append(activations)

        gradient = Gru(self.shape, np.zeros_like(self.weights))
        states = states.reshape(inputs.size, -1)
        log_likelihoods, d_states = _OutputLayer(self).predict(
            states, targets.ravel(), gradient
        )
        d_states = d_states.reshape(*inputs.shape, hidden_size).mT.copy()
        d_state = np.zeros_like(state)
        # Apply the derivatives' constant factors to the weights once instead of at every step.
        factors = np.repeat(np.array([2, -1, 1, 1], state.dtype), hidden_size)[:, None]
        backward_weights = (factors * self.cell[:, :-1]).T.copy()
        d_embeddings = np.empty(
            (len(inputs), self.shape.embedding, inputs.shape[1]), state.dtype
        )
        d_blocks = np.empty((4 * hidden_size, inputs.shape[1]), state.dtype)
        d_update, d_reset, d_recurrent_proj, d_input_proj = d_blocks.reshape(
            4, hidden_size, -1
        )
        for step in reversed(range(len(inputs))):
            inv_update, inv_reset, gated_recurrent, candidate, gated_delta = (
                activation_cache[step]
            )
            d_state += d_states[step]
            d_carry = np.divide(d_state, inv_update, out=inv_update)
            d_state -= d_carry
            np.multiply(d_state, gated_delta, out=d_update)
            candidate *= candidate
            candidate *= d_state
            np.subtract(d_state, candidate, out=d_input_proj)
            np.divide(d_input_proj, inv_reset, out=d_recurrent_proj)
            np.subtract(d_input_proj, d_recurrent_proj, out=d_reset)
            d_reset *= gated_recurrent
            gradient.cell += d_blocks @ cell_inputs[step].T
            d_cell_input = backward_weights @ d_blocks
            d_state, d_embeddings[step] = (
                d_cell_input[:hidden_size],
                d_cell_input[hidden_size:],
            )
            d_state += d_carry
            if len(eos_indices[step]):
                d_state[:, eos_indices[step]] = 0
        gradient.cell *= factors
        input_ids = inputs.ravel().astype(np.intp)
        grads_by_dim = (
            d_embeddings.swapaxes(0, 1)
            .astype(float, order="C")
            .reshape(-1, len(input_ids))
        )
        gradient.embedding.T[:] = [
            np.bincount(input_ids, grads, self.shape.symbols) for grads in grads_by_dim
        ]
        gradient._disconnect()
        gradient.weights *= 1 / inputs.size
        return -log_likelihoods.mean(), gradient.weights, state

    def _disconnect(self) -> None:
        """Zero the cross weights to keep the candidate's recurrent and input terms separate."""
        hidden_size = self.shape.hidden
        self.cell[2 * hidden_size : 3 * hidden_size, hidden_size:] = self.cell[
            3 * hidden_size :, :hidden_size
        ] = 0

    def _windows_of_states(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run all texts as one batch, yielding (positions, states) and carrying the state forward.

        Each row holds one position's hidden state and bias input. The next window overwrites it.
        """
        hidden_size = self.shape.hidden
        cell = _GruCell(self)
        inputs = np.roll(texts.values, 1)
        state = np.zeros((hidden_size, len(texts)), self.weights.dtype)
        states = np.ones(
            (_SCORING_BATCH_SIZE + len(texts), hidden_size + 1), state.dtype
        )
        window_positions, num_rows = [], 0
        for positions in texts.steps():
            cell_input = np.empty((self.cell.shape[1], len(positions)), state.dtype)
            cell_input[:hidden_size], cell_input[-1] = state[:, : len(positions)], 1
            cell_input[hidden_size:-1] = self.embedding.take(
                inputs.take(positions), 0
            ).T
            state, _ = cell.step(cell_input)
            states[num_rows : num_rows + len(positions), :-1] = state.T
            window_positions.append(positions)
            num_rows += len(positions)
            if num_rows >= _SCORING_BATCH_SIZE:
                yield np.concatenate(window_positions), states[:num_rows]
                window_positions, num_rows = [], 0
        if window_positions:
            yield np.concatenate(window_positions), states[:num_rows]


class _GruCell:
    """A GRU cell using the network's recurrent weights, scaled by -2 and without the zero blocks.

    A gate is ``1 / (1 + exp(-2x))``, and ``tanh(x)`` is twice that minus one. If ``exp`` overflows,
    dividing by infinity correctly gives 0.
    """

    def __init__(self, network: Gru):
        hidden_size = network.shape.hidden
        scaled_weights = -2 * network.cell
        self._hidden = hidden_size
        self._one = np.ones((), scaled_weights.dtype)
        self._to_gates = scaled_weights[: 2 * hidden_size]
        self._to_recalled = scaled_weights[
            2 * hidden_size : 3 * hidden_size, :hidden_size
        ]
        self._to_read = scaled_weights[3 * hidden_size :, hidden_size:]

    def step(self, cell_input: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the next hidden state and the activations needed for the backward pass."""
        hidden_size = self._hidden
        state = cell_input[: self._hidden]
        inv_gates = self._to_gates @ cell_input
        np.exp(inv_gates, out=inv_gates)
        inv_gates += self._one
        inv_update = inv_gates[:hidden_size]
        inv_reset = inv_gates[hidden_size:]
        gated_recurrent = self._to_recalled @ state
        gated_recurrent /= inv_reset
        candidate = self._to_read @ cell_input[hidden_size:]
        candidate += gated_recurrent
        np.exp(candidate, out=candidate)
        candidate += self._one
        np.divide(2, candidate, out=candidate)
        candidate -= self._one
        gated_delta = state - candidate
        gated_delta /= inv_update
        return candidate + gated_delta, (
            inv_update,
            inv_reset,
            gated_recurrent,
            candidate,
            gated_delta,
        )


class _OutputLayer:
    """Class-factored softmax layer, with weights rescaled from base-2 to natural-log logits."""

    def __init__(self, network: Gru):
        self._shape = network.shape
        self._to_class = log(2) * network.to_class
        self._to_place = log(2) * network.to_place

    def predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Gru | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log-likelihoods and the hidden state gradients.

        Weight gradients are written to ``gradient``. Without it, the state gradients are None.
        """
        classes = targets.astype(np.int32) // self._shape.class_size
        order = np.argsort(
            classes.astype(np.min_scalar_type(self._shape.classes)), kind="stable"
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        classes = classes.take(order)
        states = states.take(order, axis=0)
        in_class_targets = targets.take(order) - classes * self._shape.class_size
        bounds = np.searchsorted(classes, np.arange(self._shape.classes + 1)).tolist()
        class_slices = [
            (c, slice(a, b)) for c, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]

        class_logits = states @ self._to_class.T
        training = gradient is not None
        log_probs = _softmax(class_logits, classes, training)
        in_class_logits = np.empty((len(targets), self._shape.class_size), states.dtype)
        for class_id, class_rows in class_slices:
            np.matmul(
                states[class_rows],
                self._to_place[class_id],
                out=in_class_logits[class_rows],
            )
        log_probs += _softmax(in_class_logits, in_class_targets, training)
        if not training:
            return log_probs.take(inverse_order), None

        d_states = np.empty((len(states), self._shape.hidden), states.dtype)
        for class_id, class_rows in class_slices:
            np.matmul(
                in_class_logits[class_rows],
                self._to_place[class_id, :-1].T,
                out=d_states[class_rows],
            )
            np.matmul(
                states[class_rows].T,
                in_class_logits[class_rows],
                out=gradient.to_place[class_id],
            )
        d_states += class_logits @ self._to_class[:, :-1]
        gradient.to_class[:] = log(2) * (states.T @ class_logits).T
        gradient.to_place *= log(2)
        return log_probs.take(inverse_order), d_states.take(inverse_order, axis=0)


def _softmax(logits: np.ndarray, targets: np.ndarray, training: bool) -> np.ndarray:
    """Return target log probabilities. Overwrites ``logits`` (with gradients if ``training``)."""
    target_indices = np.arange(0, logits.size, logits.shape[1]) + targets
    flat_logits = logits.reshape(-1)
    target_logits = flat_logits.take(target_indices)
    exp_sums = np.exp(logits, out=logits) @ np.ones_like(logits[0])
    if training:
        logits *= (1 / exp_sums)[:, None]
        flat_logits[target_indices] -= 1
    return np.minimum(target_logits - np.log(exp_sums), 0)
