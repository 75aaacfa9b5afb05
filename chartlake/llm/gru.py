"""A NumPy bidirectional gated recurrent unit (GRU) network that classifies each byte of a text.

The cell follows Cho et al. (2014). Each byte's three gate inputs come from an embedding lookup,
equivalent to a one-hot input layer without the multiplication. Inputs have shape (position, window).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_MAX_GRADIENT_NORM = 1.0


class _Step(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> Network:
        """Initialize random weights for each direction and a shared zero bias."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, hidden_size))
        # Padding zeroes the update gate, so it neither changes the state nor gets a gradient.
        inputs[:, _UPDATE, PADDING] = -1000
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size))
        weights = (inputs, recurrent, readout, np.zeros((n_labels, 1)))
        return cls(*(matrix.astype(np.float32) for matrix in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with zeros for padding."""
        logits = np.zeros(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, step in zip(
                logits[order], self._run(direction, windows[order])
            ):
                step_logits += self.readout[direction] @ step.state.T
        return self._softmax(logits, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        traces = [
            list(self._run(d, windows[order])) for d, order in enumerate(_DIRECTIONS)
        ]
        states = [
            np.stack([step.state for step in trace])[order]
            for trace, order in zip(traces, _DIRECTIONS)
        ]
        logits = sum(readout @ state.mT for readout, state in zip(self.readout, states))
        grad_logits = self._softmax(logits, windows)
        is_byte = windows != PADDING
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            grads.readout[direction] = (grad_logits @ states[direction]).sum(axis=0)
            grad_outputs = grad_logits[order].mT @ self.readout[direction]
            grad_gates, grads.recurrent[direction] = self._unroll(
                direction, traces[direction], grad_outputs
            )
            symbols = np.unique(windows)
            one_hot = (symbols[:, None] == windows[order].ravel()).astype(
                grad_logits.dtype
            )
            grads.inputs[direction][:, symbols] = one_hot @ grad_gates.reshape(
                3, windows.size, -1
            )
        return grads

    def _run(self, direction: int, windows: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for symbols in windows:
            gates = inputs.take(symbols, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            _sigmoid(sigmoid_gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            # Compute tanh via the sigmoid, since NumPy's tanh costs twice as much as exp.
            _sigmoid(candidate, scale=2)
            candidate -= 1
            prev_state = state
            state = state + gates[_UPDATE] * (candidate - state)
            yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], state)

    def _unroll(
        self, direction: int, trace: list[_Step], grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients for each step's gate inputs and for the recurrent weights."""
        recurrent = self.recurrent[direction]
        grad_gates = np.empty((3, *grad_outputs.shape), recurrent.dtype)
        grad_recurrent = np.zeros_like(recurrent)
        grad_state = 0
        for t in reversed(range(len(trace))):
            prev_state, (update, reset, candidate), hidden_proj, _ = trace[t]
            grad_state = grad_state + grad_outputs[t]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_gates[:, t] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent.mT
            ).sum(axis=0)
        return grad_gates, grad_recurrent

    def _softmax(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= ((windows != PADDING) / logits.sum(axis=1))[:, None]
        return logits


def _sigmoid(values: np.ndarray, scale: int = 1) -> None:
    """Apply ``scale * sigmoid(scale * x)`` to each element in place."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def cut_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Extract input windows of ``width`` bytes at ``starts``, padded from ``ends`` onwards."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with gradient clipping. Updates ``network`` in place."""

    def __init__(self, network: Network):
        self._network = network
        self._means = list(map(np.zeros_like, network))
        self._squares = list(map(np.zeros_like, network))
        self._steps = 0

    def step(self, grads: Network, learning_rate: float) -> None:
        """Apply one weight update using ``grads``."""
        self._steps += 1
        norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, first_moment, second_moment, grad in zip(
            self._network, self._means, self._squares, grads
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
