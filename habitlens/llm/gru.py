"""A bidirectional GRU that classifies every byte in a window.

Gates use hard sigmoid and candidate states use softsign. Neither activation needs an exponential,
which keeps inference cheap enough to run on every byte of a corpus. Both directions run in one
pass: in all arrays below, an axis of length 2 indexes the direction, and an axis of length 3
indexes the reset gate, update gate and candidate state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights. Inputs are byte values shaped (position, window), right-padded with ``PAD``."""

    inputs: np.ndarray  # (3, 2 * vocab_size, hidden_size)
    recurrent: np.ndarray  # (3, 2, hidden_size, hidden_size)
    output: np.ndarray  # (2, num_classes, hidden_size)
    bias: np.ndarray  # (num_classes,)


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Initialize the weights randomly, biasing the gates to start partly open."""
    inputs = rng.normal(0, 0.05, (3, 2 * _VOCAB_SIZE, hidden_size))
    inputs[_RESET] += 0.5
    inputs[_UPDATE] += 0.2
    # Force the update gate to zero on padding so the hidden state is unchanged.
    inputs[_UPDATE, PAD::_VOCAB_SIZE] = -1e4
    recurrent = rng.normal(0, 0.2 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    output = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
    return Network(
        *(
            w.astype(np.float32)
            for w in (inputs, recurrent, output, np.zeros(num_classes))
        )
    )


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities shaped (class, position, window), with zeros at padded positions."""
    states = np.stack(
        [
            state
            for state, *_ in _forward_steps(network, _bidirectional_indices(windows))
        ],
        axis=1,
    )
    return _probabilities(network, states, windows)


def gradients(network: Network, windows: np.ndarray, labels: np.ndarray) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    input_ids = _bidirectional_indices(windows)
    states, gates, hidden_proj, candidates = map(
        np.stack, zip(*_forward_steps(network, input_ids))
    )
    reset = gates[:, _RESET]
    update = gates[:, _UPDATE]
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    valid_mask = windows != PAD
    d_logits = _probabilities(network, states.swapaxes(0, 1), windows).transpose(
        1, 2, 0
    )
    d_logits[:, np.arange(len(labels)), labels] -= valid_mask
    d_logits /= int(valid_mask.sum())
    d_logits_bidir = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_logits_bidir @ network.output

    # Derivatives of each state w.r.t. the input and recurrent terms of its three pre-activations.
    candidate_deriv = update * (1 - np.abs(candidates)) ** 2
    input_deriv = np.stack(
        [candidate_deriv * hidden_proj, candidates - prev_states, candidate_deriv],
        axis=1,
    )
    input_deriv[:, :_CANDIDATE] *= (gates > 0) & (gates < 1)
    recurrent_deriv = input_deriv.copy()
    recurrent_deriv[:, _CANDIDATE] *= reset

    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(-1, -2))
    for step in range(len(states) - 1, 0, -1):
        d_prev_recurrent = (
            (d_states[step] * recurrent_deriv[step]) @ recurrent_transposed
        ).sum(axis=0)
        d_states[step - 1] += d_states[step] * (1 - update[step]) + d_prev_recurrent

    flat_indices = (
        np.arange(network.inputs.size)
        .reshape(network.inputs.shape)
        .take(input_ids, axis=1)
    )
    d_inputs = (d_states[:, None] * input_deriv).swapaxes(0, 1)
    d_inputs = np.bincount(flat_indices.ravel(), d_inputs.ravel(), network.inputs.size)
    return Network(
        d_inputs.reshape(network.inputs.shape),
        (
            prev_states.swapaxes(-1, -2)[:, None]
            @ (d_states[:, None] * recurrent_deriv)
        ).sum(axis=0),
        (d_logits_bidir.swapaxes(-1, -2) @ states).sum(axis=0),
        d_logits.sum(axis=(0, 1)),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place using Adam with gradient clipping and linear learning rate decay to zero."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        grads = gradients(network, windows, labels)
        clip_divisor = max(1.0, sum(np.square(grad).sum() for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, shaped (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _forward_steps(
    network: Network, input_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (hidden state, gates, candidate's recurrent term, candidate) for each time step."""
    state = np.zeros(
        (*input_ids.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_ids in input_ids:
        input_proj = network.inputs.take(step_ids, axis=1, mode="clip")
        hidden_proj = state @ network.recurrent
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        gates.clip(0, 1, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        state = state + gates[_UPDATE] * (candidate - state)
        yield state, gates, hidden_proj[_CANDIDATE], candidate


def _probabilities(
    network: Network, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute the per-position softmax from states shaped (direction, step, window, hidden)."""
    flat_states = states.reshape(2, windows.size, -1).swapaxes(1, 2)
    forward, backward = (network.output @ flat_states).reshape(2, -1, *windows.shape)
    scores = forward + backward[:, ::-1]
    scores += network.bias[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows != PAD) / scores.sum(axis=0)
    return scores
