"""A bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated in one matrix and delimited by `offsets`. Each time step processes both
directions of all active sequences, longest first, so no padding or truncation is needed.
"""

from collections.abc import Iterator

import numpy as np

from aislewise.llm.learning import Parameters, sigmoid

_DIRECTIONS = np.arange(2)[:, None]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise random weights and zero biases, with `hidden_size` units per direction."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, input_size, 4 * hidden_size),
        "recurrent": init_weights(2, hidden_size, 4 * hidden_size),
        "gate_bias": np.zeros((2, 1, 4 * hidden_size), np.float32),
        "output": init_weights(2, hidden_size, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def logits(
    parameters: Parameters, inputs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one logit per row of `inputs`, using its whole sequence as context."""
    return _compute_logits(
        parameters, _compute_hidden_states(parameters, inputs, offsets)
    )


def compute_gradients(
    parameters: Parameters, inputs: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    tape = []
    states = _compute_hidden_states(parameters, inputs, offsets, tape)
    d_logits = (sigmoid(_compute_logits(parameters, states)) - targets) / len(targets)
    d_states = d_logits[:, None] * parameters["output"].mT
    d_projections = np.empty((2, len(inputs), 4 * states.shape[2]), states.dtype)
    d_recurrent = np.zeros_like(parameters["recurrent"])
    d_hidden_next, d_cell_next = np.zeros(
        (2, 2, len(offsets) - 1, states.shape[2]), states.dtype
    )

    for rows, prev_hidden, prev_cell, gates, candidate, cell_tanh in reversed(tape):
        active = np.s_[:, : rows.shape[1]]
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
        d_hidden = d_hidden_next[active] + d_states[_DIRECTIONS, rows]
        d_cell = d_cell_next[active] + d_hidden * output_gate * (1 - cell_tanh**2)
        d_gates = np.concatenate(
            [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh], axis=2
        )
        d_preactivation = np.concatenate(
            [d_gates * gates * (1 - gates), d_cell * input_gate * (1 - candidate**2)],
            axis=2,
        )
        d_projections[_DIRECTIONS, rows] = d_preactivation
        d_recurrent += prev_hidden.mT @ d_preactivation
        d_hidden_next[active], d_cell_next[active] = (
            d_preactivation @ parameters["recurrent"].mT,
            d_cell * forget_gate,
        )

    return {
        "input": inputs.T @ d_projections,
        "recurrent": d_recurrent,
        "gate_bias": d_projections.sum(axis=1, keepdims=True),
        "output": states.mT @ d_logits[:, None],
        "output_bias": d_logits.sum(keepdims=True),
    }


def _compute_hidden_states(
    parameters: Parameters,
    inputs: np.ndarray,
    offsets: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Compute the hidden state of every row in both directions.

    If `tape` is given, each step's activations are appended to it for the backward pass.
    """
    hidden_size = parameters["recurrent"].shape[1]
    projections = inputs @ parameters["input"] + parameters["gate_bias"]
    states = np.empty((2, len(inputs), hidden_size), projections.dtype)
    hidden = cell = np.zeros((2, len(offsets) - 1, hidden_size), projections.dtype)
    for rows in _steps(offsets):
        prev_hidden = hidden[:, : rows.shape[1]]
        prev_cell = cell[:, : rows.shape[1]]
        preactivation = (
            projections[_DIRECTIONS, rows] + prev_hidden @ parameters["recurrent"]
        )
        gates = sigmoid(preactivation[..., :-hidden_size])
        candidate = np.tanh(preactivation[..., -hidden_size:])
        cell = (
            gates[..., :hidden_size] * candidate
            + gates[..., hidden_size:-hidden_size] * prev_cell
        )
        cell_tanh = np.tanh(cell)
        hidden = states[_DIRECTIONS, rows] = gates[..., -hidden_size:] * cell_tanh
        if tape is not None:
            tape.append((rows, prev_hidden, prev_cell, gates, candidate, cell_tanh))
    return states


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the active sequences at each time step."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    stride = np.array([[1], [-1]])
    for step, count in enumerate(active_counts):
        yield endpoints[:, :count] + step * stride


def _compute_logits(parameters: Parameters, states: np.ndarray) -> np.ndarray:
    return (states @ parameters["output"]).sum(axis=0)[:, 0] + parameters["output_bias"]
