"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are passed as one matrix with a row per item, along with their ``lengths``. Each time step
is vectorised over all sequences and both directions, so the number of Python loop iterations equals
the maximum sequence length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallybank.llm.batches import lengths_to_offsets

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, width: int, rng: np.random.Generator) -> Weights:
    def init_matrix(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    # Gate order is input, forget, output, candidate. A forget bias of 1 starts that gate open.
    gate_bias = np.zeros((2, 1, 4 * width))
    gate_bias[..., width : 2 * width] = 1
    weights = {
        "embed": init_matrix(n_inputs, width) * 3,
        "embed_bias": np.zeros(width),
        "from_input": init_matrix(2, width, 4 * width),
        "from_state": init_matrix(2, width, 4 * width),
        "gate_bias": gate_bias,
        "read_out": init_matrix(3 * width, 1)[:, 0],
        "read_out_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_step_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return forward and backward row indices per time step, omitting finished sequences."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    endpoints = np.stack([starts, starts + lengths[order] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        endpoints[:, :count] + [[step], [-step]]
        for step, count in enumerate(active_counts)
    ]


def logits(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute one logit per row; values above zero predict the positive class.

    If given, ``tape`` records the activations that ``gradients`` needs for the backward pass.
    """
    embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
    width = embedded.shape[1]
    direction = np.arange(2)[:, None]
    outputs = np.zeros((2, *embedded.shape), embedded.dtype)
    hidden = cell = np.zeros((2, len(lengths), width), embedded.dtype)
    for rows in _build_step_indices(lengths):
        prev_hidden = hidden[:, : rows.shape[1]]
        prev_cell = cell[:, : rows.shape[1]]
        preact = (
            embedded[rows] @ weights["from_input"] + prev_hidden @ weights["from_state"]
        )
        gates = _sigmoid(preact + weights["gate_bias"])
        in_gate, forget_gate, out_gate, candidate = (
            gates[..., n * width : (n + 1) * width] for n in range(4)
        )
        cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
        cell_tanh = np.tanh(cell)
        outputs[direction, rows] = hidden = out_gate * cell_tanh
        if tape is not None:
            tape.append((rows, prev_hidden, prev_cell, gates, cell_tanh))
    features = np.hstack([embedded, *outputs])
    if tape is not None:
        tape.append(features)
    return features @ weights["read_out"] + weights["read_out_bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    tape: list = []
    d_logits = (_sigmoid(logits(weights, inputs, lengths, tape)) - labels) / len(labels)
    features = tape.pop()
    width = features.shape[1] // 3
    direction = np.arange(2)[:, None]
    embedded = features[:, :width]
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["read_out"], grads["read_out_bias"] = d_logits @ features, d_logits.sum(
        keepdims=True
    )

    d_features = d_logits[:, None] * weights["read_out"].reshape(3, 1, width)
    d_outputs = d_features[1:]
    d_lstm_inputs = np.zeros_like(d_features[1:])
    d_hidden, d_cell = np.zeros((2, 2, len(lengths), width), embedded.dtype)
    for rows, prev_hidden, prev_cell, gates, cell_tanh in reversed(tape):
        active = slice(rows.shape[1])
        in_gate, forget_gate, out_gate, candidate = (
            gates[..., n * width : (n + 1) * width] for n in range(4)
        )
        d_hidden_t = d_hidden[:, active] + d_outputs[direction, rows]
        d_cell_t = d_cell[:, active] + d_hidden_t * out_gate * (1 - cell_tanh**2)
        d_gates = (
            d_cell_t * (2 * candidate - 1),
            d_cell_t * prev_cell,
            d_hidden_t * cell_tanh,
            d_cell_t * 2 * in_gate,
        )
        d_preact = np.concatenate(d_gates, axis=2) * gates * (1 - gates)
        grads["from_input"] += embedded[rows].swapaxes(1, 2) @ d_preact
        grads["from_state"] += prev_hidden.swapaxes(1, 2) @ d_preact
        grads["gate_bias"] += d_preact.sum(axis=1, keepdims=True)
        d_lstm_inputs[direction, rows] = d_preact @ weights["from_input"].swapaxes(1, 2)
        d_hidden[:, active] = d_preact @ weights["from_state"].swapaxes(1, 2)
        d_cell[:, active] = d_cell_t * forget_gate

    d_embedding = (d_features[0] + d_lstm_inputs.sum(axis=0)) * (1 - embedded**2)
    grads["embed"], grads["embed_bias"] = inputs.T @ d_embedding, d_embedding.sum(
        axis=0
    )
    return grads


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int = 32,
    epochs: int = 5,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Weights:
    """Train on ``(inputs, labels)`` sequences with Adam and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], width, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    batches = np.array_split(order, -(-len(order) // batch_size))
    for step, batch in enumerate(batches, 1):
        inputs, labels = zip(*(examples[n] for n in batch))
        lengths = np.array([len(sequence) for sequence in labels])
        grads = gradients(
            weights, np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
            )
    return weights
