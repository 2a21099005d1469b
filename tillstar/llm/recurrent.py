"""Forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014). Inputs have shape (step, feature, window), and both
directions are computed in the same array operations.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return initial weights, which produce a logit of 0 for every window."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per window, attending only to steps where ``mask`` is true."""
    states = _compute_hidden_states(weights, inputs, lambda *_: None)
    attention, values = _compute_attention(weights, states, mask)
    return (attention * values).sum(axis=0) + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    tape = []
    states = _compute_hidden_states(weights, inputs, lambda *step: tape.append(step))
    attention, values = _compute_attention(weights, states, mask)
    pooled = (attention * values).sum(axis=0)
    d_logits = (sigmoid(pooled + weights["bias"]) - targets) / len(targets)
    d_values = attention * d_logits
    d_scores = d_values * (values - pooled)
    grads = {
        "input": np.zeros_like(weights["input"]),
        "state": np.zeros_like(weights["state"]),
        "attention": np.einsum("thb,tb->h", states, d_scores),
        "output": np.einsum("thb,tb->h", states, d_values),
        "bias": d_logits.sum(keepdims=True),
    }
    d_states = weights["output"][:, None] * d_values[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    d_forward, d_backward = np.split(d_states, 2, axis=1)

    d_inputs, d_h = np.zeros_like(inputs), 0
    for step, (x, h_prev, reset, update, recurrent, candidate) in reversed(
        list(enumerate(tape))
    ):
        d_h = d_h + np.stack([d_forward[step], d_backward[-1 - step]])
        d_candidate = d_h * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * recurrent * reset * (1 - reset)
        d_update = d_h * (h_prev - candidate) * update * (1 - update)
        d_x_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        grads["input"] += d_x_proj @ x.mT
        grads["state"] += d_h_proj @ h_prev.mT
        d_x = weights["input"].mT @ d_x_proj
        d_inputs[step] += d_x[0]
        d_inputs[-1 - step] += d_x[1]
        d_h = d_h * update + weights["state"].mT @ d_h_proj
    return grads, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        alpha = learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._mean[name] += 0.1 * (grad - self._mean[name])
            self._square[name] += 0.001 * (grad**2 - self._square[name])
            self._weights[name] -= (
                alpha * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, on_step: Callable
) -> np.ndarray:
    """Return each step's forward and backward hidden states, concatenated on the feature axis."""
    num_steps, _, num_windows = inputs.shape
    h_dim = weights["state"].shape[2]
    states = np.empty((num_steps, 2 * h_dim, num_windows), inputs.dtype)
    h = np.zeros((2, h_dim, num_windows), inputs.dtype)
    for step in range(num_steps):
        x = np.stack([inputs[step], inputs[-1 - step]])
        x_proj = weights["input"] @ x
        h_proj = weights["state"] @ h
        gates = sigmoid(x_proj[:, :-h_dim] + h_proj[:, :-h_dim])
        reset = gates[:, :h_dim]
        update = gates[:, h_dim:]
        recurrent = h_proj[:, -h_dim:]
        candidate = np.tanh(x_proj[:, -h_dim:] + reset * recurrent)
        on_step(x, h, reset, update, recurrent, candidate)
        h = candidate + update * (h - candidate)
        states[step, :h_dim], states[-1 - step, h_dim:] = h
    return states


def _compute_attention(weights: Weights, states: np.ndarray, mask: np.ndarray) -> tuple:
    scores = np.where(mask, weights["attention"] @ states, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), weights["output"] @ states
