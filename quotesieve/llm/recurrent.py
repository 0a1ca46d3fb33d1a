"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, both directions are stacked on one axis and windows
are on the last axis, so each time step takes two small matrix products and a few passes over contiguous gates.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class Trace(NamedTuple):
    """Forward pass output: one logit per window, plus the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights. Each direction's rows are ordered update gate, reset gate, candidate."""

    def scaled_uniform(*shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_uniform(2, 3 * n_hidden, n_inputs),
        "recurrent": scaled_uniform(2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": scaled_uniform(2 * n_hidden),
        "output": scaled_uniform(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, inputs: np.ndarray, keep_steps: bool = False) -> Trace:
    """Run the GRU over each window in both directions, and apply attention pooling to the hidden states."""
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    bi_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    cache = []
    for step, step_input in enumerate(bi_inputs):
        input_proj = weights["input"] @ step_input.mT
        input_proj += weights["bias"]
        state_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + state_proj[:, : 2 * n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        recurrent_term = state_proj[:, 2 * n_hidden :]
        candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
        if keep_steps:
            cache.append((state, update, reset, recurrent_term, candidate))
        state = state + update * (candidate - state)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state

    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return Trace(
        (attention * values).sum(axis=0) + weights["output_bias"],
        bi_inputs,
        cache,
        states,
        attention,
        values,
    )


def backward(
    weights: Weights, trace: Trace, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` to the weights and inputs. Requires a trace recorded with ``keep_steps=True``."""
    n_hidden = weights["recurrent"].shape[2]
    d_values = trace.attention * d_logits
    d_scores = d_values * (trace.votes - (trace.logits - weights["output_bias"]))
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_step_states = np.stack(
        [d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1
    )

    prev_states, update, reset, recurrent_term, candidate = map(
        np.stack, zip(*trace.steps)
    )
    candidate_grad = update * (1 - candidate**2)
    gate_grads = [
        (candidate - prev_states) * update * (1 - update),
        candidate_grad * recurrent_term * reset * (1 - reset),
    ]
    d_input_proj = np.concatenate([*gate_grads, candidate_grad], axis=2)
    d_state_proj = np.concatenate([*gate_grads, candidate_grad * reset], axis=2)
    d_state = np.zeros_like(prev_states[0])
    for step in reversed(range(len(prev_states))):
        d_state = d_state + d_step_states[step]
        d_state_tiled = np.concatenate([d_state] * 3, axis=1)
        d_input_proj[step] *= d_state_tiled
        d_state_proj[step] *= d_state_tiled
        d_state = (
            d_state * (1 - update[step]) + weights["recurrent"].mT @ d_state_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ trace.inputs).sum(axis=0),
        "recurrent": (d_state_proj @ prev_states.mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("shw,sw->h", trace.states, d_scores),
        "output": np.einsum("shw,sw->h", trace.states, d_values),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_bi_inputs = d_input_proj.mT @ weights["input"]
    return gradients, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly ``learning_rate``."""
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
