"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays use a (time, direction, hidden, batch) layout, so that each gate is contiguous in memory and both
directions are computed in the same vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

from freightlens.llm.labelled import logistic

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardCache:
    """The ``log_odds`` of each sequence and the activations cached for the backward pass."""

    log_odds: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    opinions: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "input": (2, 3 * units, input_size),
        "recurrent": (2, 3 * units, units),
        "attention": (2 * units,),
        "output": (2 * units,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * units, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> ForwardCache:
    """Run the forward pass on equal-length sequences with shape (time, batch, feature)."""
    units = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, units, inputs.shape[1]), inputs.dtype)
    states = np.empty((len(inputs), 2 * units, inputs.shape[1]), inputs.dtype)
    steps = []
    for t, features in enumerate(bidir_inputs):
        input_proj = weights["input"] @ features.mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = logistic(input_proj[:, :-units] + hidden_proj[:, :-units])
        update = gates[:, :units]
        reset = gates[:, units:]
        candidate_proj = hidden_proj[:, -units:]
        candidate = np.tanh(input_proj[:, -units:] + reset * candidate_proj)
        steps.append((state, update, reset, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[t, :units], states[-1 - t, units:] = state

    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    log_odds = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return ForwardCache(log_odds, bidir_inputs, steps, states, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, d_log_odds: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients, given the gradient of each sequence's log odds."""
    units = weights["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_log_odds
    d_scores = d_step_logits * (
        cache.opinions - cache.log_odds + weights["output_bias"]
    )
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

    d_input_proj = np.empty(
        (*d_states.shape[:2], 3 * units, d_states.shape[3]), d_states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for t, (prev_state, update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj

    gradients = {
        "input": (d_input_proj @ cache.inputs).sum(axis=0),
        "recurrent": d_recurrent,
        "attention": np.einsum("tus,ts->u", cache.states, d_scores),
        "output": np.einsum("tus,ts->u", cache.states, d_step_logits),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "output_bias": d_log_odds.sum(keepdims=True),
    }
    d_bidir_inputs = d_input_proj.mT @ weights["input"]
    return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's default hyperparameters. Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
