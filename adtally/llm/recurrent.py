"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, channel, window). Both directions run at once along an extra axis,
with the second processing the steps in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from adtally.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator, channels: int, units: int) -> Weights:
    """Initialize random weights. Gate biases come from a constant input channel.

    Both directions start with identical weights, so neither end of a window is favoured.
    """

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": np.stack([sample_normal(3 * units, channels)] * 2),
        "state": np.stack([sample_normal(3 * units, units)] * 2),
        "key": np.tile(sample_normal(units, units), 2),
        "query": sample_normal(units),
        "output": np.tile(sample_normal(units), 2),
        "bias": np.zeros(1, np.float32),
    }


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


@dataclass(frozen=True)
class ForwardPass:
    """The `logits` for a batch of windows and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def read(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, trace: bool = False
) -> ForwardPass:
    """Run the forward pass. Steps where `mask` is false keep the state and get zero attention."""
    units = weights["state"].shape[2]
    inputs, update_mask = _stack_bidirectional(inputs), _stack_bidirectional(
        mask[:, None].astype(inputs.dtype)
    )
    state = np.zeros((2, units, inputs.shape[3]), inputs.dtype)
    outputs = np.empty((len(inputs), 2 * units, inputs.shape[3]), inputs.dtype)
    step_cache = []
    for step, step_input in enumerate(inputs):
        input_proj = weights["input"] @ step_input
        state_proj = weights["state"] @ state
        gates = sigmoid(input_proj[:, units:] + state_proj[:, units:])
        reset = gates[:, :units]
        update = gates[:, units:] * update_mask[step]
        candidate = np.tanh(input_proj[:, :units] + reset * state_proj[:, :units])
        if trace:
            step_cache.append((state, state_proj[:, :units], reset, update, candidate))
        state = state + update * (candidate - state)
        outputs[step, :units], outputs[-1 - step, units:] = state
    keys = np.tanh(weights["key"] @ outputs)
    attention = np.exp(weights["query"] @ keys) * mask
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, inputs, outputs, keys, attention, step_cache)


def compute_gradients(
    weights: Weights, forward: ForwardPass, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `grad_logits` through a traced forward pass to the weights and inputs."""
    outputs = forward.outputs
    keys = forward.keys
    units = weights["state"].shape[2]
    grad_value = grad_logits * forward.attention
    grad_score = grad_value * (
        weights["output"] @ outputs + weights["bias"] - forward.logits
    )
    grad_key = grad_score[:, None] * weights["query"][:, None] * (1 - keys**2)
    grad_output = (
        grad_value[:, None] * weights["output"][:, None] + weights["key"].T @ grad_key
    )
    grads = {
        "input": np.zeros_like(weights["input"]),
        "state": np.zeros_like(weights["state"]),
        "key": (grad_key @ outputs.mT).sum(axis=0),
        "query": np.einsum("tw,tkw->k", grad_score, keys),
        "output": np.einsum("tw,tcw->c", grad_value, outputs),
        "bias": grad_logits.sum(keepdims=True),
    }
    grad_upstream = np.stack(
        [grad_output[:, :units], grad_output[::-1, units:]], axis=1
    )
    grad_input = np.empty_like(forward.inputs)
    grad_state = 0
    for step in reversed(range(len(grad_upstream))):
        state, state_proj, reset, update, candidate = forward.steps[step]
        grad_state = grad_state + grad_upstream[step]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * state_proj * reset * (1 - reset)
        grad_update = grad_state * (candidate - state) * update * (1 - update)
        grad_input_proj = np.concatenate(
            [grad_candidate, grad_reset, grad_update], axis=1
        )
        grad_state_proj = np.concatenate(
            [grad_candidate * reset, grad_reset, grad_update], axis=1
        )
        grads["input"] += grad_input_proj @ forward.inputs[step].mT
        grads["state"] += grad_state_proj @ state.mT
        grad_input[step] = weights["input"].mT @ grad_input_proj
        grad_state = grad_state * (1 - update) + weights["state"].mT @ grad_state_proj
    return grads, grad_input[:, 0] + grad_input[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Update each weight using bias-corrected moment estimates of its gradient."""
        self.steps += 1
        for name, (mean, mean_square) in self.moments.items():
            mean += 0.1 * (grads[name] - mean)
            mean_square += 0.01 * (grads[name] ** 2 - mean_square)
            rms = np.sqrt(mean_square / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= learning_rate * mean / (1 - 0.9**self.steps) / rms
