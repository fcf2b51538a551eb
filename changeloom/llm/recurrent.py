"""A bidirectional GRU with attention pooling in NumPy, with backpropagation and an optimizer.

Inputs have shape (step, feature, batch), so that each gate is one contiguous block. The two
directions are stacked along a leading axis of the weights and hidden states.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class ForwardCache:
    """Activations saved by the forward pass for use in the backward pass."""

    steps: list[tuple] = field(default_factory=list)
    attention: np.ndarray | None = None
    votes: np.ndarray | None = None


class AttentiveGru:
    """A GRU that outputs one logit per sequence by projecting its attention-pooled hidden states.

    The linear projection is applied before pooling, which is equivalent and avoids storing the
    states. Each step therefore yields two scalars: an attention score and a logit.
    """

    def __init__(
        self,
        input_size: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ):
        self._hidden = hidden_size
        shapes = {
            "input": (2, 3 * hidden_size, input_size),
            "state": (2, 3 * hidden_size, hidden_size),
            "head": (2, 2, hidden_size),
        }
        self.weights: Weights = {
            name: rng.normal(0, shape[-1] ** -0.5, shape).astype(dtype)
            for name, shape in shapes.items()
        }
        self.weights |= {
            "bias": np.zeros((2, 3 * hidden_size, 1), dtype),
            "offset": np.zeros(1, dtype),
        }

    def logits(
        self, inputs: np.ndarray, mask: np.ndarray, cache: ForwardCache | None = None
    ) -> np.ndarray:
        """Compute one logit per sequence, attending only to steps where ``mask`` is true."""
        weights, hidden_size, (n_steps, _, batch_size) = (
            self.weights,
            self._hidden,
            inputs.shape,
        )
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        heads = np.empty((n_steps, 2, 2, batch_size), inputs.dtype)
        for step in range(n_steps):
            step_inputs = inputs[[step, -1 - step]]
            input_proj = weights["input"] @ step_inputs
            state_proj = weights["state"] @ state
            input_proj += weights["bias"]
            gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent = state_proj[:, :hidden_size]
            candidate = np.tanh(input_proj[:, :hidden_size] + reset * recurrent)
            prev_state = state
            state = candidate + update * (state - candidate)
            heads[step] = weights["head"] @ state
            if cache:
                cache.steps.append(
                    (
                        step_inputs,
                        prev_state,
                        reset,
                        update,
                        recurrent,
                        candidate,
                        state,
                    )
                )
        scores, step_logits = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        if cache:
            cache.attention, cache.votes = attention, step_logits
        return (attention * step_logits).sum(axis=0) + weights["offset"]

    def gradients(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self.weights
        attention = cache.attention
        step_logits = cache.votes
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["offset"] += d_logits.sum()
        d_step_logits = attention * d_logits
        d_heads = np.stack(
            [
                d_step_logits * (step_logits - (attention * step_logits).sum(axis=0)),
                d_step_logits,
            ],
            1,
        )
        d_inputs = np.zeros(
            (len(step_logits), *cache.steps[0][0].shape[1:]), step_logits.dtype
        )
        d_state = 0
        for step in reversed(range(len(step_logits))):
            step_inputs, prev_state, reset, update, recurrent, candidate, state = (
                cache.steps[step]
            )
            d_head = d_heads[[step, -1 - step]]
            d_state = d_state + weights["head"].mT @ d_head
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_candidate, d_reset, d_update], axis=1)
            d_state_proj = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            grads["head"] += d_head @ state.mT
            grads["input"] += d_input_proj @ step_inputs.mT
            grads["state"] += d_state_proj @ prev_state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = weights["input"].mT @ d_input_proj
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + weights["state"].mT @ d_state_proj
        return grads, d_inputs


class Adam:
    """The Adam optimizer with standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
