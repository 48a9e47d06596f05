"""Forward and backward passes for a bidirectional GRU layer with attention pooling.

Arrays are laid out as ``[step, direction, feature, sequence]``, so each step is vectorized over
both directions and all sequences in the batch.
"""

from __future__ import annotations

import numpy as np

from ebbflow.llm.learning import Weights, random_weights, sigmoid


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialize weights with ``hidden_size`` units per direction. Gate order is update, reset, candidate."""
    return {
        "input": random_weights(rng, input_size**-0.5, 2, 3 * hidden_size, input_size),
        "recurrent": random_weights(
            rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(rng, hidden_size**-0.5, 2 * hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs[step, feature, sequence]``. ``logits`` holds one value per sequence.

    Steps where ``mask`` is false get zero attention weight, unless the entire sequence is masked out.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        num_steps, _, batch_size = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights = weights
        self._inputs = _stack_directions(inputs, inputs)
        self._present = mask
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, batch_size), inputs.dtype
        )
        self._gates = []
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            self._states[step + 1] = state + update * (candidate - state)
            self._gates.append(
                (update, reset, candidate, hidden_proj[:, -hidden_size:])
            )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self._outputs, -1e9)
        self._shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        self._pooled = np.einsum("ts,tfs->fs", self._shares, self._outputs)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Run backpropagation through time and return the weight gradients and input gradients."""
        weights = self._weights
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_attn_scores = (
            self._present
            * self._shares
            * np.einsum("tfs,fs->ts", self._outputs - self._pooled, grad_pooled)
        )
        grad_outputs = (
            self._shares[:, None] * grad_pooled
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_states = _stack_directions(*np.split(grad_outputs, 2, axis=1))

        grad_carry = 0
        grad_input_proj = []
        grad_hidden_proj = []
        for step in reversed(range(len(self._gates))):
            update, reset, candidate, hidden_proj = self._gates[step]
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = (
                grad_state * (candidate - self._states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_carry = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])

        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfs,ts->f", self._outputs, grad_attn_scores),
            "output": self._pooled @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
