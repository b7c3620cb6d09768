"""A bidirectional GRU with attention pooling, with the forward and backward passes implemented in NumPy.

The model scores windows of words (Cho et al. 2014; Yang et al. 2016). `inputs` holds one embedding per distinct word
in a batch, and `windows[step, window]` indexes into it. The last input is padding and is masked out of attention.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The leading axes are direction, then gate (reset, update, candidate)."""

    def sample_normal(*shape: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3, input_size, hidden_size, fan_in=input_size),
        "recurrent": sample_normal(
            2, 3, hidden_size, hidden_size, fan_in=4 * hidden_size
        ),
        "gate_bias": np.zeros((2, 3, 1, hidden_size), np.float32),
        # The two columns project a hidden state to its attention score and its contribution to the logit.
        "heads": sample_normal(2, hidden_size, 2, fan_in=hidden_size),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass that computes one logit per window. Set `traced` to cache activations for backpropagation."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        windows: np.ndarray,
        traced: bool = False,
    ):
        self._weights = weights
        self._inputs = inputs
        self._windows = windows
        self._trace: list[list[tuple]] | None = [[], []] if traced else None
        heads = sum(
            self._read(direction, windows[order])[order]
            for direction, order in enumerate(DIRECTIONS)
        )
        scores = np.where(windows == len(inputs) - 1, -1e4, heads[..., 0])
        self._values = heads[..., 1]
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def _read(self, direction: int, windows: np.ndarray) -> np.ndarray:
        """Run the GRU in one direction and return both head outputs for each hidden state."""
        projected = (
            self._inputs @ self._weights["input"][direction]
            + self._weights["gate_bias"][direction]
        )
        recurrent = self._weights["recurrent"][direction]
        state = np.zeros((windows.shape[1], recurrent.shape[-1]), projected.dtype)
        heads = np.empty((*windows.shape, 2), projected.dtype)
        for step, word_ids in enumerate(windows):
            x_proj = projected.take(word_ids, axis=1)
            h_proj = state @ recurrent
            reset, update = sigmoid(x_proj[:2] + h_proj[:2])
            candidate = np.tanh(x_proj[2] + reset * h_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            heads[step] = state @ self._weights["heads"][direction]
            if self._trace:
                self._trace[direction].append(
                    (prev_state, reset, update, h_proj[2], candidate, state)
                )
        return heads

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        grads = {name: np.zeros_like(value) for name, value in self._weights.items()}
        grads["bias"] += d_logits.sum()
        d_values = self._attention * d_logits
        d_heads = np.stack(
            [d_values * (self._values - self._pooled), d_values], axis=-1
        )

        embedded = self._inputs[self._windows.ravel()]
        d_embedded = 0
        for direction, order in enumerate(DIRECTIONS):
            d_x_proj = self._back_through_time(direction, d_heads[order], grads)[
                :, order
            ].reshape(3, len(embedded), -1)
            grads["input"][direction] = embedded.T @ d_x_proj
            grads["gate_bias"][direction] = d_x_proj.sum(axis=1, keepdims=True)
            d_embedded = d_embedded + (
                d_x_proj @ self._weights["input"][direction].swapaxes(1, 2)
            ).sum(axis=0)
        d_inputs = np.zeros_like(self._inputs)
        np.add.at(d_inputs, self._windows.ravel(), d_embedded)
        return grads, d_inputs

    def _back_through_time(
        self, direction: int, d_heads: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate one direction's gradients in `grads` and return input projection gradients by gate and step."""
        recurrent_t = self._weights["recurrent"][direction].swapaxes(1, 2)
        d_state = 0
        d_x_proj = []
        for (prev_state, reset, update, h_proj, candidate, state), d_head in zip(
            self._trace[direction][::-1], d_heads[::-1]
        ):
            grads["heads"][direction] += state.T @ d_head
            d_state = d_state + d_head @ self._weights["heads"][direction].T
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_h_proj = np.array([d_reset, d_update, d_candidate * reset])
            grads["recurrent"][direction] += prev_state.T @ d_h_proj
            d_state = d_state * (1 - update) + (d_h_proj @ recurrent_t).sum(axis=0)
            d_x_proj.append([d_reset, d_update, d_candidate])
        return np.array(d_x_proj[::-1]).swapaxes(0, 1)
