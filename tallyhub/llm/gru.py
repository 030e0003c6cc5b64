"""A NumPy implementation of a bidirectional GRU with attention pooling, and its optimizer.

Inputs have shape (step, feature, window). Putting the window (batch) axis last lets every operation
run over long contiguous rows. The two directions are stacked on an extra axis and computed together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


def init_weights(n_features: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Each direction's rows are ordered reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_features),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) * 0.5,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Compute one logit per window. Attention ignores the steps where ``mask`` is false.

    When ``training`` is set, the returned function backpropagates the loss gradient with respect
    to the logits and returns the gradients with respect to the weights and the inputs.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    hidden = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    cache = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ hidden[step]
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        reset, update = gates[:, :n_hidden], gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :] + reset * hidden_proj[:, 2 * n_hidden :]
        )
        np.add(candidate, update * (hidden[step] - candidate), out=hidden[step + 1])
        if training:
            cache.append((reset, update, candidate, hidden_proj[:, 2 * n_hidden :]))

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ states, -1e4)
    attn_probs = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_probs /= attn_probs.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attn_probs, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_attn_probs = (weights["output"] @ states) * d_logits
        d_attn_scores = attn_probs * (
            d_attn_probs - (attn_probs * d_attn_probs).sum(axis=0)
        )
        d_states = weights["output"][:, None] * (attn_probs * d_logits)[:, None]
        d_states += weights["attention"][:, None] * d_attn_scores[:, None]
        d_outputs = np.stack(
            [d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1
        )

        d_input_proj = np.empty((n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_hidden = np.zeros_like(hidden[0])
        for step, (reset, update, candidate, candidate_hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            d_hidden += d_outputs[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_update = d_hidden * (hidden[step] - candidate) * update * (1 - update)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[step]

        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ hidden[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("sw,shw->h", d_attn_scores, states),
            "output": pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["offset"], backward


class Adam:
    """The Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(
        self, weights: Weights, learning_rates: dict[str, float], decay: float
    ):
        self._weights = weights
        self._rates = learning_rates
        self._decay = decay
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._n_steps = 0

    def step(self, gradients: Weights, lr_scale: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient * gradient - self._square[name])
            mean = self._mean[name] / (1 - 0.9**self._n_steps)
            rms = np.sqrt(self._square[name] / (1 - 0.99**self._n_steps)) + 1e-6
            update = mean / rms + self._decay * self._weights[name]
            self._weights[name] -= lr_scale * self._rates[name] * update
