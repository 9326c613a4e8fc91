"""A bidirectional GRU with attention pooling and a single logistic output."""

import numpy as np

from playlytics.llm.classify.training import Weights, sigmoid, softmax


class AttentiveGru:
    """Scores vector sequences, given as an array of shape (steps, batch, input_dim).

    Both directions are computed together along a separate axis. Internal arrays put the batch axis
    last so that each gate is a contiguous block.
    """

    def __init__(self, input_dim: int, hidden_dim: int, rng: np.random.Generator):
        self._hidden = hidden_dim
        # Initialise attention to favour hidden states that predict the positive class.
        readout = rng.choice([-1.0, 1.0], 2 * hidden_dim)
        weights = {
            "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
            "recurrent": rng.normal(0, 0.1, (2, 3 * hidden_dim, hidden_dim)),
            "bias": np.zeros((2, 3 * hidden_dim, 1)),
            "attention": readout,
            "output": readout,
            "output_bias": np.array([-2.0]),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, sequences: np.ndarray) -> np.ndarray:
        """Return one logit per sequence."""
        return self._pool(self._run(_stack_bidirectional(sequences), None))[0]

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean log loss gradients with respect to the weights and ``sequences``."""
        weights = self.weights
        dim = self._hidden
        cache = []
        inputs = _stack_bidirectional(sequences)
        states = self._run(inputs, cache)
        logits, attn_weights, step_logits = self._pool(states)
        d_logits = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (
            step_logits - (attn_weights * step_logits).sum(axis=0)
        )
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = np.stack([d_states[:, :dim], d_states[::-1, dim:]], axis=1)

        d_input_proj = np.empty((len(cache), 2, 3 * dim, len(labels)), logits.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, reset, update, recurrent_term, candidate = cache[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_recurrent += d_hidden_proj @ prev_state.mT
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("ths,ts->h", states, d_attn_scores),
            "output": np.einsum("ths,ts->h", states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).mT

    def _run(self, inputs: np.ndarray, cache: list | None) -> np.ndarray:
        """Run the forward pass and return the hidden states of both directions at each step.

        If ``cache`` is provided, the activations needed for backpropagation are appended to it.
        """
        weights, dim = self.weights, self._hidden
        states = np.zeros((len(inputs) + 1, 2, dim, inputs.shape[3]), inputs.dtype)
        for step, prev_state in enumerate(states[:-1]):
            input_proj = weights["input"] @ inputs[step] + weights["bias"]
            hidden_proj = weights["recurrent"] @ prev_state
            gates = sigmoid(input_proj[:, : 2 * dim] + hidden_proj[:, : 2 * dim])
            reset = gates[:, :dim]
            update = gates[:, dim:]
            recurrent_term = hidden_proj[:, 2 * dim :]
            candidate = np.tanh(input_proj[:, 2 * dim :] + reset * recurrent_term)
            np.add(candidate, update * (prev_state - candidate), out=states[step + 1])
            if cache is not None:
                cache.append((prev_state, reset, update, recurrent_term, candidate))
        return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attn_weights = softmax(self.weights["attention"] @ states, axis=0)
        step_logits = self.weights["output"] @ states
        return (
            (attn_weights * step_logits).sum(axis=0) + self.weights["output_bias"],
            attn_weights,
            step_logits,
        )


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1).mT
