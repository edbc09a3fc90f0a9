"""A small bidirectional LSTM that predicts a probability for every item of a sequence.

Items pass through a dense layer, then one LSTM per direction; the output layer takes all three results. Sequences are
concatenated in one matrix, and step ``t`` processes item ``t`` of those that are long enough, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from winnowry.llm.boosting import sigmoid

_DIRECTIONS = ("ahead", "back")


class SequenceLabeller:
    def __init__(
        self, input_size: int, width: int = 24, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        self.width = width
        weights = {
            "dense": rng.normal(0, 0.05, (input_size, width)),
            "dense_bias": np.full(width, 0.1),
            "output": rng.normal(0, 0.1, 3 * width),
            "output_bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            # Columns: input, forget and output gates, then the cell candidate. Rows: embedding, then hidden state.
            weights[direction] = rng.normal(
                0, (2 * width) ** -0.5, (2 * width, 4 * width)
            )
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], width)
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer. Items are embedded independently, so a long sequence can be split into batches."""
        return np.maximum(
            features @ self.weights["dense"] + self.weights["dense_bias"], 0
        )

    def predict(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each embedded item's probability of label 1, given the ``lengths`` of the concatenated sequences."""
        return self._output(
            np.hstack(
                [
                    embeddings,
                    *(
                        self._run(direction, embeddings, lengths)
                        for direction in _DIRECTIONS
                    ),
                ]
            )
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.02,
    ) -> None:
        """Train with Adam on ``steps`` batches of (features, lengths, labels), decaying the learning rate linearly."""
        m, v = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = lr * (1 - step / (steps + 1))
            for name, gradient in self.gradients(*batch).items():
                m[name] += 0.1 * (gradient - m[name])
                v[name] += 0.01 * (gradient**2 - v[name])
                update = (
                    m[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(v[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= step_size * update

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy. Items labelled NaN provide context but add no loss."""
        embeddings = self.embed(features)
        tapes = {direction: [] for direction in _DIRECTIONS}
        activations = np.hstack(
            [
                embeddings,
                *(
                    self._run(direction, embeddings, lengths, tapes[direction])
                    for direction in _DIRECTIONS
                ),
            ]
        )
        d_logits = np.nan_to_num(self._output(activations) - labels) / len(labels)
        gradients = {
            "output": d_logits @ activations,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_embeddings, *d_states_by_direction = np.hsplit(
            np.outer(d_logits, self.weights["output"]), 3
        )
        for direction, d_states in zip(_DIRECTIONS, d_states_by_direction):
            gradients[direction], gradients[f"{direction}_bias"] = self._unroll(
                direction, tapes[direction], d_states, d_embeddings
            )
        d_embeddings *= embeddings > 0
        return gradients | {
            "dense": features.T @ d_embeddings,
            "dense_bias": d_embeddings.sum(axis=0),
        }

    def _output(self, activations: np.ndarray) -> np.ndarray:
        return sigmoid(
            activations @ self.weights["output"] + self.weights["output_bias"]
        )

    def _run(
        self,
        direction: str,
        embeddings: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return one direction's hidden state for every item, recording values for the backward pass on ``tape``."""
        width = self.width
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        lengths = lengths[order]
        starts, stride = (ends - lengths, 1) if direction == "ahead" else (ends - 1, -1)
        states = np.empty_like(embeddings)
        hidden = cell = np.zeros((len(lengths), width), embeddings.dtype)
        for t, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            rows = starts[:num_active] + stride * t
            prev_cell = cell[:num_active]
            inputs = np.concatenate([embeddings[rows], hidden[:num_active]], axis=1)
            preactivations = (
                inputs @ self.weights[direction] + self.weights[f"{direction}_bias"]
            )
            gates = sigmoid(preactivations[:, : 3 * width])
            candidate = np.tanh(preactivations[:, 3 * width :])
            cell = (
                gates[:, :width] * candidate + gates[:, width : 2 * width] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[rows] = hidden = gates[:, 2 * width :] * tanh_cell
            if tape is not None:
                tape.append((rows, inputs, gates, candidate, prev_cell, tanh_cell))
        return states

    def _unroll(
        self, direction: str, tape: list, d_states: np.ndarray, d_embeddings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time: return one direction's gradients and accumulate into ``d_embeddings``."""
        width = self.width
        weights = self.weights[direction]
        d_weights = np.zeros_like(weights)
        d_bias = np.zeros_like(self.weights[f"{direction}_bias"])
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), width), weights.dtype
        )
        for rows, inputs, gates, candidate, prev_cell, tanh_cell in reversed(tape):
            num_active = len(rows)
            d_hidden = d_states[rows] + d_hidden_next[:num_active]
            d_cell = (
                d_hidden * gates[:, 2 * width :] * (1 - tanh_cell**2)
                + d_cell_next[:num_active]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell], axis=1
            )
            d_candidate = d_cell * gates[:, :width] * (1 - candidate**2)
            d_preactivations = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate], axis=1
            )
            d_weights += inputs.T @ d_preactivations
            d_bias += d_preactivations.sum(axis=0)
            d_inputs = d_preactivations @ weights.T
            d_embeddings[rows] += d_inputs[:, :width]
            d_hidden_next[:num_active], d_cell_next[:num_active] = (
                d_inputs[:, width:],
                d_cell * gates[:, width : 2 * width],
            )
        return d_weights, d_bias
