"""A small bidirectional LSTM with a conditional random field (CRF) output layer, implemented in NumPy.

Arrays have shape (step, ..., window), so each time step is vectorised across all windows. Tag 0 is the
background tag.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_MAX_GRADIENT_NORM = 5.0


class Network(NamedTuple):
    """Model weights. ``gates`` and ``readout`` have one matrix per direction; ``transitions`` is indexed [from, to]."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, n_symbols: int, n_tags: int, n_inputs: int, n_hidden: int, seed: int = 0
    ) -> "Network":
        normal = np.random.default_rng(seed).normal
        gates = normal(0, 0.15, (2, 4 * n_hidden, n_hidden + n_inputs + 1))
        # The last input is a constant 1 for the bias. A positive forget gate bias preserves state early in training.
        gates[:, n_hidden : 2 * n_hidden, -1] += 0.75
        weights = (
            normal(0, 1, (n_inputs, n_symbols)),
            gates,
            normal(0, 0.2, (2, n_tags, n_hidden)),
            2 * np.eye(n_tags),
        )
        return cls(*(matrix.astype(np.float32) for matrix in weights))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return emission scores of shape (step, tag, window). Save activations for backprop in ``cache``, if given."""
        (n_steps, n_windows), (_, n_tags, n_hidden), dtype = (
            symbols.shape,
            self.readout.shape,
            self.gates.dtype,
        )
        inputs = np.zeros((2, self.gates.shape[2], n_windows), dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, :n_hidden]
        cell = np.zeros((2, n_hidden, n_windows), dtype)
        gates = np.empty((2, 4 * n_hidden, n_windows), dtype)
        buffer = np.empty_like(cell)
        sigmoids, (in_gate, forget_gate, out_gate, candidate) = gates[
            :, : 3 * n_hidden
        ], np.split(gates, 4, axis=1)
        scores = np.empty((n_steps, 2, n_tags, n_windows), dtype)
        for step in range(n_steps):
            self.embedding.take(symbols[step], 1, inputs[0, n_hidden:-1], "clip")
            self.embedding.take(symbols[-1 - step], 1, inputs[1, n_hidden:-1], "clip")
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            # The sigmoid is a shifted and scaled tanh, so one tanh call covers all four gates.
            sigmoids += 1
            sigmoids *= 0.5
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=buffer)
            np.multiply(out_gate, np.tanh(cell, out=buffer), out=hidden)
            np.matmul(self.readout, hidden, out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tags, with shape (step, window), using Viterbi decoding."""
        # Scores are relative to the background tag, so an all-background window scores exactly zero.
        scores = emissions - emissions[:, :1]
        transitions = self.transitions - self.transitions[0, 0]
        for step in range(1, len(scores)):
            scores[step] += (scores[step - 1, :, None] + transitions[:, :, None]).max(0)
        tags = np.zeros((len(scores), scores.shape[2]), np.int8)
        if len(tagged_windows := np.flatnonzero(scores[-1].max(0) > 0)):
            scores = scores[:, :, tagged_windows]
            next_transition = 0
            for step in reversed(range(len(scores))):
                tags[step, tagged_windows] = tag = (
                    scores[step] + next_transition
                ).argmax(0)
                next_transition = transitions[:, tag]
        return tags

    def _field_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the CRF negative log likelihood and its gradients (expected minus observed counts)."""
        max_score = emissions.max(1, keepdims=True)
        unary = np.exp(emissions - max_score, dtype=np.float64)
        pairwise = np.exp(self.transitions, dtype=np.float64)
        forward = unary.copy()
        backward = np.ones_like(unary)
        scale = np.empty_like(max_score, np.float64)
        for step in range(len(unary)):
            if step:
                forward[step] *= pairwise.T @ forward[step - 1]
            scale[step] = forward[step].sum(0)
            forward[step] /= scale[step]
        unary /= scale
        for step in reversed(range(1, len(unary))):
            backward[step - 1] = pairwise @ (unary[step] * backward[step])

        one_hot = (tags[:, None] == np.arange(len(pairwise))[:, None]).astype(
            np.float64
        )
        observed_trans = np.tensordot(one_hot[:-1], one_hot[1:], ((0, 2), (0, 2)))
        expected_trans = pairwise * np.tensordot(
            forward[:-1], (unary * backward)[1:], ((0, 2), (0, 2))
        )
        loss = (
            (np.log(scale) + max_score).sum()
            - (one_hot * emissions).sum()
            - (observed_trans * self.transitions).sum()
        )
        return (
            loss,
            (forward * backward - one_hot).astype(emissions.dtype),
            expected_trans - observed_trans,
        )

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log likelihood summed over windows, and its gradients by backpropagation through time."""
        cache, n_hidden = [], self.readout.shape[2]
        loss, d_emissions, d_transitions = self._field_gradients(
            self.emissions(symbols, cache), tags
        )
        inputs, gates, prev_cell = map(np.stack, zip(*cache))
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cell = np.tanh(forget_gate * prev_cell + in_gate * candidate)
        sigmoid_derivs = (
            2 * gates[:, :, : 3 * n_hidden] * (1 - gates[:, :, : 3 * n_hidden])
        )
        d_gates = np.concatenate([sigmoid_derivs, 1 - candidate**2], 2)
        d_gates *= np.concatenate([candidate, prev_cell, tanh_cell, in_gate], 2)

        d_scores = np.stack([d_emissions, d_emissions[::-1]], 1)
        d_hidden_out = self.readout.mT @ d_scores
        cell_deriv = out_gate * (1 - tanh_cell**2)
        d_inputs = np.empty_like(inputs)
        d_hidden_next = 0
        d_cell = 0
        for step in reversed(range(len(cache))):
            d_hidden = d_hidden_out[step] + d_hidden_next
            d_cell = d_cell + d_hidden * cell_deriv[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], 1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_hidden_next = d_inputs[step, :, :n_hidden]
            d_cell = d_cell * forget_gate[step]

        ids = np.stack([symbols, symbols[::-1]], 1).ravel()
        d_features = np.moveaxis(d_inputs[:, :, n_hidden:-1], 2, 0)
        d_embedding = np.stack(
            [
                np.bincount(ids, grad.ravel(), self.embedding.shape[1])
                for grad in d_features
            ]
        )
        d_readout = (d_scores @ (out_gate * tanh_cell).mT).sum(0)
        return loss, Network(
            d_embedding, (d_gates @ inputs.mT).sum(0), d_readout, d_transitions
        )

    def fitted(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> "Network":
        """Return a copy trained with one Adam step per (symbols, tags) batch, at the corresponding learning rate."""
        network = Network(*(matrix.copy() for matrix in self))
        first_moments, second_moments = (
            [np.zeros(matrix.shape) for matrix in self] for _ in range(2)
        )
        for step, (lr, (symbols, tags)) in enumerate(zip(learning_rates, batches), 1):
            _, gradients = network.gradients(symbols, tags)
            norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(symbols.shape[1], norm / _MAX_GRADIENT_NORM)
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )
        return network
