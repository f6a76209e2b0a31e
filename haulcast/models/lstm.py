"""Forward and backward passes for a single-layer LSTM with a linear output layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _StepCache(NamedTuple):
    """One time step's activations, cached for the backward pass. Layer inputs end in a constant 1 for the bias."""

    cell_input: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    readout_input: np.ndarray


@dataclass(frozen=True)
class Lstm:
    """LSTM dimensions. Weights are passed as one flat vector, which is easy to average across tasks and to save."""

    n_inputs: int
    n_hidden: int
    n_outputs: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with the forget gate biases set to 1."""
        fan_in = self.n_inputs + self.n_hidden + 1
        n_weights = 4 * self.n_hidden * fan_in + self.n_outputs * (self.n_hidden + 1)
        weights = np.random.default_rng(seed).normal(0, fan_in**-0.5, n_weights)
        cell_weights, _ = self._split(weights)
        cell_weights[self.n_hidden : 2 * self.n_hidden, -1] = 1.0
        return weights

    def run(
        self, weights: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Run the forward pass and return the outputs and a function mapping output gradients to weight gradients.

        Inputs and outputs have shape ``(steps, channels, sequences)``.
        """
        cell_weights, readout_weights = self._split(weights)
        hidden, cell = np.zeros((2, self.n_hidden, inputs.shape[2]), inputs.dtype)
        bias_input = np.ones_like(hidden[:1])
        caches = []
        for step_inputs in inputs:
            cell_input = np.concatenate([step_inputs, hidden, bias_input])
            preactivations = (cell_weights @ cell_input).reshape(4, self.n_hidden, -1)
            gates = sigmoid(preactivations[:3])
            candidate = np.tanh(preactivations[3])
            input_gate, forget_gate, output_gate = gates
            previous_cell = cell
            cell = input_gate * candidate + forget_gate * cell
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            caches.append(
                _StepCache(
                    cell_input,
                    gates,
                    candidate,
                    previous_cell,
                    tanh_cell,
                    np.concatenate([hidden, bias_input]),
                )
            )
        outputs = np.stack([readout_weights @ cache.readout_input for cache in caches])
        return outputs, partial(self._backward, weights, caches)

    def _backward(
        self, weights: np.ndarray, caches: list[_StepCache], d_outputs: np.ndarray
    ) -> np.ndarray:
        cell_weights, readout_weights = self._split(weights)
        gradient = np.zeros_like(weights)
        d_cell_weights, d_readout_weights = self._split(gradient)
        d_hidden = d_cell = 0.0
        for cache, d_output in zip(reversed(caches), d_outputs[::-1]):
            input_gate, forget_gate, output_gate = cache.gates
            d_readout_weights += d_output @ cache.readout_input.T
            d_hidden = d_hidden + readout_weights[:, :-1].T @ d_output
            d_cell = d_cell + d_hidden * output_gate * (1 - cache.squashed_cell**2)
            d_gates = np.stack(
                [
                    d_cell * cache.candidate,
                    d_cell * cache.previous_cell,
                    d_hidden * cache.squashed_cell,
                ]
            )
            d_candidate = d_cell * input_gate
            d_preactivations = np.concatenate(
                [
                    *(d_gates * cache.gates * (1 - cache.gates)),
                    d_candidate * (1 - cache.candidate**2),
                ]
            )
            d_cell_weights += d_preactivations @ cache.cell_input.T
            d_hidden = cell_weights[:, self.n_inputs : -1].T @ d_preactivations
            d_cell = d_cell * forget_gate
        return gradient

    def _split(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the cell weights (input, forget and output gates, then candidate) and the readout weights."""
        cell_weights, readout_weights = np.split(
            weights, [-self.n_outputs * (self.n_hidden + 1)]
        )
        return cell_weights.reshape(4 * self.n_hidden, -1), readout_weights.reshape(
            self.n_outputs, -1
        )
