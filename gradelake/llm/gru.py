"""A gated recurrent network (Cho et al., 2014) over symbols, as it runs inside one task.

The output is class-factored (Goodman, 2001): with ``width`` classes of ``width`` symbols each, the
probability of a symbol is that of its class times that of the symbol within the class. That takes
two softmaxes of ``width`` in place of one of ``width`` squared.

A stream of documents is read in parallel *lanes*, a window of steps at a time. The state is carried
from each window to the next, and is reset only after the symbol that ends a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

EOS_ID = 0

_MAX_LANES = 256
_MIN_UPDATES = 100
_SCORING_WINDOW = 32
_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Views of one flat vector. The three gates are update, reset and candidate, in that order."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """The shape of a network with ``hidden`` units. Its parameters are passed as a flat vector."""

    hidden: int = 16
    width: int = 32

    @property
    def symbols(self) -> int:
        return self.width**2

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden, width = self.hidden, self.width
        gates = [(3, hidden, hidden), (3, hidden, hidden), (3, 1, hidden)]
        output = [
            (width, hidden),
            (width, 1),
            (width, width, hidden),
            (width, width, 1),
        ]
        return [(self.symbols, hidden), *gates, *output]

    def view(self, flat: np.ndarray) -> Weights:
        ends = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return Weights(*map(np.reshape, np.split(flat, ends[:-1]), self._shapes()))

    def initial(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Random parameters with which the network predicts these symbol frequencies."""
        flat = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.view(flat)
        random = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = random.normal(0, self.hidden**-0.5, matrix.shape)
        # Units start with memories of different lengths, so that some outlast a window.
        weights.gate_bias[0, 0] = np.linspace(-1, 3, self.hidden)
        by_class = frequencies.reshape(self.width, self.width, 1)
        weights.class_bias[:] = np.log(by_class.sum(axis=1) / frequencies.sum())
        weights.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return flat

    def train(
        self, flat: np.ndarray, stream: np.ndarray, window: int, rate: float
    ) -> np.ndarray:
        """One pass of Adam over the stream, with backpropagation truncated to each window."""
        lanes = int(np.clip(len(stream) // (window * _MIN_UPDATES), 1, _MAX_LANES))
        flat, mean, square = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
        state = np.zeros((lanes, self.hidden), flat.dtype)
        bounds = np.arange(lanes + 1) * len(stream) // lanes
        fast, slow = _ADAM_DECAYS
        for step, (places, real) in enumerate(_iter_windows(bounds, window), 1):
            shares = real / real.sum()
            inputs = stream[places - 1]
            targets = stream[places]
            gradient, state = self.gradient(
                flat, state[: real.shape[1]], inputs, targets, shares
            )
            gradient /= max(1, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM)
            mean += (1 - fast) * (gradient - mean)
            square += (1 - slow) * (gradient * gradient - square)
            corrected = rate * math.sqrt(1 - slow**step) / (1 - fast**step)
            flat -= corrected * mean / (np.sqrt(square) + 1e-6)
        return flat

    def log_probabilities(self, flat: np.ndarray, stream: np.ndarray) -> np.ndarray:
        """The natural log probability of each symbol, given all of its document before it."""
        weights = self.view(flat)
        result = np.zeros(len(stream), flat.dtype)
        starts = np.append(0, np.flatnonzero(stream == EOS_ID) + 1)
        even = np.arange(_MAX_LANES + 1) * len(stream) // _MAX_LANES
        bounds = np.unique(starts[np.searchsorted(starts, even)])
        state = np.zeros((len(bounds) - 1, self.hidden), flat.dtype)
        for places, real in _iter_windows(bounds, _SCORING_WINDOW):
            states = _ForwardPass(
                weights, state[: real.shape[1]], stream[places - 1]
            ).states
            state, places = states[-1], places[real]
            result[places] = _HierarchicalSoftmax(
                weights, states[real], stream[places]
            ).log_probabilities()
        return result

    def gradient(
        self,
        flat: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        shares: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's log loss, weighted by ``shares``, and the state after it."""
        weights = self.view(flat)
        gradient = np.zeros_like(flat)
        into = self.view(gradient)
        recurrence = _ForwardPass(weights, state, inputs)
        states = recurrence.states
        prediction = _HierarchicalSoftmax(
            weights, states.reshape(-1, self.hidden), targets.ravel()
        )
        by_state = prediction.backward(shares.ravel().astype(flat.dtype), into)
        recurrence.backward(by_state.reshape(states.shape), into)
        return gradient, states[-1]


def _iter_windows(
    bounds: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per window, the places in the stream by step and lane, and which of them are not padding.

    Lanes go longest first, and drop off the end as they finish.
    """
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    for done in range(0, lengths.max(initial=0), steps):
        active = np.count_nonzero(lengths > done)
        ahead = np.arange(done, done + steps)[:, None]
        yield starts[:active] + np.minimum(
            ahead, lengths[:active] - 1
        ), ahead < lengths[:active]


class _ForwardPass:
    """The forward pass over one window, keeping what the backward pass needs."""

    def __init__(self, weights: Weights, state: np.ndarray, inputs: np.ndarray) -> None:
        self._weights = weights
        self._inputs = inputs
        self._steps = []
        self._embedded = weights.embedding.take(inputs, axis=0)
        self._gates = self._embedded[:, None] @ weights.from_input
        self._gates += np.repeat(weights.gate_bias, inputs.shape[1], axis=1)
        self.states = np.empty_like(self._embedded)
        for gates, opens, after in zip(self._gates, inputs == EOS_ID, self.states):
            state = state.copy()
            state[opens] = 0
            recalled = state @ weights.from_state
            gates[:2] = 0.5 + 0.5 * np.tanh(0.5 * (gates[:2] + recalled[:2]))
            update, reset, candidate = gates
            np.tanh(candidate + reset * recalled[2], out=candidate)
            self._steps.append((state, recalled[2], opens))
            state = np.add(candidate, update * (state - candidate), out=after)

    def backward(self, by_state: np.ndarray, into: Weights) -> None:
        weights = self._weights
        by_gate = np.empty_like(self._gates)
        back, carried = weights.from_state.mT.copy(), 0
        for step in reversed(range(len(self._steps))):
            before, recalled, opens = self._steps[step]
            update, reset, candidate = self._gates[step]
            total = by_state[step] + carried
            renewed = total * (1 - update)
            by_gate[step, 0] = renewed * update * (before - candidate)
            by_gate[step, 2] = renewed * (1 - candidate * candidate)
            through_reset = by_gate[step, 2] * reset
            by_gate[step, 1] = through_reset * recalled * (1 - reset)
            by_recalled = by_gate[step].copy()
            by_recalled[2] = through_reset
            into.from_state[:] += before.T @ by_recalled
            carried = total * update + (by_recalled @ back).sum(axis=0)
            carried[opens] = 0

        into.gate_bias[:] = by_gate.sum(axis=0).sum(axis=1, keepdims=True)
        into.from_input[:] = (self._embedded.mT[:, None] @ by_gate).sum(axis=0)
        by_input = (by_gate @ weights.from_input.mT.copy()).sum(axis=1)
        hidden = by_input.shape[-1]
        cells = self._inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
        into.embedding.flat = np.bincount(
            cells.ravel(), by_input.ravel(), into.embedding.size
        )


class _HierarchicalSoftmax:
    """Both softmaxes for some states, as columns sorted by the class of their targets."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        width = len(weights.to_class)
        self._weights = weights
        self._order = np.argsort(targets // width, kind="stable")
        self._states = states.take(self._order, axis=0)
        self._chosen = np.divmod(targets[self._order], width)
        edges = pairwise(
            np.searchsorted(self._chosen[0], np.arange(width + 1)).tolist()
        )
        self._classes = [
            (each, slice(a, b)) for each, (a, b) in enumerate(edges) if a < b
        ]

        members = np.empty((width, len(targets)), states.dtype)
        for each, span in self._classes:
            scores = weights.to_member[each] @ self._states[span].T
            members[:, span] = scores + weights.member_bias[each]
        self._logits = [weights.to_class @ self._states.T + weights.class_bias, members]
        for logits in self._logits:
            logits -= logits.max(axis=0)

    def log_probabilities(self) -> np.ndarray:
        columns = np.arange(len(self._order))
        result = np.empty(len(columns), self._states.dtype)
        result[self._order] = sum(
            logits[chosen, columns] - np.log(np.exp(logits).sum(axis=0))
            for logits, chosen in zip(self._logits, self._chosen)
        )
        return result

    def backward(self, shares: np.ndarray, into: Weights) -> np.ndarray:
        """Fill in the gradient of the output layers, and return that of the states."""
        shares, columns = shares[self._order], np.arange(len(shares))
        by_class, by_member = errors = [np.exp(logits) for logits in self._logits]
        for error, chosen in zip(errors, self._chosen):
            error *= shares / error.sum(axis=0)
            error[chosen, columns] -= shares

        into.to_class[:] = by_class @ self._states
        into.class_bias[:] = by_class.sum(axis=1, keepdims=True)
        by_state = by_class.T @ self._weights.to_class
        for each, span in self._classes:
            into.to_member[each] = by_member[:, span] @ self._states[span]
            into.member_bias[each] = by_member[:, span].sum(axis=1, keepdims=True)
            by_state[span] += by_member[:, span].T @ self._weights.to_member[each]
        unsorted = np.empty_like(self._order)
        unsorted[self._order] = columns
        return by_state.take(unsorted, axis=0)
