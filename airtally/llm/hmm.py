"""A hidden Markov model over integer symbols (Rabiner, 1989), vectorized across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import Ragged

_SELF_TRANSITION_PROB = 0.8
"""Initial self-transition weight. Sticky states can capture a text's language or style."""

_PRIOR_EMISSIONS = 100.0
"""Pseudocount for smoothing each state's emissions, distributed by overall symbol frequency."""

_PRIOR_TRANSITIONS = 0.1


class _ForwardStep(NamedTuple):
    """One time step for a batch of sequences. ``scale`` is P(symbol | all previous symbols)."""

    symbols: np.ndarray
    emitted: np.ndarray
    belief: np.ndarray
    scale: np.ndarray


class Hmm(NamedTuple):
    """HMM parameters: ``start[i]``, transitions ``moves[i, j]`` (i to j), ``emissions[symbol, i]``."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def guess(cls, symbol_probs: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialize a model by randomly perturbing the overall symbol frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_probs), n_states)
        )
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            _normalize_counts(np.ones(n_states), 0),
            transitions,
            _normalize_counts(symbol_probs[:, None] * noise, 0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, symbol_probs: np.ndarray) -> "Hmm":
        """Run the M-step: estimate a model from summed ``expected_counts``."""
        start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            _normalize_counts(start[0] + _PRIOR_TRANSITIONS, 0),
            _normalize_counts(transitions + _PRIOR_TRANSITIONS, 1),
            _normalize_counts(emissions + _PRIOR_EMISSIONS * symbol_probs[:, None], 0),
        )

    def astype(self, dtype: type) -> "Hmm":
        return type(self)(*(table.astype(dtype) for table in self))

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        order = np.argsort(-sequences.lengths, kind="stable")
        totals = np.zeros(len(order))
        for step in self._forward(sequences, order):
            totals[: len(step.scale)] += np.log10(step.scale)
        return totals[np.argsort(order)]

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run the E-step and return the stacked expected counts.

        The result has one start row, one transition row per state and one emission row per symbol.
        """
        order = np.argsort(-sequences.lengths, kind="stable")
        steps = list(self._forward(sequences, order))
        transitions = np.zeros(self.moves.shape)
        weighted_beta = np.zeros((0, len(self.start)), self.start.dtype)
        for _, emission_probs, belief, scale in reversed(steps):
            n_continuing = len(weighted_beta)
            transitions += belief[:n_continuing].T @ weighted_beta
            beta = weighted_beta @ self.moves.T
            belief[:n_continuing] *= beta
            weighted_beta = emission_probs / scale[:, None]
            weighted_beta[:n_continuing] *= beta

        symbols = np.concatenate([step.symbols for step in steps])
        posteriors = np.empty((len(self.start), len(symbols)))
        np.concatenate([step.belief.T for step in steps], axis=1, out=posteriors)
        emissions = [
            np.bincount(symbols, weights, len(self.emissions)) for weights in posteriors
        ]
        start_counts = steps[0].belief.sum(axis=0)
        return np.vstack(
            [start_counts, transitions * self.moves, np.column_stack(emissions)]
        )

    def _forward(
        self, sequences: Ragged, longest_first: np.ndarray
    ) -> Iterator[_ForwardStep]:
        """Run the scaled forward algorithm. Step t covers the sequences longer than t."""
        starts = sequences.starts[longest_first]
        lengths = sequences.lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        state_prior = self.start[None, :]
        ones = np.ones_like(self.start)
        for step, n_active in enumerate(active_counts.tolist()):
            symbols = sequences.values.take(starts[:n_active] + step).astype(np.intp)
            emission_probs = self.emissions.take(symbols, axis=0)
            belief = emission_probs * state_prior[:n_active]
            scale = belief @ ones
            belief /= scale[:, None]
            state_prior = belief @ self.moves
            yield _ForwardStep(symbols, emission_probs, belief, scale)


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)
