"""A discrete hidden Markov model with the scaled forward algorithm and Baum-Welch expected counts.

Notation follows Rabiner (1989). Sequences are batched so that each time step takes only a few matrix operations.
A long sequence would end up in a batch of its own, so it is split into chunks. Transfer matrix products give each chunk
its exact forward and backward boundary conditions, which allows the chunks to be batched as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets, concat_ranges

# Sequences of similar length are processed in batches of roughly this many symbols.
BATCH_SYMBOLS = 300_000
# Chunking doubles the work per symbol, so it is only worthwhile for sequences so long that few fit in a batch.
LONG_SYMBOLS, PIECE_SYMBOLS = 16_384, 512
# A high initial self-transition probability lets states converge on whole passages within a few iterations.
INITIAL_SELF_TRANSITION_PROB = 0.95


class _PackedSequences:
    """Sequences packed in time-major order, longest first. Time step t occupies ``bounds[t] : bounds[t + 1]``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.n_alive = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self.bounds = lengths_to_offsets(self.n_alive).tolist()
        self.sequences = concat_ranges(np.zeros_like(self.n_alive), self.n_alive)
        self.symbols = symbols[
            starts[self.sequences] + np.arange(len(self.n_alive)).repeat(self.n_alive)
        ]
        self.last_places = np.take(self.bounds, lengths - 1) + np.arange(len(lengths))


def _iter_batches(
    symbols: np.ndarray, lengths: np.ndarray, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, _PackedSequences]]:
    order = selected[np.argsort(-lengths[selected], kind="stable")]
    starts = lengths_to_offsets(lengths)
    for batch in filter(
        len,
        np.split(
            order, np.flatnonzero(np.diff(lengths[order].cumsum() // BATCH_SYMBOLS)) + 1
        ),
    ):
        yield batch, _PackedSequences(symbols, starts[batch], lengths[batch])


@dataclass(frozen=True)
class _SequenceChunks:
    """The chunks of all sequences, in order, with their boundary conditions.

    ``owners`` holds each chunk's sequence index, and ``chosen`` holds the indices of the selected chunks.
    ``entering`` is the distribution of a chunk's first state given all earlier symbols. ``leaving`` is proportional to
    the probability of all later symbols given the state that follows the chunk.
    """

    lengths: np.ndarray
    owners: np.ndarray
    chosen: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by ``start[state]``, ``transitions[state, next_state]`` and ``emissions[symbol, state]``.

    Sequences are passed as one concatenated array along with their ``lengths``, which must all be positive.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialise a model whose states differ only by random noise on the given positive symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), n_states))
        transitions = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls.of_counts(
            np.vstack([np.ones(n_states), transitions, frequencies[:, None] * noise])
        )

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Build a model from counts with one column per state.

        The first row holds the start counts, followed by one row per previous state and one row per symbol.
        """
        state_rows, emissions = np.split(counts, [1 + counts.shape[1]])
        state_rows = state_rows / state_rows.sum(axis=1, keepdims=True)
        return cls(state_rows[0], state_rows[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        chunks = self._pieces(symbols, lengths, np.arange(len(lengths)))
        scores = np.empty(len(chunks.lengths))
        for batch, packed in _iter_batches(symbols, chunks.lengths, chunks.chosen):
            scores[batch] = np.bincount(
                packed.sequences,
                np.log10(self._forward(packed, chunks.entering[batch])[1]),
            )
        return np.bincount(chunks.owners, scores, len(lengths))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, selected: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected counts (in ``of_counts`` layout) and log10 likelihood of the ``selected`` sequences."""
        (n_symbols, n_states), chunks = self.emissions.shape, self._pieces(
            symbols, lengths, selected
        )
        counts = np.zeros((1 + n_states + n_symbols, n_states))
        log_likelihood = 0.0
        for batch, packed in _iter_batches(symbols, chunks.lengths, chunks.chosen):
            alphas, scales = self._forward(packed, chunks.entering[batch])
            last_alphas = alphas[packed.last_places]
            exit_weights = chunks.leaving[batch]
            has_next = ~chunks.is_last[batch]
            exit_weights /= (last_alphas @ self.transitions * exit_weights).sum(
                axis=1, keepdims=True
            )
            weights = self._backward(packed, scales, exit_weights)
            first_weights, later_weights = np.split(weights, [len(batch)])
            alphas = alphas.take(
                concat_ranges(np.array(packed.bounds[:-2], int), packed.n_alive[1:]),
                axis=0,
            )
            counts[1 : 1 + n_states] += self.transitions * (
                alphas.T @ later_weights
                + last_alphas[has_next].T @ exit_weights[has_next]
            )
            # Multiplying by the state probabilities given all earlier symbols turns the weights into posteriors.
            first_weights *= chunks.entering[batch]
            later_weights *= alphas @ self.transitions
            counts[0] += first_weights[chunks.is_first[batch]].sum(axis=0)
            counts[1 + n_states :] += np.transpose(
                [
                    np.bincount(packed.symbols, posterior, n_symbols)
                    for posterior in weights.T
                ]
            )
            log_likelihood += np.log10(scales).sum()
        return counts, log_likelihood

    def _pieces(
        self, symbols: np.ndarray, lengths: np.ndarray, selected: np.ndarray
    ) -> _SequenceChunks:
        """Split long sequences into chunks and run chunk-level forward and backward passes over the selected ones."""
        n_chunks = np.where(lengths > LONG_SYMBOLS, -(-lengths // PIECE_SYMBOLS), 1)
        seq_indices = np.arange(len(lengths)).repeat(n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        is_last = chunk_indices == n_chunks[seq_indices] - 1
        is_selected = np.isin(seq_indices, selected)
        sizes = np.where(
            is_last, lengths[seq_indices] - chunk_indices * PIECE_SYMBOLS, PIECE_SYMBOLS
        )
        entry_probs = np.tile(self.start, (len(sizes), 1))
        exit_weights = np.ones((len(sizes), len(self.start)))
        transfer_matrices = {}
        for batch, packed in _iter_batches(
            symbols, sizes, np.flatnonzero(is_selected & (n_chunks[seq_indices] > 1))
        ):
            transfer_matrices.update(
                zip(batch.tolist(), self._transfers(packed), strict=True)
            )
        non_final_chunks = np.flatnonzero(is_selected & ~is_last).tolist()
        for chunk in non_final_chunks:
            forward = entry_probs[chunk] @ transfer_matrices[chunk]
            entry_probs[chunk + 1] = forward / forward.sum()
        for chunk in reversed(non_final_chunks):
            backward = transfer_matrices[chunk + 1] @ exit_weights[chunk + 1]
            exit_weights[chunk] = backward / backward.sum()
        return _SequenceChunks(
            sizes,
            seq_indices,
            np.flatnonzero(is_selected),
            chunk_indices == 0,
            is_last,
            entry_probs,
            exit_weights,
        )

    def _transfers(self, packed: _PackedSequences) -> np.ndarray:
        """Return each sequence's transfer matrix, with ``[i, j]`` proportional to P(symbols, next state j | state i)."""
        n_states = len(self.start)
        products = np.tile(np.eye(n_states), (packed.n_alive[0], 1, 1))
        for begin, end in pairwise(packed.bounds):
            active = products[: end - begin]
            emission_probs = self.emissions.take(packed.symbols[begin:end], axis=0)
            emission_probs /= active.sum(axis=(1, 2))[:, None]
            np.dot(
                (active * emission_probs[:, None]).reshape(-1, n_states),
                self.transitions,
                out=active.reshape(-1, n_states),
            )
        return products

    def _forward(
        self, packed: _PackedSequences, entry_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per position, P(state | symbols so far) and the scale factor P(symbol | earlier symbols)."""
        alphas = self.emissions.take(packed.symbols, axis=0)
        scales = np.empty(len(packed.symbols))
        predicted = entry_probs
        ones = np.ones_like(self.transitions)
        for begin, end in pairwise(packed.bounds):
            step_alphas = alphas[begin:end]
            step_alphas *= predicted[: end - begin]
            totals = step_alphas.dot(ones)
            step_alphas /= totals
            scales[begin:end] = totals[:, 0]
            predicted = step_alphas.dot(self.transitions)
        return alphas, scales

    def _backward(
        self, packed: _PackedSequences, scales: np.ndarray, exit_weights: np.ndarray
    ) -> np.ndarray:
        """Return, per position and state, the scaled probability of the current symbol and all later symbols."""
        weights = self.emissions.take(packed.symbols, axis=0)
        transitions_t = self.transitions.T.copy()
        bounds = packed.bounds
        weights /= scales[:, None]
        weights[packed.last_places] *= exit_weights.dot(transitions_t)
        for prev_begin, begin, end in zip(bounds[-3::-1], bounds[-2::-1], bounds[::-1]):
            prev_weights = weights[prev_begin : prev_begin + end - begin]
            prev_weights *= weights[begin:end].dot(transitions_t)
        return weights
