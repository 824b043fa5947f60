"""A hidden Markov model with a batched, scaled forward-backward algorithm.

Each time step is vectorised across all sequences in a batch. Long sequences are split into segments
so that one outlier does not force a long serial tail. Products of the segments' transfer matrices
give the exact state distributions at the boundaries, so the segments can be processed in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

STRETCH = 1024


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``emission[symbol, state]`` and ``transition[state, next]``.

    ``start`` is the state distribution before the first transition.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence. Sequences must not be empty."""
        trellis = _Trellis(self, sequences)
        _, scales = trellis.forward()
        return np.bincount(
            sequences.owners()[trellis.places], np.log10(scales), len(sequences)
        )

    def expected_counts(self, sequences: RaggedArray) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked by row."""
        trellis = _Trellis(self, sequences)
        state_probs, scales = trellis.forward()
        beta, steps = trellis.exits, trellis.steps
        last_idx = steps.offsets[trellis.lengths - 1] + np.arange(len(beta))
        beta /= (state_probs[last_idx] * beta).sum(axis=1, keepdims=True)
        transitions = np.zeros_like(self.transition)
        for step in reversed(range(len(steps))):
            step_slice = slice(*steps.offsets[step : step + 2])
            n_active = step_slice.stop - step_slice.start
            state_probs[step_slice] *= beta[:n_active]
            weighted_beta = (
                self.emission.take(steps[step], 0)
                * beta[:n_active]
                / scales[step_slice, None]
            )
            prev_alpha = (
                state_probs[steps.offsets[step - 1] :] if step else trellis.entries
            )
            transitions += prev_alpha[:n_active].T @ weighted_beta
            beta[:n_active] = weighted_beta @ self.transition.T

        starts = (trellis.entries * beta)[trellis.is_opening].sum(axis=0)
        emissions = [
            np.bincount(steps.values, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        return np.vstack(
            [starts, transitions * self.transition, np.column_stack(emissions)]
        )


class _Trellis:
    """Sequence segments sorted by descending length, with their symbols in time-major order.

    ``entries`` holds the state distribution before each segment. ``exits`` holds the backward
    probabilities after it: the likelihood of the rest of the sequence from each state, up to scale.
    """

    def __init__(self, model: HiddenMarkovModel, sequences: RaggedArray) -> None:
        self.model = model
        segments = RaggedArray(
            np.empty(0), lengths_to_offsets(-(-sequences.lengths() // STRETCH))
        )
        seq_idx = segments.owners()
        segment_rank = np.arange(len(seq_idx)) - segments.offsets[seq_idx]
        starts = sequences.offsets[seq_idx] + segment_rank * STRETCH
        lengths = np.minimum(sequences.offsets[seq_idx + 1] - starts, STRETCH)
        order = np.argsort(-lengths, kind="stable")

        entries = np.tile(model.start, (len(seq_idx), 1))
        exits = np.ones_like(entries)
        transfers = np.empty((len(seq_idx), *model.transition.shape))
        split_idx = order[segments.lengths()[seq_idx[order]] > 1]
        transfers[split_idx] = self._transfers(
            _to_time_major(sequences.values, starts[split_idx], lengths[split_idx])[0]
        )
        continuations = np.flatnonzero(segment_rank)
        for segment in continuations:
            entries[segment] = _normalize(entries[segment - 1] @ transfers[segment - 1])
        for segment in continuations[::-1]:
            exits[segment - 1] = _normalize(transfers[segment] @ exits[segment])

        self.entries = entries[order]
        self.exits = exits[order]
        self.lengths = lengths[order]
        self.is_opening = segment_rank[order] == 0
        self.steps, self.places = _to_time_major(
            sequences.values, starts[order], self.lengths
        )

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass.

        Returns the state distribution after each symbol and the scaling factors, which are the
        probabilities of each symbol given the preceding ones.
        """
        model, steps = self.model, self.steps
        alphas = np.empty((len(steps.values), len(model.start)))
        scales = np.empty(len(steps.values))
        ones = np.ones(len(model.start))
        alpha = self.entries
        for step in range(len(steps)):
            step_slice = slice(*steps.offsets[step : step + 2])
            symbols = steps.values[step_slice]
            alpha = np.matmul(
                alpha[: len(symbols)], model.transition, out=alphas[step_slice]
            )
            alpha *= model.emission.take(symbols, 0)
            scales[step_slice] = alpha @ ones
            alpha /= scales[step_slice, None]
        return alphas, scales

    def _transfers(self, steps: RaggedArray) -> np.ndarray:
        """Compute each segment's transfer matrix, up to scale.

        Entry ``[i, j]`` is the probability of emitting the segment and ending in state ``j``,
        starting from state ``i``.
        """
        n_states = len(self.model.start)
        products = np.tile(np.eye(n_states), (len(steps[0]) if len(steps) else 0, 1, 1))
        for symbols in (steps[step] for step in range(len(steps))):
            active = products[: len(symbols)]
            emissions = (
                self.model.emission.take(symbols, 0) / active.sum(axis=(1, 2))[:, None]
            )
            propagated = active.reshape(-1, n_states) @ self.model.transition
            np.multiply(
                propagated.reshape(active.shape), emissions[:, None, :], out=active
            )
        return products


def _to_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the active segments' symbols at each time step, and their original positions."""
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    segment_idx = RaggedArray(
        concat_ranges(np.zeros_like(n_active), n_active), lengths_to_offsets(n_active)
    )
    positions = starts[segment_idx.values] + segment_idx.owners()
    return (
        RaggedArray(symbols[positions].astype(np.intp), segment_idx.offsets),
        positions,
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum()
