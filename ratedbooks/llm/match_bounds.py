"""Compute upper bounds on the number of words an alignment can match, for batches of text pairs.

An alignment starts and ends with an *anchor*, a k-mer shared by both texts. It matches only shared
words, and cannot cross a gap between two anchors that contains too few of them. The bounds never
underestimate, so pruning with them saves work without changing the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets, mix64
from ratedbooks.llm.chaining import X_DROP, EDIT_COST, Match
from ratedbooks.llm.words import shingle_hashes

# Word and k-mer hashes are truncated to this many bits; a collision can only loosen a bound.
_CODE_BITS = 20

_PAIR_BATCH_SIZE = 128

Pairs = Sequence[tuple[int, int]]


class MatchBounds(NamedTuple):
    """Upper bounds on matched words before each anchor and from it on, in a text and its source."""

    before: Sequence[int]
    after: Sequence[int]
    source_before: Sequence[int]
    source_after: Sequence[int]

    def through(self, match: Match) -> int:
        """Return an upper bound on the words matched by any alignment containing ``match``."""
        start, source_start, _ = match
        before = min(self.before[start], self.source_before[source_start])
        return before + min(self.after[start], self.source_after[source_start])


class EncodedTexts:
    """Texts encoded as truncated hashes of each word and of the k-mer starting at that word."""

    def __init__(self, texts: RaggedArray, width: int) -> None:
        padded = np.append(texts.values, np.zeros(width, np.uint64))
        kmers = shingle_hashes(
            RaggedArray(padded, lengths_to_offsets([len(padded)])), width
        ).values
        self.width = width
        self.words, self.kmers = (
            np.split((hashes >> (64 - _CODE_BITS)).astype(np.intp), texts.offsets[1:])
            for hashes in (mix64(texts.values), kmers)
        )


def hopeful_pairs(
    texts: EncodedTexts, sources: EncodedTexts, pairs: Pairs, min_matches: int
) -> Iterator[tuple[int, MatchBounds]]:
    """Yield the index and bounds of each text-source pair that may match ``min_matches`` words."""
    for offset in range(0, len(pairs), _PAIR_BATCH_SIZE):
        candidates = list(
            _compute_one_sided_bounds(
                texts, sources, pairs[offset : offset + _PAIR_BATCH_SIZE], min_matches
            )
        )
        swapped_pairs = [
            pairs[offset + pair_index][::-1] for pair_index, _ in candidates
        ]
        for index, source_bounds in _compute_one_sided_bounds(
            sources, texts, swapped_pairs, min_matches
        ):
            pair_index, text_bounds = candidates[index]
            yield offset + pair_index, MatchBounds(*text_bounds, *source_bounds)


def _compute_one_sided_bounds(
    left: EncodedTexts, right: EncodedTexts, pairs: Pairs, min_matches: int
) -> Iterator[tuple[int, tuple[memoryview, memoryview]]]:
    """Yield the pair index and bounds of left texts with a span that may reach ``min_matches``."""
    if not pairs:
        return
    is_shared = _mark_shared_codes(left.words, right.words, pairs)
    shared_before = lengths_to_offsets(is_shared.values)
    offsets = is_shared.offsets
    starts = np.flatnonzero(_mark_shared_codes(left.kmers, right.kmers, pairs).values)
    pair_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(starts + left.width, offsets[pair_indices + 1])

    gaps = starts[1:] - ends[:-1]
    scores = gaps - EDIT_COST * (
        gaps - shared_before[starts[1:]] + shared_before[ends[:-1]]
    )
    is_span_start = np.ones(len(starts), bool)
    # An alignment at the X-drop threshold can still make one more edit.
    is_span_start[1:] = (scores <= -X_DROP - EDIT_COST) | (
        pair_indices[1:] != pair_indices[:-1]
    )
    span_ids = np.cumsum(is_span_start) - 1
    start_counts = shared_before[starts[is_span_start]]
    end_counts = shared_before[ends[np.roll(is_span_start, -1)]]

    before, after = (
        RaggedArray(np.zeros(offsets[-1], np.int32), offsets) for _ in range(2)
    )
    before.values[starts] = shared_before[starts] - start_counts[span_ids]
    after.values[starts] = end_counts[span_ids] - shared_before[starts]
    for pair_index in np.unique(
        pair_indices[is_span_start][end_counts - start_counts >= min_matches]
    ).tolist():
        yield pair_index, (
            memoryview(before[pair_index]),
            memoryview(after[pair_index]),
        )


def _mark_shared_codes(
    left: list[np.ndarray], right: list[np.ndarray], pairs: Pairs
) -> RaggedArray:
    """For each pair, return a mask of the left text's codes that also occur in the right text."""
    in_right = np.zeros(1 << _CODE_BITS, bool)
    masks = []
    for left_index, right_index in pairs:
        in_right[right[right_index]] = True
        masks.append(in_right[left[left_index]])
        in_right[right[right_index]] = False
    return RaggedArray(
        np.concatenate(masks), lengths_to_offsets([len(mask) for mask in masks])
    )
