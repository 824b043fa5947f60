"""Collinear chaining of exact matches between two word sequences, with X-drop gap alignment."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, pairwise
from typing import NamedTuple

# Chaining penalty per word skipped in either sequence. Each matched word scores 1.
GAP_COST = 0.1

# Alignment penalty per edit. Each word consumed scores 1. Extension stops once the score falls
# more than X_DROP below the best, which takes about eight consecutive substitutions.
EDIT_COST = 3
X_DROP = 18

# Unrelated spans rarely share more bigrams than this. Affects performance only, not results.
_CHANCE_PAIRS = 4


class Match(NamedTuple):
    """Exact match of ``length`` words at ``start`` (text) and ``source_start`` (source)."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """The word span ``[start, end)``, aligned to a source span with ``edits`` edit operations."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _PrefixMaxTree:
    """A 1-indexed Fenwick tree for inclusive prefix-maximum queries over (score, item) entries."""

    NOTHING = (-math.inf, None)

    def __init__(self, size: int) -> None:
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        tree = self._tree
        # Each node's range contains the previous one's, so stop at the first value >= entry.
        while position < len(tree) and tree[position] < entry:
            tree[position] = entry
            position += position & -position

    def best(self, position: int) -> tuple[float, int | None]:
        entry = self.NOTHING
        while position:
            entry = max(entry, self._tree[position])
            position -= position & -position
        return entry


def find_collinear_chains(matches: Iterable[Match]) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, yielding the highest-scoring chain first.

    A sweep over the text inserts each match, once it has ended, into a Fenwick tree keyed by its
    source end. The gap cost is linear, so the best predecessor is a prefix maximum: O(n log n).
    """
    matches = sorted(matches)
    max_source_start = max((match.source_start for match in matches), default=0)
    # Matches of a repeated phrase share a source start, so none can precede another.
    pending = [
        (start + length, source_start + length, index)
        for index, (start, source_start, length) in enumerate(matches)
        if source_start + length <= max_source_start
    ]
    pending.sort(reverse=True)
    source_ends = sorted({source_end for _, source_end, _ in pending})
    tree = _PrefixMaxTree(len(source_ends))
    scores = [match.length for match in matches]
    predecessors = [None] * len(matches)
    for current_index, (start, source_start, _) in enumerate(
        matches if pending else ()
    ):
        while pending and pending[-1][0] <= start:
            end, source_end, index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        if gain > 0:
            scores[current_index] += gain
            predecessors[current_index] = index

    unassigned = set(range(len(matches)))
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match], words: Sequence, source: Sequence
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends, splitting it at any gap that fails to align."""

    def extend_ends(first: Match, last: Match, edits: int) -> Alignment:
        left_length, source_left_length, left_edits = extend(
            words[: first.start][::-1], source[: first.source_start][::-1]
        )
        right_length, source_right_length, right_edits = extend(
            words[last.end :], source[last.source_end :]
        )
        return Alignment(
            first.start - left_length,
            last.end + right_length,
            first.source_start - source_left_length,
            last.source_end + source_right_length,
            left_edits + edits + right_edits,
        )

    first, edits = chain[0], 0
    for previous, current in pairwise(chain):
        gap = words[previous.end : current.start]
        source_gap = source[previous.source_end : current.source_start]
        *aligned_lengths, gap_edits = extend(gap, source_gap, to_the_end=True)
        if aligned_lengths == [len(gap), len(source_gap)]:
            edits += gap_edits
        else:
            yield extend_ends(first, previous, edits)
            first, edits = current, 0
    yield extend_ends(first, chain[-1], edits)


def extend(
    words: Sequence, source: Sequence, to_the_end: bool = False
) -> tuple[int, int, int]:
    """Return the best prefix alignment as (words consumed, source words consumed, edits).

    For each edit count, tracks the furthest-reaching point on every diagonal that is within
    :data:`X_DROP` of the best score, so runtime scales with the length of the similar region.
    With ``to_the_end``, an alignment that consumes both sequences takes precedence.
    """
    n_words = len(words)
    n_source = len(source)
    prefix_length = 0
    for word, source_word in zip(words, source):
        if word != source_word:
            break
        prefix_length += 1
    best_score = prefix_length
    best = (prefix_length, prefix_length, 0)
    if not to_the_end and not _may_gain(words[prefix_length:], source[prefix_length:]):
        return best
    wavefront, edits = {0: prefix_length}, 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, pos in wavefront.items():
            source_pos = pos + diagonal
            while (
                pos < n_words
                and source_pos < n_source
                and words[pos] == source[source_pos]
            ):
                pos, source_pos = pos + 1, source_pos + 1
            has_word = pos < n_words
            has_source = source_pos < n_source
            if to_the_end and not (has_word or has_source):
                return pos, source_pos, edits
            score = (pos + source_pos) / 2 - EDIT_COST * edits
            if score > best_score:
                best_score, best = score, (pos, source_pos, edits)
            elif score < best_score - X_DROP:
                continue
            # Advance by one insertion, substitution or deletion, respectively.
            if has_word and next_wavefront.get(diagonal - 1, -1) <= pos:
                next_wavefront[diagonal - 1] = pos + 1
            if has_word and has_source and next_wavefront.get(diagonal, -1) <= pos:
                next_wavefront[diagonal] = pos + 1
            if has_source and next_wavefront.get(diagonal + 1, -1) < pos:
                next_wavefront[diagonal + 1] = pos
        wavefront, edits = next_wavefront, edits + 1
    return best


def _may_gain(words: Sequence, source: Sequence) -> bool:
    """Return whether an alignment that starts with an edit could score above zero.

    This prefilter rejects most unrelated sequences. After an edit, one matching word is a net loss
    and a matching bigram only breaks even. Three consecutive matches must therefore occur before
    the X-drop cutoff, which each matching bigram delays by three words.
    """
    window = 2 * X_DROP + 4 + 3 * _CHANCE_PAIRS
    source_bigrams = set(pairwise(source[:window]))
    positions = list(
        compress(count(), map(source_bigrams.__contains__, pairwise(words[:window])))
    )
    return len(positions) > _CHANCE_PAIRS or any(
        pos + 1 in positions for pos in positions
    )
