"""Splitting and hashing batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratedbooks.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

CHUNK_BYTES = 2 << 20

_HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Ranges of whole texts of about ``size`` bytes, which bound a task's working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into :func:`portions` of one of their columns."""
    for batch in batches:
        for portion in chunk_slices(batch[column], size):
            yield batch[portion]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, with A-Z in lower case, and the offsets of each text's words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    pieces = lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    words = pieces if is_word.all() else pieces.filter(is_word)
    return words, lengths_to_offsets(is_word)[lists.offsets.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def fingerprint_words(words: pa.Array) -> np.ndarray:
    """Other 64-bit hashes than :func:`hashed` gives, and quicker: most words fit in two longs."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    padded = b"".join([data or b"", bytes(16)])
    longs = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = np.frombuffer(offsets, np.int64, len(words), 8 * words.offset)
    lengths = pc.binary_length(words).to_numpy()
    hashes = mix64(longs[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) << 56
    longer = np.flatnonzero(lengths > 8)
    hashes[longer] += longs[starts[longer] + 8] & _LOW_BYTE_MASKS.take(
        lengths[longer] - 8, mode="clip"
    )
    longest = longer[lengths[longer] > 15]
    hashes[longest] = hash_words(words.take(longest))
    return mix64(hashes)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """For each text, the hashes of its words."""
    words, offsets = split_words(texts)
    return RaggedArray(hash_words(words), offsets)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """For each text, hashes of every ``width`` consecutive words, or of all if it has fewer."""
    lengths = words.lengths()
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    # A polynomial of any width is a difference of prefix sums, divided by the power at its start.
    powers = np.full_like(words.values, _HASH_BASE).cumprod()
    inverses = np.full_like(words.values, pow(_HASH_BASE, -1, 2**64)).cumprod()
    sums = np.append(np.uint64(0), (words.values * powers).cumsum())
    return RaggedArray(
        mix64((sums[ends] - sums[starts]) * inverses[starts]),
        lengths_to_offsets(counts),
    )
