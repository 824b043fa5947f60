"""Licence notice detection using a positional inverted index.

Each template is indexed by its anchor: the key-phrase word with the highest inverse document
frequency in the corpus. Every match must contain the anchor, so only its positions in a document
are checked. A posting gives the implied start of the template; the template's other words are
compared with the document by relative position, and its key phrases must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ratedbooks.llm.arrays import RaggedArray
from ratedbooks.llm.columns import doc_id, text_or_empty
from ratedbooks.llm.licence_templates import TEMPLATES, Template
from ratedbooks.llm.words import chunk_batches, split_words

_MATCH = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<template: int, label: string, start: long, score: double>>"
)
_OOV_WORD_ID = -1


@dataclass(frozen=True)
class _Posting:
    """A template encoded as word IDs; ``anchor`` is the position of the word it is indexed by."""

    template: int
    label: str
    words: np.ndarray
    shares: np.ndarray
    phrases: list[slice]
    anchor: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slop: int = 3,
) -> DataFrame:
    """Find all licence template matches in each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Words and
    key phrases may be up to ``slop`` positions from their position in the template. A match's score
    is the fraction of the template's IDF weight that matched, and must be at least ``min_score``.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words`` and ``matches`` in
    text order. Each match has a ``template`` index, a ``label``, a ``score`` and its implied
    ``start`` word offset. Null and empty texts have no words and no matches. Other columns
    are ignored. Texts are read twice and never shuffled.
    """
    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    vocabulary = _split(pa.array([t.wording for t in templates], pa.string()))[
        0
    ].unique()
    idf = _compute_idf(texts_df, vocabulary)
    index: dict[int, list[_Posting]] = {}
    for template_idx, template in enumerate(templates):
        posting = _build_posting(template_idx, template, vocabulary, idf)
        index.setdefault(int(posting.words[posting.anchor]), []).append(posting)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            doc_words = _encode_words(batch["text"], vocabulary)
            matches = pa.array(
                _find_matches(doc_words, index, min_score, slop), pa.list_(_MATCH)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": doc_words.lengths(),
                    "matches": matches,
                }
            )

    return texts_df.mapInArrow(scan_partition, _SCHEMA)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words at every non-alphanumeric ASCII character."""
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    cleaned = pa.array(
        [text.translate(translation_table) for text in encoded], pa.large_binary()
    )
    return split_words(cleaned.view(pa.large_string()))


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    words, offsets = _split(texts)
    return RaggedArray(
        pc.index_in(words, vocabulary).fill_null(_OOV_WORD_ID).to_numpy(), offsets
    )


def _compute_idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each template word's corpus IDF, using an extra counter for the document count."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in chunk_batches(batches):
            doc_words = _encode_words(batch["text"], vocabulary)
            in_vocab = doc_words.where(doc_words.values != _OOV_WORD_ID)
            unique_per_doc = (
                np.unique(in_vocab.owners() * vocab_size + in_vocab.values) % vocab_size
            )
            counts += np.append(
                np.bincount(unique_per_doc, minlength=vocab_size), len(doc_words)
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "files": counts})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_doc_freqs, "word long, files long"
    )
    counts = np.zeros(vocab_size + 1)
    for word_id, doc_freq in partial_counts_df.groupBy("word").sum("files").collect():
        counts[word_id] = doc_freq
    return 1 + np.log((1 + counts[vocab_size]) / (1 + counts[:vocab_size]))


def _build_posting(
    template_idx: int, template: Template, vocabulary: pa.Array, idf: np.ndarray
) -> _Posting:
    parts = _encode_words(pa.array(re.split(r"[\[\]]", template.wording)), vocabulary)
    phrases = list(map(slice, parts.offsets[1::2], parts.offsets[2::2]))
    required_positions = [
        pos for phrase in phrases for pos in range(phrase.start, phrase.stop)
    ]
    if not required_positions:
        raise ValueError(f"A template for {template.label} has no key phrase")
    weights = idf[parts.values]
    anchor = max(required_positions, key=lambda pos: weights[pos])
    return _Posting(
        template_idx,
        template.label,
        parts.values,
        weights / weights.sum(),
        phrases,
        anchor,
    )


def _find_matches(
    doc_words: RaggedArray,
    index: dict[int, list[_Posting]],
    min_score: float,
    slop: int,
) -> list[list[tuple]]:
    matches: list[list[tuple]] = [[] for _ in range(len(doc_words))]
    anchor_positions = np.flatnonzero(np.isin(doc_words.values, list(index)))
    for word_id, postings in index.items():
        positions = anchor_positions[doc_words.values[anchor_positions] == word_id]
        for posting in postings if len(positions) else ():
            for doc_idx, start, score in _match_posting(
                doc_words, positions, posting, slop
            ):
                if score >= min_score:
                    matches[doc_idx].append(
                        (posting.template, posting.label, start, score)
                    )
    return [
        sorted(doc_matches, key=lambda match: (match[2], match[0]))
        for doc_matches in matches
    ]


def _match_posting(
    doc_words: RaggedArray, positions: np.ndarray, posting: _Posting, slop: int
) -> Iterator[tuple[int, int, float]]:
    """Return (document index, start, score) for anchor positions where all key phrases match."""
    doc_idx = np.searchsorted(doc_words.offsets, positions, "right") - 1
    doc_start = doc_words.offsets[doc_idx, None]
    doc_end = doc_words.offsets[doc_idx + 1, None]
    context_idx = (
        positions[:, None]
        - posting.anchor
        + np.arange(-slop, len(posting.words) + slop)
    )
    in_bounds = (context_idx >= doc_start) & (context_idx < doc_end)
    context = np.where(
        in_bounds, doc_words.values.take(context_idx, mode="clip"), _OOV_WORD_ID
    )
    # Axes: (anchor position, shift, template word).
    word_matches = sliding_window_view(context, len(posting.words), 1) == posting.words

    has_all_phrases = np.ones(len(positions), bool)
    for phrase in posting.phrases:
        phrase_matches = word_matches[:, :, phrase].all(axis=2)
        contains_anchor = phrase.start <= posting.anchor < phrase.stop
        has_all_phrases &= (
            phrase_matches[:, slop] if contains_anchor else phrase_matches.any(axis=1)
        )
    scores = 1 - ~word_matches.any(axis=1) @ posting.shares
    starts = np.maximum(positions - posting.anchor - doc_words.offsets[doc_idx], 0)
    return zip(
        *(column[has_all_phrases].tolist() for column in (doc_idx, starts, scores))
    )
