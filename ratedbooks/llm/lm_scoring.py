"""Text scoring with a hidden Markov language model trained on the corpus by Baum-Welch.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end token appended. A state
emits the end token, one of the most frequent words, or a rare-word placeholder. Individual rare
words follow their add-one smoothed frequencies in the full word count table. That table grows with
the corpus and is only used in joins, while the matrices sent to tasks have a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets
from ratedbooks.llm.columns import doc_id, text_or_empty
from ratedbooks.llm.markov import HiddenMarkovModel
from ratedbooks.llm.words import chunk_batches, chunk_slices, split_words
from ratedbooks.operators.joins import lookup_join
from ratedbooks.sources.scratch import materialize, materialized

END, RARE, FIRST_WORD = 0, 1, 2

# Longer words are treated as rare regardless of frequency, which bounds the size of the model.
_MAX_COMMON_WORD_LENGTH = 64

_BATCH_BYTES = 4 << 20
_BATCH_SYMBOLS = 600_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size (hidden ``states`` and ``common_words``) and training hyperparameters.

    Every pass reads all training texts. ``backoff`` is the interpolation weight of the unigram
    distribution in each state's emissions, which prevents zero probabilities.
    """

    states: int = 8
    common_words: int = 30_000
    passes: int = 5
    backoff: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    ``words`` has the ``count`` of every training ``word``. ``common`` lists the words that have
    their own symbol, and ``symbol_counts`` holds the frequency of each symbol. ``n_distinct`` is
    the number of distinct training tokens, including the end token.
    """

    words: DataFrame
    common: pa.Array
    symbol_counts: np.ndarray
    n_distinct: int
    markov: HiddenMarkovModel


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the ``text`` of every row, including duplicates.

    A null text contributes only an end token. If the input is empty, the model assigns equal
    probability to the end token and an unknown word.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    word_counts_df = materialize(_count_words(texts_df))
    n_words, n_distinct = word_counts_df.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    top_words = _get_most_frequent_words(word_counts_df, training.common_words)
    common_words = pa.array([word for word, _ in top_words], pa.string())
    counts = [count for _, count in top_words]

    with materialized(
        docs.sparkSession, _encode_texts(texts_df, common_words)
    ) as sequences_df:
        n_texts = sequences_df.count()
        symbol_counts = np.array([n_texts, n_words - sum(counts), *counts])
        unigram = symbol_counts + 1.0
        unigram[RARE] += n_distinct - len(common_words)
        hmm = _fit_baum_welch(sequences_df, unigram / unigram.sum(), training)
    return LanguageModel(
        word_counts_df, common_words, symbol_counts, n_distinct + min(n_texts, 1), hmm
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every row, treating null as empty and ignoring other columns.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``base_score`` (log10 probability under add-one unigrams) and
    ``score`` (log10 probability under the model, summed over all state paths). Both scores treat
    all unseen words as a single unknown token.
    """
    n_tokens = int(model.symbol_counts.sum())
    n_rare_words = model.n_distinct - len(model.common) - min(n_tokens, 1)
    base_total = n_tokens + model.n_distinct + 1
    rare_total = int(model.symbol_counts[RARE]) + n_rare_words + 1

    scores_df = materialize(
        _score_symbols(docs, model).withColumn("row", monotonically_increasing_id())
    )
    rare_words_df = scores_df.select("row", explode("rare_words").alias("word"))
    rare_stats_df = (
        lookup_join(rare_words_df, model.words, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    joined_df = (
        scores_df.drop("rare_words")
        .join(rare_stats_df, "row", "left")
        .fillna(0, rare_stats_df.columns[1:])
    )
    base_score = col("common_logs") - col("n_tokens") * math.log10(base_total)
    score = col("symbol_score") - col("n_rare") * math.log10(rare_total)
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("common_known") + col("rare_known")).alias("n_known"),
        (base_score + col("rare_logs")).alias("base_score"),
        (score + col("rare_logs")).alias("score"),
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, 2 * _BATCH_BYTES):
            word_counts = split_words(batch["text"])[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts_df = texts_df.mapInArrow(count_partition, "word string, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(word_counts_df: DataFrame, limit: int) -> list[Row]:
    """Return up to ``limit`` of the most frequent words, keeping or dropping ties together.

    The count threshold is found first, as a top-k would send ``limit`` rows from every partition.
    """
    eligible_df = word_counts_df.where(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        eligible_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(limit)
    )
    within_limit = np.cumsum([n_words for _, n_words in histogram]) <= limit
    if not within_limit.any():
        return []
    return sorted(
        eligible_df.where(
            col("count") >= histogram[within_limit.sum() - 1][0]
        ).collect()
    )


def _texts_to_symbols(
    texts: pa.Array, common_words: pa.Array
) -> tuple[RaggedArray, pa.Array]:
    """Return each text's ``END``-terminated symbol sequence and its list of rare words."""
    words, offsets = split_words(texts)
    symbols = (
        FIRST_WORD
        + pc.index_in(words, common_words).fill_null(RARE - FIRST_WORD).to_numpy()
    )
    is_rare = symbols == RARE
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
    )
    sequences = RaggedArray(
        np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))
    )
    return sequences, rare_words


def _encode_texts(texts_df: DataFrame, common_words: pa.Array) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _BATCH_BYTES):
            symbols, _ = _texts_to_symbols(batch["text"], common_words)
            yield pa.record_batch(
                {"symbols": symbols.pack(_symbol_dtype(FIRST_WORD + len(common_words)))}
            )

    return texts_df.mapInArrow(encode_partition, "symbols binary")


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols - 1)


def _fit_baum_welch(
    sequences_df: DataFrame, unigram: np.ndarray, training: TrainingConfig
) -> HiddenMarkovModel:
    """Fit the HMM with Baum-Welch.

    States are initialised with high self-transition probabilities and randomly perturbed unigram
    emissions, so they quickly specialise in topics and languages.
    """
    n_states = training.states
    noise = np.random.default_rng(training.seed).lognormal(
        size=(len(unigram), n_states)
    )
    model = HiddenMarkovModel(
        np.full(n_states, 1 / n_states),
        0.99 * np.eye(n_states) + 0.01 / n_states,
        _normalize_counts(unigram[:, None] * noise, axis=0),
    )
    for _ in range(training.passes):
        starts, transitions, emissions = np.split(
            _compute_expected_counts(sequences_df, model), [1, 1 + n_states]
        )
        emission_probs = _normalize_counts(emissions + unigram[:, None], axis=0)
        model = HiddenMarkovModel(
            _normalize_counts(starts[0] + 1 / n_states, axis=0),
            _normalize_counts(transitions + 1 / n_states, axis=1),
            (1 - training.backoff) * emission_probs
            + training.backoff * unigram[:, None],
        )
    return model


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _compute_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Run one E-step: pre-aggregate expected counts per partition, then sum them in a shuffle."""
    n_symbols, n_states = model.emission.shape
    shape = (1 + n_states + n_symbols, n_states)
    state_cols = [f"state_{state}" for state in range(n_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        symbol_type = _symbol_dtype(n_symbols)
        for packed in (batch["symbols"] for batch in batches):
            for chunk in chunk_slices(packed, _BATCH_SYMBOLS * symbol_type.itemsize):
                counts += model.expected_counts(
                    RaggedArray.unpack(packed[chunk], symbol_type)
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    totals = (
        sequences_df.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
    return counts


def _score_symbols(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's ``rare_words`` and the statistics that need no rare-word counts."""
    common_words, hmm = model.common, model.markov
    log_counts = np.log10(model.symbol_counts + 1)
    is_known = np.minimum(model.symbol_counts, 1)
    log_counts[RARE] = is_known[RARE] = 0

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _BATCH_BYTES):
            symbols, rare_words = _texts_to_symbols(batch["text"], common_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": symbols.lengths(),
                    "common_known": np.add.reduceat(
                        is_known[symbols.values], symbols.offsets[:-1]
                    ),
                    "common_logs": np.add.reduceat(
                        log_counts[symbols.values], symbols.offsets[:-1]
                    ),
                    "symbol_score": hmm.log10_likelihoods(symbols),
                    "n_rare": rare_words.value_lengths(),
                    "rare_words": rare_words,
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, common_known long, common_logs double, symbol_score double, "
        "n_rare int, rare_words array<string>",
    )
