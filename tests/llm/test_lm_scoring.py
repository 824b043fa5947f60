"""Test the hidden Markov model against brute-force path enumeration and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from ratedbooks.llm import markov
from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets
from ratedbooks.llm.lm_scoring import (
    END,
    FIRST_WORD,
    RARE,
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
)


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_likelihoods_and_expected_counts_match_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(markov, "STRETCH", stretch)
    rng = np.random.default_rng(0)
    model = markov.HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    lengths = [3, 1, 7, 4, 6]
    sequences = RaggedArray(
        rng.integers(0, 4, sum(lengths)), lengths_to_offsets(lengths)
    )

    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in (sequences[i] for i in range(len(lengths))):
        weighted = np.zeros_like(counts)
        for path in map(np.array, product(range(3), repeat=len(symbols) + 1)):
            step_probs = (
                model.transition[path[:-1], path[1:]]
                * model.emission[symbols, path[1:]]
            )
            rows = [0, *(1 + path[:-1]), *(4 + symbols)]
            np.add.at(
                weighted,
                (rows, [*path, *path[1:]]),
                model.start[path[0]] * step_probs.prod(),
            )
        likelihoods.append(weighted[0].sum())
        counts += weighted / likelihoods[-1]
    assert model.log10_likelihoods(sequences) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(sequences) == pytest.approx(counts)


def texts(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (n, random_text(rng, 150, rng.choice(list(SYLLABLES)))) for n in range(count)
    ]


TRAINING_ROWS = [*texts(0, 400), (None, None), (1, "RARE rare É"), (1, "RARE rare É")]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(documents(spark, TRAINING_ROWS))
    return train_language_model(docs, TrainingConfig(common_words=500))


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, model):
    rows = score_texts(documents(spark, texts(1, 50)), model).collect()
    assert all(row.base_score + 10 < row.score < 0 for row in rows)


def test_scores_match_reference_implementation(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split(text), END]
    )
    symbols = {END: END} | {
        w: FIRST_WORD + n for n, w in enumerate(model.common.to_pylist())
    }
    rare_total = 1 + sum(
        count + 1 for word, count in counts.items() if word not in symbols
    )
    total = counts.total() + len(counts) + 1

    def compute_metrics(text: str | None) -> tuple:
        tokens = [*split(text), END]
        belief = model.markov.start
        score = 0.0
        for token in tokens:
            emission = model.markov.emission[symbols.get(token, RARE)]
            belief = belief @ model.markov.transition * emission
            in_class_prob = 1 if token in symbols else (counts[token] + 1) / rare_total
            score = score + math.log10(belief.sum() * in_class_prob)
            belief = belief / belief.sum()
        base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        return len(tokens), sum(token in counts for token in tokens), base_score, score

    rows = [*texts(2, 10), *edge_case_rows(), (7, "Rare é")]
    scored = score_texts(with_clashing_columns(documents(spark, rows)), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = np.array(sorted(compute_metrics(text) for _, text in rows))
    assert np.array(sorted(row[1:] for row in scored)) == pytest.approx(
        expected, rel=1e-9
    )


def test_empty_training_set_gives_uniform_probabilities(spark):
    empty_model = train_language_model(documents(spark, []), TrainingConfig(passes=1))
    row = score_texts(documents(spark, [(1, "two words")]), empty_model).first()
    assert row[1:] == pytest.approx((3, 0, 0, math.log10(1 / 8)))
    assert score_texts(documents(spark, []), empty_model).isEmpty()
