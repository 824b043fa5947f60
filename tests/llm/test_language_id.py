"""Tests for the language classifier on held-out texts in synthetic languages."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ratedbooks.llm.language_id import (
    TrainingConfig,
    fit_classifier,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset


def make_labelled_documents(spark, seed: int, num_docs: int, wrong_labels: float = 0.0):
    rng = Random(seed)
    languages = list(SYLLABLES)
    rows = []
    for doc_id, language in enumerate(rng.choices(languages, [6, 3, 1], k=num_docs)):
        other_languages = [other for other in languages if other != language]
        label = rng.choice(other_languages) if rng.random() < wrong_labels else language
        rows.append((doc_id, random_text(rng, rng.randint(2, 30), language), label))
    return documents(spark, rows)


@pytest.fixture(scope="module")
def classifier(spark):
    training_docs = make_labelled_documents(spark, 0, 600).union(
        documents(spark, edge_case_rows())
    )
    return fit_classifier(
        with_clashing_columns(training_docs),
        TrainingConfig(max_rows=300, rows_per_task=80),
    )


def test_classifies_held_out_texts(spark, classifier):
    rows = identify_languages(
        make_labelled_documents(spark, 1, 500), classifier
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99


def test_scores_are_calibrated_under_noisy_labels(spark):
    noisy_model = fit_classifier(
        make_labelled_documents(spark, 2, 3000, wrong_labels=0.2)
    )
    rows = identify_languages(
        make_labelled_documents(spark, 3, 2000, wrong_labels=0.2), noisy_model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy > 0.75
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)


def test_l1_penalty_produces_sparse_weights(spark):
    dense, sparse = (
        fit_classifier(make_labelled_documents(spark, 0, 600), TrainingConfig(l1=l1))
        for l1 in (0.0, 1.0)
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 3


def test_handles_edge_case_rows(spark, classifier):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    rows = identify_languages(docs, classifier).collect()
    assert as_multiset((row.doc_id, row.text) for row in rows) == as_multiset(
        edge_case_rows()
    )
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_end_of_long_text(spark, classifier):
    rng = Random(0)
    text = f"{'0123456789 ' * 50_000}{random_text(rng, 500, 'south')}"
    predictions = identify_languages(documents(spark, [(1, text)]), classifier)
    assert predictions.first().lang_pred == "south"


def test_filters_out_texts_in_unknown_languages(spark, classifier):
    texts = [random_text(Random(0), 20, "east"), "日本語", "123", None]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    assert (
        filter_by_language_score(docs, classifier, 0.9).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_untrained_model_predicts_undetermined_and_skips_score_threshold(spark):
    untrained_model = fit_classifier(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "1")])
    predictions = identify_languages(docs, untrained_model).select("lang_pred", "score")
    assert as_multiset(predictions) == as_multiset([("und", 0)] * 2)
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [1]


def test_fits_on_single_labelled_row(spark):
    docs = documents(spark, [(1, "word", "north")])
    assert identify_languages(docs, fit_classifier(docs)).first()[-2:] == ("north", 1)
