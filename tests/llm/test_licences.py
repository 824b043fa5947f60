"""Tests for licence scanning against a brute-force search. All files and notices are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from ratedbooks.llm.licence_templates import TEMPLATES, Template
from ratedbooks.llm.licences import scan_licences
from ratedbooks.llm.queries import document_licences
from tests.llm.corpus import documents, edge_case_rows, split, with_clashing_columns
from tests.support import as_multiset

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def labels(spark, texts: list[str]) -> list[set[str]]:
    rows = scan_licences(
        with_clashing_columns(documents(spark, enumerate(texts)))
    ).collect()
    return [{match.label for match in row.matches} for row in sorted(rows)]


def test_licence_mentions_match_brute_force_search(spark, tmp_path):
    rng = Random(9)
    fragments = [
        "Under the",
        "MIT\nLicense",
        "apache_license,",
        "version",
        "2.0",
        "CC",
        "BY-NC",
        "cc by",
        "é",
    ]
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(400)
    ]
    rows += [
        *edge_case_rows(),
        (401, "x " * 200_000 + "CC-BY-NC"),
        (402, "cc by nc cc by ncK"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def brute_force_scan(doc_id: int | None, text: str | None) -> tuple:
        words = split(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        matches = {
            start: PHRASES[phrase]
            for start in range(len(words))
            for length in (3, 4)
            if (phrase := " ".join(words[start : start + length])) in PHRASES
        }
        span = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *span,
            ",".join(sorted(set(matches.values()))),
        )

    actual = document_licences(spark, str(tmp_path)).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        brute_force_scan(*row) for row in rows
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in actual
    )


def test_each_template_text_matches_only_its_own_label(spark):
    actual = labels(spark, [f"/* {template.wording} */" for template in TEMPLATES])
    assert actual == [{template.label} for template in TEMPLATES]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without any modifications, "
        "are permitted provided the following conditions are met"
    )
    texts = [
        notice,
        notice.replace("are permitted", "are not permitted"),
        notice.replace("with or without", "with or without " + "very " * 9),
        "The GNU General Public License has a long history, and version 3 was much debated.",
    ]
    assert labels(spark, texts) == [{"bsd"}, set(), set(), set()]


def test_missing_rare_word_lowers_score_more_than_common_word(spark):
    texts = [
        "common [key] gone",
        "gone key scarce",
        "common key scarce",
        *["common"] * 50,
    ]
    templates = [Template("own", "common [key] scarce")]
    rows = scan_licences(
        documents(spark, enumerate(texts)), templates, min_score=0.1
    ).collect()
    scores = [match.score for row in sorted(rows) for match in row.matches]
    assert scores[0] < scores[1] < scores[2] == 1


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert labels(spark, []) == []
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licences(documents(spark, []), [Template("own", "just words")])
