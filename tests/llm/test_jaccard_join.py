"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from ratedbooks.llm import census, jaccard_join
from ratedbooks.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    compute_prefix_signatures,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    brute_force_components,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
)
from tests.support import as_multiset, shuffled_bytes


def make_near_duplicate_rows() -> list[tuple]:
    rng = Random(4)
    boilerplate, texts = random_text(rng, 60), []
    for num_words in (2, 5, 12, 31, 33, 64, 130, 300):
        text = random_text(rng, num_words)
        texts += [text, text.upper(), f"{text} more", text.partition(" ")[2]]
        texts += [apply_random_edits(rng, text, 1) for _ in range(4)]
    edited_text = base_text = random_text(rng, 150)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)]
    texts += [edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(15)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 25))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def brute_force_jaccard(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split(text) for _, text in rows)
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return [
        (row[0], len(shingles), *component)
        for row, shingles, component in zip(rows, shingle_sets, components)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "cramped"), [(3, 90, False), (5, 80, True)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, cramped
):
    if cramped:
        monkeypatch.setattr(census, "BLOCK_BYTES", 50_000)
        monkeypatch.setattr(jaccard_join, "CELL_TEXTS", 7)
        monkeypatch.setattr(jaccard_join, "CLASS_LIMITS", (3, 30))
    rows = make_near_duplicate_rows()
    clusters = cluster_by_jaccard(
        with_clashing_columns(documents(spark, rows)), width, percent / 100
    )
    actual = clusters.select("doc_id", "n_shingles", "n_links", "component_id")
    assert as_multiset(actual) == as_multiset(brute_force_jaccard(rows, width, percent))


@pytest.mark.parametrize("threshold", ["3/10", "4/5", "9/10", "1"])
def test_sets_at_threshold_share_signature_regardless_of_frequencies(threshold):
    min_similarity = Fraction(threshold)
    rng = np.random.default_rng(0)
    for _ in range(1500):
        union_size = int(rng.integers(1, 140))
        shingles = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        counts = rng.choice([2, 9, 100, 5000], union_size, p=rng.dirichlet([0.5] * 4))
        # Worst case: the shingles in the symmetric difference sort first.
        diff_indices = np.argsort(counts, kind="stable")[
            : int(union_size * (1 - min_similarity))
        ]
        drop_from_left = rng.random(len(diff_indices)) < rng.random()
        left, right = (
            set(
                compute_prefix_signatures(
                    np.delete(shingles, dropped),
                    np.delete(counts, dropped),
                    min_similarity,
                )[0]
            )
            for dropped in (diff_indices[drop_from_left], diff_indices[~drop_from_left])
        )
        assert left & right


def test_single_frequent_shingle_produces_no_candidate_pairs():
    rng = np.random.default_rng(1)
    left, right = (
        set(
            compute_prefix_signatures(
                np.append(np.uint64(0), unique_shingles),
                np.full(200, 50),
                Fraction(4, 5),
            )[0]
        )
        for unique_shingles in np.sort(rng.integers(1, 2**64, (2, 199), np.uint64))
    )
    assert left and not left & right


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    base_text = random_text(Random(2), 60)
    cluster_size = 40_000
    bytes_before = shuffled_bytes(spark)
    actual = cluster_by_jaccard(
        documents(spark, [(n, f"{base_text} visitor-{n}") for n in range(cluster_size)])
    )
    assert actual.groupBy("n_links", "component_id").count().collect() == [
        (cluster_size - 1, 0, cluster_size)
    ]
    assert shuffled_bytes(spark) - bytes_before < 2 * cluster_size * len(base_text)


def test_keeps_smallest_id_per_cluster(spark):
    rng = Random(0)
    text = random_text(rng, 200)
    rows = [
        (None, text),
        (3, apply_random_edits(rng, text, 1)),
        (2, text),
        (2, text),
        (4, random_text(rng, 9)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, None), (6, " "), (7, " ")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 4, 5, 6, 7]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    assert drop_near_duplicates(documents(spark, rows)).count() == len(rows)
