"""Test substring deduplication against brute force, and chaining against an O(n^2) DP reference."""

from __future__ import annotations

from itertools import pairwise, permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ratedbooks.llm import substring_dedup
from ratedbooks.llm.arrays import RaggedArray, lengths_to_offsets
from ratedbooks.llm.chaining import GAP_COST, Match, find_collinear_chains, extend
from ratedbooks.llm.match_bounds import MatchBounds
from ratedbooks.llm.substring_dedup import (
    SeedConfig,
    remove_repeated_passages,
    align_shared_passages,
)
from ratedbooks.llm.waves import WaveRunner
from ratedbooks.llm.words import fingerprint_words, word_hashes
from ratedbooks.session import changed_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
    words,
)
from tests.support import as_multiset, shuffled_bytes


def run_dedup(spark, texts: list[str]) -> list:
    return sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, other in enumerate(right):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("segment_words", [64, 2048])
def test_exact_duplicate_removal_matches_brute_force(spark, monkeypatch, segment_words):
    monkeypatch.setattr("ratedbooks.llm.substring_dedup.SEGMENT_WORDS", segment_words)
    rng = Random(3)
    shared = [random_text(rng, size) for size in (12, 40, 49, 50, 51, 57, 90, 400)]
    texts = [
        " ".join(
            f"{random_text(rng, 30)}\n{passage}"
            for passage in rng.sample(shared, doc_id % 3)
        )
        + f" {random_text(rng, doc_id % 2 * 70)}"
        for doc_id in range(120)
    ]
    first_doc_ids = {}
    for row in run_dedup(spark, texts):
        tokens, duplicate_positions = split(texts[row.doc_id]), set()
        for start in range(len(tokens) - 49):
            if (
                first_doc_ids.setdefault(tuple(tokens[start : start + 50]), row.doc_id)
                < row.doc_id
            ):
                duplicate_positions.update(range(start, start + 50))
        assert split(row.text) == [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        assert row.removed_words == len(duplicate_positions)
        assert duplicate_positions or row.text == texts[row.doc_id]


def test_alignment_spans_substitutions_insertions_and_deletions(spark):
    rng = Random(5)
    passage = words(rng, 120)
    edited = [
        *passage[:20],
        "other",
        *passage[21:45],
        "two",
        "more",
        *passage[45:80],
        *passage[83:],
    ]
    prefix = random_text(rng, 25)
    suffix = random_text(rng, 25)
    source, duplicate = run_dedup(
        spark, [" ".join(passage), f"{prefix} {' '.join(edited)}\n{suffix}"]
    )
    assert source.passages == []
    assert duplicate.passages == [(25, 25 + len(edited), 0, 120, 6, 0)]
    assert duplicate.text == f"{prefix}\n{suffix}"


def test_keeps_unique_text_between_duplicate_passages(spark):
    rng = Random(6)
    first, second, old, new = (random_text(rng, size) for size in (300, 300, 30, 30))
    _, duplicate = run_dedup(
        spark, [f"{first} {old} {second}", f"{first} {new} {second}"]
    )
    assert (duplicate.text, len(duplicate.passages)) == (new, 2)


@pytest.mark.parametrize("size", [50, 57, 200])
def test_earlier_partial_matches_do_not_mask_exact_duplicate(spark, size):
    rng = Random(size)
    passage = words(rng, size)
    parts = [passage[start : start + 20] for start in range(0, size, 4)] + [passage] * 2
    rows = run_dedup(
        spark,
        [
            f"{random_text(rng, 30)} {' '.join(part)} {random_text(rng, 30)}"
            for part in parts
        ],
    )
    assert [row.removed_words for row in rows] == [0] * (len(parts) - 1) + [size]


def brute_force_removed_counts(texts: list[str]) -> list[int]:
    hashes = word_hashes(pa.array(texts))
    removed_counts = [0]
    for doc_id in range(1, len(texts)):
        doc_hashes = word_hashes(pa.array([texts[doc_id]] * doc_id))
        spans = sum(
            align_shared_passages(doc_hashes, hashes, range(doc_id), SeedConfig()), []
        )
        removed_counts.append(
            len({pos for span in spans for pos in range(span.start, span.end)})
        )
    return removed_counts


def test_earlier_partial_matches_do_not_mask_near_duplicate(spark):
    rng, parts, expected = Random(7), [], []
    for fragment_size in (20, 49):
        passage = words(rng, 57)
        earlier = [passage[start : start + fragment_size] for start in range(0, 57, 4)]
        # A document sharing only the two ends, at the same offsets, must not match either.
        earlier += [[*passage[:15], *words(rng, 27), *passage[42:]], passage]
        parts += [*earlier, [*passage[:28], "other", *passage[29:]]]
        expected += [0] * len(earlier) + [57]
    texts = [
        f"{random_text(rng, 30)} {' '.join(part)} {random_text(rng, 30)}"
        for part in parts
    ]
    removed_counts = [row.removed_words for row in run_dedup(spark, texts)]
    assert removed_counts == brute_force_removed_counts(texts) == expected


def test_removes_short_passages_with_many_edits(spark):
    rng, parts, expected = Random(8), [], []
    for size, step in [(55, 12), (59, 10), (59, 12), (69, 5), (99, 10), (200, 7)] * 4:
        passage = words(rng, size)
        parts += [
            passage,
            [word if n % step else "other" for n, word in enumerate(passage, 1)],
        ]
        expected += [0, size]
    texts = [
        f"{random_text(rng, 30)} {' '.join(part)} {random_text(rng, 30)}"
        for part in parts
    ]
    removed_counts = [row.removed_words for row in run_dedup(spark, texts)]
    assert removed_counts == brute_force_removed_counts(texts) == expected


def test_batched_tiled_join_on_hot_seeds_emits_each_pair_once(spark, monkeypatch):
    def join_spy(*args):
        pairs = original_join(*args)
        pair_counts.append(pairs.count())
        return pairs

    original_join = substring_dedup.spread_join
    original_run = WaveRunner.run
    pair_counts = []
    monkeypatch.setattr(substring_dedup, "spread_join", join_spy)
    monkeypatch.setattr(substring_dedup, "TILE_SIDE", 4)
    monkeypatch.setattr(
        WaveRunner,
        "run",
        lambda runner, _, step: original_run(runner, 2 * runner.room, step),
    )
    passage = words(Random(10), 57)
    # Every seed shared by the true source and the edited copy also occurs in the 30 excerpts.
    edited = ["other" if n in (45, 49, 53) else word for n, word in enumerate(passage)]
    parts = [passage[:45]] * 30 + [passage, edited]
    texts = [
        " ".join([f"own{n}"] * 9 + part + [f"own{n}"] * 9)
        for n, part in enumerate(parts)
    ]
    removed_counts = [row.removed_words for row in run_dedup(spark, texts)]
    assert removed_counts == brute_force_removed_counts(texts) == [0] * 31 + [57]
    assert pair_counts == [32 * 31 // 2] * 2


def test_shuffle_bytes_per_word_are_bounded_for_duplicate_passages(spark):
    rng, count, size = Random(12), 200, 1500
    passages = [random_text(rng, size) for _ in range(count)]
    texts = [
        f"{prefix} {passage}" for prefix in ("first", "second") for passage in passages
    ]
    bytes_before = shuffled_bytes(spark)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        removed_counts = [row.removed_words for row in run_dedup(spark, texts)]
    assert removed_counts == [0] * count + [size] * count
    assert (shuffled_bytes(spark) - bytes_before) / (len(texts) * size) < 75


def test_passage_in_multiple_source_segments_is_reported_once(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LEAST_WAVE_BYTES", 200_000)
    rng = Random(13)
    passages = [random_text(rng, 60) for _ in range(40)]
    sources = [
        " ".join(f"{text} {random_text(rng, 2200)}" for _ in range(3))
        for text in passages
    ]
    rows = run_dedup(spark, sources + passages)
    assert [row.passages for row in rows[40:]] == [
        [(0, 60, 4520, 4580, 0, n)] for n in range(40)
    ]


def test_match_pruning_does_not_change_alignments(monkeypatch):
    def keep_all_pairs(texts, sources, pairs, threshold):
        return enumerate([MatchBounds(*[[threshold] * 1000] * 4)] * len(pairs))

    rng, texts, sources = Random(2), [], []
    for _ in range(600):
        text = []
        source = []
        vocabulary = range(rng.choice([6, 40, 10**6]))
        for _ in range(rng.randint(0, 9)):
            shared_words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 12, 25]))
            gap = rng.randint(0, 12)
            text += shared_words + rng.choices(vocabulary, k=gap)
            source += shared_words + rng.choices(
                vocabulary, k=rng.choice([gap, gap, 0, gap + 1])
            )
        texts.append(" ".join(map(str, text)))
        sources.append(" ".join(map(str, source)))
    args = (
        word_hashes(pa.array(texts)),
        word_hashes(pa.array(sources)),
        range(600),
        SeedConfig(),
    )
    with_pruning = align_shared_passages(*args)
    monkeypatch.setattr(substring_dedup, "hopeful_pairs", keep_all_pairs)
    assert any(with_pruning)
    assert with_pruning == align_shared_passages(*args)


def test_boilerplate_around_unrelated_text_is_not_aligned(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "align_chain", lambda *_: pytest.fail("aligned")
    )
    rng = Random(11)
    prefix = random_text(rng, 30)
    suffix = random_text(rng, 30)
    texts = [f"{prefix} {random_text(rng, 20)} {suffix}" for _ in range(3)]
    assert brute_force_removed_counts(texts) == [0, 0, 0]


def test_nearby_high_cost_match_does_not_mask_duplicate():
    source = words(Random(9), 60)
    texts = [" ".join(source), " ".join(source[:50] + source[56:])]
    assert brute_force_removed_counts(texts) == [0, 50]


def test_edge_case_rows_are_unchanged_except_long_duplicate(spark):
    repetitive_row = (9100, random_text(Random(1), 60) * 5)
    docs = with_clashing_columns(
        documents(spark, [*edge_case_rows(), repetitive_row, repetitive_row])
    )
    actual = remove_repeated_passages(docs).select("doc_id", "text", "digest")
    rows = [
        (doc_id, "" if doc_id == 9008 else text) for doc_id, text in edge_case_rows()
    ]
    assert as_multiset(actual) == as_multiset(
        (*row, "theirs") for row in [*rows, repetitive_row, repetitive_row]
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_corpus_is_unchanged(spark, texts):
    assert [row.text for row in run_dedup(spark, texts)] == texts


def test_repetitive_source_does_not_mask_exact_duplicate():
    rng = np.random.default_rng(0)
    lines = rng.integers(0, 2**64, (4, 10), np.uint64)
    source = lines[rng.integers(0, 4, 200)].ravel()
    excerpts = [source[start : start + 50] for start in range(0, len(source) - 50, 7)]
    texts = RaggedArray(
        np.concatenate(excerpts), lengths_to_offsets([50] * len(excerpts))
    )
    sources = RaggedArray(source, lengths_to_offsets([len(source)]))
    for (span,) in align_shared_passages(
        texts, sources, [0] * len(texts), SeedConfig()
    ):
        assert (span.start, span.end, span.edits) == (0, 50, 0)


def test_first_chain_has_optimal_score():
    def gap_cost(a: Match, b: Match) -> float:
        gaps = b.start - a.end, b.source_start - a.source_end
        return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")

    rng = Random(0)
    for _ in range(100):
        matches = sorted(
            Match(*rng.choices(range(200), k=2), rng.randint(1, 20)) for _ in range(40)
        )
        scores = []
        for match in matches:
            gains = [
                score - gap_cost(earlier, match)
                for earlier, score in zip(matches, scores)
            ]
            scores.append(match.length + max([0, *gains]))
        best, *others = find_collinear_chains(matches)
        score = sum(match.length for match in best) - sum(
            gap_cost(*pair) for pair in pairwise(best)
        )
        assert score == pytest.approx(max(scores))
        assert sorted(sum(others, best)) == matches


def test_short_gap_cost_equals_edit_distance():
    rng = Random(0)
    for _ in range(500):
        left, right = (rng.choices("abc", k=rng.randint(0, 6)) for _ in range(2))
        assert extend(left, right, to_the_end=True) == (
            len(left),
            len(right),
            edit_distance(left, right),
        )


def test_extension_pruning_does_not_change_alignments(monkeypatch):
    rng, cases = Random(1), []
    for _ in range(3000):
        source, edit_rate = rng.choices(range(500), k=rng.randint(0, 90)), rng.random()
        cases.append(
            ([-1 if rng.random() < edit_rate else word for word in source], source)
        )
    # One- and two-word matches can extend an alignment a long way before its score improves.
    for num_singles, num_pairs in product(range(21), range(9)):
        for runs in permutations(([1] * num_singles, [2] * num_pairs)):
            is_match = [
                flag
                for run in (*runs[0], *runs[1], 40)
                for flag in (False, *[True] * run)
            ]
            source = list(range(len(is_match)))
            cases.append(([word if is_match[word] else -1 for word in source], source))
    with_pruning = [extend(*case) for case in cases]
    monkeypatch.setattr("ratedbooks.llm.chaining._may_gain", lambda *args: True)
    assert with_pruning == [extend(*case) for case in cases]


def test_fingerprints_depend_on_every_byte_but_not_on_adjacent_words():
    tokens = [
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len, char, suffix_len in product(range(20), "xy\0ж", range(20))
    ]
    forwards = fingerprint_words(pa.array(tokens))
    backwards = fingerprint_words(pa.array(tokens[::-1]))
    assert forwards.tolist() == backwards[::-1].tolist()
    assert len(set(forwards)) == len(set(tokens))
