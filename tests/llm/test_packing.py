"""Test bucket boundaries against brute force, batch invariants and chunking round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ratedbooks.llm.packing import (
    find_optimal_boundaries,
    pack,
    chunk_by_tokens,
    chunk_by_words,
)
from ratedbooks.session import changed_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
)
from tests.support import as_multiset


def test_bucket_boundaries_minimize_padding():
    def padded_size(boundaries) -> int:
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    rng = Random(0)
    for _ in range(200):
        histogram = {
            rng.randint(1, 40): rng.randint(1, 50) for _ in range(rng.randint(1, 9))
        }
        num_buckets = rng.randint(1, 5)
        *shorter_lengths, max_length = sorted(histogram)
        choices = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        actual = find_optimal_boundaries(histogram, num_buckets)
        assert len(actual) <= num_buckets
        assert padded_size(actual) == min(
            padded_size([*choice, max_length]) for choice in choices
        )


def test_chunks_concatenate_to_original_text(spark):
    texts = [text for _, text in edge_case_rows()] + [
        f"\n{' a  b' * n} \t" for n in (31, 32, 33, 64)
    ]
    chunks = defaultdict(list)
    for row in sorted(chunk_by_words(documents(spark, enumerate(texts)), 64).collect()):
        assert row.n_tokens == len(split(row.text)) <= 64
        chunks[row.doc_id].append(row.text)
    assert ["".join(chunks[n]) for n in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_batches_fill_token_budget_and_are_independent_of_partitioning(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 20 if n % 3 else rng.randint(1, 150))) for n in range(900)
    ]
    sequences = chunk_by_words(
        with_clashing_columns(documents(spark, rows + edge_case_rows())), 100
    )
    packed = pack(
        with_clashing_columns(sequences), token_budget=500, buckets=5
    ).collect()
    assert as_multiset((r.doc_id, r.text) for r in packed) == as_multiset(
        sequences.select("doc_id", "text")
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in packed)

    batches = defaultdict(list)
    for row in (row for row in packed if row.n_tokens):
        batches[row.batch_id].append(row)
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in packed if row.n_tokens), 5
    )
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {min(b for b in boundaries if b >= row.n_tokens) for row in batch}
        assert {row.padded_length for row in batch} == {length}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 500
        partial_batch_counts[length] += (len(batch) + 1) * length <= 500
    assert max(partial_batch_counts.values()) <= 1

    expected = as_multiset(pack(sequences, 500, 5))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert as_multiset(pack(sequences.repartition(5), 500, 5)) == expected


def test_sequence_lengths_come_from_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, ",": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(tokenizer_path := str(tmp_path / "vocabulary.json"))
    sequences = chunk_by_tokens(
        documents(spark, [(1, "a,a b,"), (2, None)]), tokenizer_path, 3
    )
    actual = (
        pack(sequences)
        .select("doc_id", "piece", "token_ids", "padded_length")
        .collect()
    )
    assert sorted(actual) == [(1, 0, [1, 2, 1], 3), (1, 1, [0, 2], 2), (2, 0, [], None)]


def test_pack_handles_empty_input_and_rejects_sequence_over_budget(spark):
    assert pack(chunk_by_words(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="budget of 2 tokens"):
        pack(chunk_by_words(documents(spark, [(1, "a b c")])), token_budget=2)
