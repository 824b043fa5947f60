"""Tests for single-batch and incremental exact deduplication with the digest index."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from ratedbooks.llm.exact_dedup import DigestIndex
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns
from tests.support import as_multiset, executed_plans

RESULT_COLUMNS = ("doc_id", "keep_id", "kept", "group_size")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def test_normalization_only_collapses_ascii_whitespace(spark, index):
    texts = ["a b", "a \t\n b", "a\x0bb", " a b", "A b", "a b", "\na b"]
    actual = index.admit(documents(spark, enumerate(texts))).select("doc_id", "keep_id")
    assert dict(actual.collect()) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 3}


def test_returns_one_result_per_edge_case_row(spark, index):
    actual = as_multiset(
        index.admit(with_clashing_columns(documents(spark, edge_case_rows()))).select(
            *RESULT_COLUMNS
        )
    )
    assert actual.total() == len(edge_case_rows())
    assert actual >= as_multiset(
        [
            (9001, 9001, True, 3),
            (9002, 9001, False, 3),
            (None, 9001, False, 3),
            (9008, 9007, False, 2),
            (9009, 9009, True, 3),
            (9009, 9009, False, 3),
            (None, 9009, False, 3),
            (9009, 9009, True, 1),
            (None, None, True, 1),
        ]
    )


def test_incremental_batch_deduplicates_against_index_idempotently(
    spark, index, tmp_path
):
    index.admit(documents(spark, [(5, "old"), (6, "also old")]))
    batch_df = documents(spark, [(1, "old"), (7, "new"), (8, "new")])
    for _ in range(2):
        reopened_index = DigestIndex(spark, index.path, buckets=99)
        actual = reopened_index.admit(batch_df).select(*RESULT_COLUMNS)
        assert as_multiset(actual) == as_multiset(
            [(1, 5, False, 1), (7, 7, True, 2), (8, 7, False, 2)]
        )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert (reopened_index.buckets, sum(map(len, digests_per_file))) == (3, 3)
    assert all(digests == sorted(digests) for digests in digests_per_file)


def test_sort_merge_anti_join_uses_bucketed_index_scan(spark, index):
    index.admit(documents(spark, [(1, "old")]))
    with executed_plans(spark) as plans:
        index.admit(documents(spark, [(2, "new")]))
    (plan,) = {plan for plan in plans if re.search("SortMergeJoin LeftAnti", plan)}
    assert "Bucketed: true" in plan


def test_deduplicate_keeps_one_full_row_per_text(spark, index):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    deduplicated = index.deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = [9001, 9003, 9004, 9005, 9006, 9007, 9009, 9009, None, -(2**63)]
    assert as_multiset(deduplicated.select("doc_id", "digest")) == as_multiset(
        (doc_id, "theirs") for doc_id in expected_ids
    )


def test_empty_input_returns_empty_result(spark, index):
    assert index.deduplicate(documents(spark, [])).isEmpty()
