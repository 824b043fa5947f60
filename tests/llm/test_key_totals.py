"""Tests for packed aggregation by key against a dict-based reference implementation."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ratedbooks.llm import key_totals
from ratedbooks.llm.arrays import RaggedArray
from ratedbooks.llm.key_totals import (
    HIGHEST,
    LOWEST,
    Entries,
    greatest_each,
    least_by_first,
)
from tests.support import as_multiset, make_frame


@pytest.mark.parametrize(
    "merge, plainly",
    [
        (
            least_by_first,
            lambda pairs: min(pairs, key=lambda pair: (pair[0], -pair[1])),
        ),
        (greatest_each, lambda pairs: map(max, zip(*pairs))),
    ],
)
def test_aggregates_each_key_across_all_rows(spark, merge, plainly):
    def extract_entries(table: pa.Table) -> Entries:
        keys = RaggedArray.from_arrow(table["keys"])
        return Entries(keys, np.array([table["weight"], table["id"]])[:, keys.owners()])

    def build_output(table: pa.Table, totals: Entries) -> pa.Table:
        columns = [
            table["id"].take(totals.keys.owners()),
            totals.keys.values,
            *totals.values,
        ]
        return pa.table(columns, ["id", "key", "first", "second"])

    rng, values_by_key = Random(0), {}
    key_pool = [
        LOWEST,
        -1,
        0,
        HIGHEST,
        *(rng.randint(LOWEST, HIGHEST) for _ in range(60)),
    ]
    rows = [
        (
            row_id,
            rng.choice([LOWEST, -3, 5, HIGHEST]),
            rng.choices(key_pool, k=row_id % 7),
        )
        for row_id in range(-20, 20)
    ]
    for row_id, weight, keys in rows:
        for key in keys:
            values_by_key.setdefault(key, []).append((weight, row_id))
    input_df = make_frame(spark, "id long, weight long, keys array<long>", rows)
    schema = "id long, key long, first long, second long"
    actual = key_totals.map_with_totals(
        input_df, "id", 120, extract_entries, merge, build_output, schema
    )
    assert as_multiset(actual) == as_multiset(
        (row_id, key, *plainly(values_by_key[key]))
        for row_id, _, keys in rows
        for key in keys
    )
