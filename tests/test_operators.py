"""Tests for the generic operators against brute-force implementations and on skewed keys."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, struct, when

from ratedbooks.operators.asof import aggregate_before
from ratedbooks.operators.compare import diff_columns, diff_by_key, find_new_rows
from ratedbooks.operators.components import connected_components
from ratedbooks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    lookup_join,
    semi_join,
)
from ratedbooks.operators.ordered import collapse_runs, time_slice, with_previous
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.session import changed_settings
from tests.support import as_multiset, make_frame

KEYS = ["hot", "hot", "hot", "cold", None]

# Widths range from one row per slice to a single slice for all rows.
SLICE_WIDTHS = [1, 3, 17, 10_000]


def make_sequences(seed: int) -> dict[str | None, list[tuple]]:
    """Generate (key, position, value) rows, grouped by key and sorted by position."""
    rng = Random(seed)
    groups = {"single": [("single", 5, "a")]}
    for position in sorted(rng.sample(range(-200, 400), 300)):
        key = rng.choice(KEYS)
        value = rng.choice(["a", "a", "a", "b", None])
        groups.setdefault(key, []).append((key, position, value))
    return groups


def make_sequence_frame(spark, groups):
    rows = [row for group in groups.values() for row in group]
    return make_frame(spark, "key string, position int, value string", rows)


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_previous_row_is_found_across_slices(spark, width):
    groups = make_sequences(width)
    slice_id = floor(col("position") / width)
    actual_df = with_previous(
        make_sequence_frame(spark, groups), ["key"], ["position"], slice_id, ["value"]
    )
    expected = [
        (*row, previous_row and (previous_row[2],))
        for group in groups.values()
        for previous_row, row in pairwise([None, *group])
    ]
    assert as_multiset(actual_df) == as_multiset(expected)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_runs_are_merged_across_slices(spark, width):
    groups = make_sequences(width)
    slice_id = floor(col("position") / width)
    actual_df = collapse_runs(
        make_sequence_frame(spark, groups), ["key"], "position", slice_id, ["value"]
    )
    expected = []
    for key, group in groups.items():
        for value, run_rows in groupby(group, key=lambda row: row[2]):
            run = list(run_rows)
            expected.append(
                (key, value, run[0][1], run[-1][1], len(run), run[-1] == group[-1])
            )
    assert as_multiset(actual_df) == as_multiset(expected)


@pytest.mark.parametrize(
    "step", [timedelta(microseconds=1), timedelta(hours=5), timedelta(3)]
)
def test_as_of_aggregates_include_only_strictly_earlier_events(spark, step):
    rng = Random(3)
    timestamps = [None, *(datetime(2022, 3, 31, 23) + step * i for i in range(60))]
    events = [
        (rng.choice(KEYS), rng.choice(timestamps), *[rng.choice([None, -4, 1, 9])] * 2)
        for _ in range(90)
    ]
    probes = [
        (rng.choice([*KEYS, "idle"]), rng.choice(timestamps), tag) for tag in range(150)
    ]

    def compute_expected(key, cutoff):
        prior_values = [
            v for k, ts, v, _ in events if k == key and ts and cutoff and ts < cutoff
        ]
        values = [value for value in prior_values if value is not None]
        return (sum(values), max(values)) if values else (None, None)

    actual_df = aggregate_before(
        make_frame(spark, "key string, cutoff timestamp_ntz, tag int", probes),
        make_frame(spark, "key string, at timestamp_ntz, total int, peak int", events),
        ["key"],
        cutoff="cutoff",
        time="at",
        aggregates={"total": F.sum, "peak": F.max},
    )
    assert as_multiset(actual_df) == as_multiset(
        (*probe, *compute_expected(*probe[:2])) for probe in probes
    )


@pytest.mark.parametrize(("partitions", "slices"), [(8, 2), (192, 48), (10_000, 2880)])
def test_time_slices_are_monotonic_and_scale_with_shuffle_partitions(
    spark, partitions, slices
):
    # The session time zone skips an hour for daylight saving on the second of these days.
    timestamps = [(datetime(2021, 9, 25) + timedelta(minutes=i),) for i in range(2880)]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual = (
            make_frame(spark, "at timestamp_ntz", timestamps)
            .select(time_slice(spark, "at"))
            .collect()
        )
    assert actual == sorted(actual)
    assert len(set(actual)) == slices


def test_latest_per_key_breaks_ties_by_row_content(spark, capsys):
    rows = [
        ("x", "a", 1),
        ("b", "a", 2),
        ("é", "a", 2),
        (None, "a", 2),
        ("z", "a", None),
        ("p", None, None),
        ("p", None, None),
    ]
    latest_df = get_latest_per_key(
        make_frame(spark, "note string, key string, at int", rows), ["key"], ["at"]
    )
    assert as_multiset(latest_df) == as_multiset([("é", "a", 2), ("p", None, None)])
    assert "row_number(), 1, Partial" in explain_plan(latest_df, capsys)


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = list(range(50_000))
    Random(1).shuffle(chain)
    star = list(range(60_000, 70_000))
    ring = [-1, -2, -3]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise([*ring, *ring]),
    ]
    components_df = connected_components(
        make_frame(spark, "a bigint, b bigint", [*edges, (-9, -9)])
    )
    nodes_by_component = {}
    for row in components_df.collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(make_frame(spark, "a bigint, b bigint", [])).collect()
        == []
    )


def test_diff_matches_null_keys_and_distinguishes_nulls_from_missing_rows(spark):
    ddl = "key string, value string"
    duplicate_key_rows = [("twice", "a"), ("twice", "b")]
    left_df = make_frame(
        spark, ddl, [(None, "a"), ("same", None), *duplicate_key_rows, ("l", None)]
    )
    right_df = make_frame(
        spark, ddl, [(None, ""), ("same", None), ("twice", "b"), ("r", "x")]
    )
    assert as_multiset(
        diff_by_key(left_df, right_df, ["key"], struct("value"))
    ) == as_multiset(
        [
            (None, ("a",), ("",), "differs"),
            ("l", (None,), None, "only_left"),
            ("r", None, ("x",), "only_right"),
        ]
    )
    assert diff_by_key(left_df, left_df, ["key"], struct("value")).isEmpty()
    new_rows_df = find_new_rows(left_df.union(left_df), right_df)
    assert as_multiset(new_rows_df) == as_multiset(
        [(None, "a"), ("twice", "a"), ("l", None)]
    )


def test_diff_columns_returns_only_mismatches(spark):
    df = make_frame(
        spark, "id int, a int, b int", [(1, 5, 5), (2, None, None), (3, None, 0)]
    )
    column_pairs = {"ab": (col("a"), col("b")), "aa": (col("a"), col("a"))}
    diff_df = diff_columns(df, ["id"], column_pairs, ("cell", "left", "right"))
    assert as_multiset(diff_df) == as_multiset([(3, "ab", None, 0)])


def test_null_keys_match_only_in_a_null_safe_join(spark):
    df = make_frame(spark, "key int", [(0,), (None,), (2,)])
    lookup_df = make_frame(spark, "key int, name string", [(0, "zero"), (None, "none")])
    assert as_multiset(join_null_safe(df, lookup_df, ["key"])) == as_multiset(
        [(0, "zero"), (None, "none")]
    )
    assert as_multiset(lookup_join(df, lookup_df, ["key"], "left")) == as_multiset(
        [(0, "zero"), (None, None), (2, None)]
    )
    assert as_multiset(
        semi_join(df, lookup_df.union(lookup_df), ["key"])
    ) == as_multiset([(0,)])


def test_join_between_aggregations_splits_skewed_partition(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, skew_join_conf):
        skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
        df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
        max_id_df = df.groupBy("key").agg(F.max("id").alias("highest"))
        below_max_count = count_if(col("id") < col("highest"))
        result_df = (
            lookup_join(df, max_id_df, ["key"]).groupBy("key").agg(below_max_count)
        )
        assert Counter(row[1] for row in result_df.collect()) == {29_999: 1, 599: 50}
        assert "skew=true" in explain_plan(result_df, capsys)


def test_only_small_tables_get_broadcast_hint(spark, capsys):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_df, large_df = (
            broadcast_if_small(spark.range(num_rows), limit=10) for num_rows in (10, 11)
        )
        assert "BroadcastHashJoin" in explain_plan(
            spark.range(99).join(small_df, "id"), capsys
        )
        assert "BroadcastHashJoin" not in explain_plan(
            spark.range(99).join(large_df, "id"), capsys
        )
