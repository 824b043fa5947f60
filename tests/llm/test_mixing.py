"""Test mixture targets against iterative rebalancing, and the splitting tree's distribution."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratedbooks.llm.columns import word_count
from ratedbooks.llm.mixing import MixtureConfig, mix
from ratedbooks.llm.splitting_tree import sample_hypergeometric, split_among_shards
from ratedbooks.session import changed_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    split,
    with_clashing_columns,
)
from tests.support import as_multiset, executed_plans

SMALL_BLOCKS = {"block_size": 200, "blocks_per_shard": 25}


def corpus() -> list[tuple]:
    rng = Random(6)
    sources = rng.choices(
        ["Z", "a", "hot", "é", "\U0001f600", "～", None], [1, 9, 30, 4, 9, 9, 2], k=700
    )
    rows = [
        (n, random_text(rng, rng.randint(1, 80)), None, name)
        for n, name in enumerate(sources)
    ]
    return [*rows, (700, None, None, "blank"), (701, " ", None, "a")]


def expected_rebalanced_mix(rows: list[tuple], weight_pattern: tuple) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weight_pattern))
    )
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [name for name in weights if scale * weights[name] > 3 * sizes[name]]
        if not over_cap:
            return capped_targets | {
                name: scale * weight for name, weight in weights.items()
            }
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def mixed(docs, config: MixtureConfig):
    return mix(docs, word_count(col("text")), config)


def test_mix_meets_source_targets_without_python_udfs(spark):
    rows = corpus()
    config = MixtureConfig((5, 2, 1), **SMALL_BLOCKS)
    with executed_plans(spark) as plans:
        mixture = mixed(documents(spark, rows), config)
        samples = mixture.rows.collect()
    assert not any(
        node in plan for plan in plans for node in ("EvalPython", "InPandas", "InArrow")
    )

    targets = expected_rebalanced_mix(rows, (5, 2, 1))
    assert dict(mixture.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )
    for source, target in targets.items():
        source_samples = [sample for sample in samples if sample.source == source]
        assert abs(sum(sample.taken for sample in source_samples) - target) <= 0.5
        assert (
            sum(sample.taken < len(split(sample.text)) for sample in source_samples)
            <= 1
        )
        doc_counts = Counter(sample.doc_id for sample in source_samples)
        counts = [
            doc_counts[row[0]] for row in rows if row[3] == source and split(row[1])
        ] or [0]
        assert max(counts) <= min(3, min(counts) + 1)

    shards = defaultdict(list)
    for sample in samples:
        shards[sample.shard].append(sample)
    assert len(shards) > 4
    for shard in shards.values():
        assert sorted(sample.position for sample in shard) == list(range(len(shard)))
        assert len({sample.source for sample in shard}) > 3
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert as_multiset(
            mixed(documents(spark, rows[::-1]), config).rows
        ) == as_multiset(samples)


def test_named_weights_and_whole_documents(spark):
    config = MixtureConfig(
        {"hot": 3, None: 1, "absent": 5}, volume=0.2, whole_documents=True
    )
    samples = mixed(documents(spark, corpus()), config).rows.collect()
    total = sum(len(split(row[1])) for row in corpus())
    words_by_source = Counter()
    for sample in samples:
        assert sample.taken == len(split(sample.text))
        words_by_source[sample.source] += sample.taken
    assert words_by_source == pytest.approx(
        {"hot": 0.15 * total, None: 0.05 * total}, abs=41
    )


def test_oversampling_repeats_each_non_empty_document_max_epochs_times(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    samples = mixed(docs, MixtureConfig([1], volume=9, max_epochs=2)).rows.select(
        "doc_id", "text", "lot"
    )
    assert as_multiset(samples) == as_multiset(
        [(*row, "theirs") for row in edge_case_rows() if split(row[1])] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_corpus_returns_no_samples(spark, rows):
    assert mixed(documents(spark, rows), MixtureConfig([1])).rows.isEmpty()


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (20, 14, 9)), col("id")
    )
    actual = dict(spark.range(40_000).groupBy(sample_col).count().collect())
    expected = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert {k: count / 40_000 for k, count in actual.items()} == pytest.approx(
        expected, abs=0.007
    )


def test_shard_ranges_are_disjoint_and_match_random_shuffle_variance(spark):
    quotas = [3_000_000, 0, 7, 999_993]
    num_shards = 700
    root = spark.range(1).select(lit(quotas).cast("array<long>").alias("quotas"))
    counts = np.zeros((num_shards, len(quotas)), int)
    end_offsets = [0] * len(quotas)
    for shard, source, start, count in sorted(
        split_among_shards(root, num_shards).collect()
    ):
        assert start == end_offsets[source]
        counts[shard, source], end_offsets[source] = count, start + count
    assert end_offsets == quotas
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert counts[:, 0].var() == pytest.approx(
        4_000_000 / num_shards * 0.75 * 0.25, rel=0.2
    )
