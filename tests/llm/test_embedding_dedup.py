"""Tests for spill-tree forest deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratedbooks.llm import embedding_dedup
from ratedbooks.llm.embedding_dedup import ForestConfig, cluster_embeddings
from tests.llm.corpus import brute_force_components, with_clashing_columns
from tests.support import as_multiset, make_frame, shuffled_bytes


def make_embeddings(spark, rows):
    return make_frame(spark, "vec_id long, embedding array<double>", rows).repartition(
        3
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosines", [(0.97, 0.97), (0.998, 0.98)])
def test_links_match_brute_force_with_skewed_cluster_sizes(spark, monkeypatch, cosines):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 60)
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(300, 32)))
    cluster = np.vstack(
        [rotate_vectors(rng, base_vectors[[0] * 150], cosine) for cosine in cosines]
    )
    above_threshold = rotate_vectors(rng, base_vectors[1:101], 0.951)
    below_threshold = rotate_vectors(rng, base_vectors[101:201], 0.949)
    unit_vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                above_threshold,
                below_threshold,
                rotate_vectors(rng, above_threshold, 0.96),
            ]
        )
    )
    scaled = unit_vectors * rng.uniform(0.1, 10, (len(unit_vectors), 1))
    unit_vectors = np.vstack([unit_vectors, unit_vectors[:20]])
    scaled = np.vstack([scaled, scaled[:20]])

    forest = ForestConfig.sized_for(
        len(unit_vectors), 0.95, recall=0.99999, leaf_size=40
    )
    actual = cluster_embeddings(
        make_embeddings(spark, enumerate(scaled.tolist())), forest=forest
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    components = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a][b]
    )
    assert forest.depth > 4
    assert as_multiset(actual) == as_multiset(
        (n, num_links, min_id, n == min_id)
        for n, (num_links, min_id) in enumerate(components)
    )


@pytest.mark.parametrize("corpus_size", [10**4, 10**9])
def test_forest_meets_target_recall_at_similarity_threshold(corpus_size):
    rng = np.random.default_rng(1)
    unit_vectors = unit(rng.normal(size=(1000, 64)))
    forest = ForestConfig.sized_for(corpus_size, 0.95)
    leaves = forest.leaves(unit_vectors)
    rotated_leaves = forest.leaves(rotate_vectors(rng, unit_vectors, 0.95))
    assert (
        np.mean([np.isin(leaves[n], rotated_leaves[n]).any() for n in range(1000)])
        >= 0.985
    )
    false_positive_rate = np.mean(
        [np.isin(leaves[n], rotated_leaves[n - 1]).any() for n in range(1, 1000)]
    )
    assert false_positive_rate <= 4000 / corpus_size


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    cluster_size = 60_000
    cluster = rotate_vectors(rng, unit(np.ones((cluster_size, 8))), 0.9999)
    bytes_before = shuffled_bytes(spark)
    actual = cluster_embeddings(make_embeddings(spark, enumerate(cluster.tolist())))
    assert actual.groupBy("n_links", "component_id").count().collect() == [
        (cluster_size - 1, 0, cluster_size)
    ]
    assert shuffled_bytes(spark) - bytes_before < 15 * cluster.nbytes


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [0.0, -1.0]),
    ]
    actual = cluster_embeddings(
        with_clashing_columns(
            make_embeddings(spark, [*enumerate(invalid_vectors), *rows])
        )
    )
    assert as_multiset(actual) == as_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (22, 0, 22, True),
            *[(23, 1, 23, True)] * 2,
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).isEmpty()
