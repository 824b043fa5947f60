"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the hyperplane
spill into both children. Hyperplanes are derived from node ids, so nothing is fitted or broadcast,
and the probability that a similar pair shares a leaf is independent of the rest of the data.
Vectors are compared within leaves, and the verified edges are merged into connected components.
Leaves are processed in sequential waves, so peak shuffle disk usage does not grow with the number
of trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratedbooks.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    count_intersections,
    mix64,
)
from ratedbooks.llm.links import assign_components, build_clique_edges, build_tile_edges
from ratedbooks.operators.joins import lookup_join
from ratedbooks.sources.scratch import materialize

# A leaf with more vectors than this is skewed and is split into cells of this average size.
CELL_VECTORS = 1024

# Upper bound on the average number of leaves a vector is replicated to per wave.
LEAVES_PER_WAVE = 1.5

# Batch size for tree traversal, in vector components (rows times dimensions).
_COMPONENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. Each split sends a fraction ``spill`` of the vectors to both children."""

    trees: int
    depth: int
    spill: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float = 0.995,
        leaf_size: int = 512,
    ) -> ForestConfig:
        """Return the config with the fewest leaf entries that meets ``recall`` at ``threshold``."""

        def build_config(spill: float) -> ForestConfig:
            depth = math.ceil(math.log(max(1, n_vectors / leaf_size), 2 / (1 + spill)))
            p_miss = (
                1
                - (1 - _separation_probability(threshold, _compute_spill_margin(spill)))
                ** depth
            )
            return cls(
                math.ceil(math.log(1 - recall, p_miss)) if p_miss else 1, depth, spill
            )

        candidates = (build_config(percent / 100) for percent in range(2, 11))
        return min(candidates, key=lambda forest: forest.leaves_per_vector)

    @property
    def leaves_per_vector(self) -> float:
        """Expected number of leaves per vector across all trees."""
        return self.trees * (1 + self.spill) ** self.depth

    def leaves(self, vectors: np.ndarray) -> RaggedArray:
        """Return each vector's leaf ids across all trees."""
        unit_vectors = _l2_normalize(vectors)
        n_vectors, n_dims = unit_vectors.shape
        forest_seed = mix64(np.array([self.seed << 32 | n_dims], np.uint64))
        rows = np.repeat(np.arange(n_vectors), self.trees)
        node_ids = np.tile(
            mix64(forest_seed + np.arange(self.trees, dtype=np.uint64)), n_vectors
        )
        margin = _compute_spill_margin(self.spill)
        for _ in range(self.depth):
            unique_ids, inverse = np.unique(node_ids, return_inverse=True)
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                _generate_normal_vectors(unique_ids, n_dims)[inverse],
            )
            idx, side = np.nonzero(
                np.column_stack([projections <= margin, projections > -margin])
            )
            rows = rows[idx]
            node_ids = mix64(node_ids[idx] - np.uint64(1) - side.astype(np.uint64))
        return RaggedArray(
            node_ids, lengths_to_offsets(np.bincount(rows, minlength=n_vectors))
        )


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.95, forest: ForestConfig | None = None
) -> DataFrame:
    """Cluster vectors by linking pairs that share a leaf and have cosine >= ``threshold``.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Returns one row per input row:
    ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether ``vec_id`` is that minimum).

    Cosine similarity is computed in double precision. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked, nor are vectors of different dimensions.
    Identical valid vectors, including duplicate rows, are always linked. A row with a null id can
    connect other rows, but is ignored when choosing the component id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    digest = struct(xxhash64(vector), xxhash64(size(vector), vector))
    hashed = vectors.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, digest).alias("digest"),
        vector,
    )
    valid = hashed.dropna(subset="digest")
    forest = forest or ForestConfig.sized_for(
        valid.select("digest").distinct().count(), threshold
    )
    deduped = valid.groupBy("digest").agg(
        first(vector).alias("embedding"), count("*").alias("copies")
    )
    indexed = materialize(
        _assign_leaves(deduped, forest).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    n_waves = math.ceil(forest.leaves_per_vector / LEAVES_PER_WAVE)
    edges = _build_edges(indexed, n_waves, threshold)

    nodes = indexed.select("digest", "node", "copies")
    members = lookup_join(hashed.drop("embedding"), nodes, ["digest"], "left")
    return assign_components(members.drop("digest"), edges).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _compute_spill_margin(spill: float) -> float:
    """Return the margin around 0 that holds a fraction ``spill`` of standard normal projections."""
    return NormalDist().inv_cdf((1 + spill) / 2)


def _separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that a random hyperplane separates a pair with neither spilling."""
    angle = math.acos(cosine)
    if not angle:
        return 0.0
    # Given that the hyperplane separates the pair, its angle to the nearer vector is uniform.
    plane_angles = (np.arange(1000) + 0.5) / 1000 * angle / 2
    return angle / math.pi * np.exp(-((margin / np.sin(plane_angles)) ** 2) / 2).mean()


def _generate_normal_vectors(node_ids: np.ndarray, n_dims: int) -> np.ndarray:
    """Generate a standard normal vector per node by applying the Box-Muller transform to hashes."""
    bits = mix64(node_ids[:, None] + np.arange(n_dims, dtype=np.uint64))
    radius = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / 2**32))
    return radius * np.cos((bits & 0xFFFFFFFF) * (math.tau / 2**32))


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = (
        RaggedArray.from_arrow(column).values.astype(float).reshape(len(column), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_leaves(nodes: DataFrame, forest: ForestConfig) -> DataFrame:
    def traverse_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                step = math.ceil(_COMPONENTS_PER_BATCH / length)
                for chunk in (
                    group.slice(start, step) for start in range(0, len(group), step)
                ):
                    leaves = forest.leaves(_to_scaled_matrix(chunk["embedding"]))
                    yield chunk.append_column("leaves", leaves.as_longs())

    return nodes.mapInArrow(
        traverse_trees, f"{nodes.schema.toDDL()}, leaves array<long>"
    )


def _build_edges(indexed: DataFrame, n_waves: int, threshold: float) -> DataFrame:
    """Build edges within cliques and leaves, materializing each wave to free its shuffle files."""
    cliques = materialize(_assign_cliques(indexed, threshold))
    members = indexed.join(cliques.drop("copies"), "node", "left")
    skewed = materialize(
        _find_skewed_leaves(members.withColumn("leaf", explode("leaves")))
    )

    def run_wave(wave: int) -> DataFrame:
        leaf_ids = F.filter("leaves", lambda leaf: pmod(leaf, n_waves) == wave)
        replicas = _replicate_to_cell_pairs(
            members.withColumn("leaf", explode(leaf_ids)), skewed
        )
        match_pairs = partial(_match_in_first_shared_leaf, threshold=threshold)
        return materialize(build_tile_edges(replicas, match_pairs))

    return reduce(
        DataFrame.unionByName,
        map(run_wave, range(n_waves)),
        build_clique_edges(cliques),
    )


def _assign_cliques(indexed: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``clique`` to each node that is close to the pivot of one of its skewed leaves."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def is_near_pivot(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        is_near = np.zeros(len(vectors), bool)
        for mask in (lengths == length for length in np.unique(lengths)):
            left, right = (
                _l2_normalize(_to_scaled_matrix(side.filter(mask)))
                for side in (vectors, pivots)
            )
            is_near[mask] = (left * right).sum(axis=1) >= min_cosine
        return pa.array(is_near)

    entries = indexed.withColumn("leaf", explode("leaves"))
    leaves = entries.groupBy("leaf").agg(
        count("*").alias("size"), F.min("node").alias("node")
    )
    pivots = indexed.join(
        materialize(leaves.where(col("size") > CELL_VECTORS)), "node"
    ).select("leaf", col("node").alias("pivot"), col("embedding").alias("of_pivot"))
    pivot_matches = lookup_join(entries, materialize(pivots), ["leaf"]).where(
        arrow_udf(is_near_pivot, "boolean")("embedding", "of_pivot")
    )
    return pivot_matches.groupBy("node", "copies").agg(F.min("pivot").alias("clique"))


def _find_skewed_leaves(entries: DataFrame) -> DataFrame:
    """Return each skewed ``leaf`` with its ``largest`` clique and cell counts.

    ``own_cells`` counts the cells for that clique, and ``mixed_cells`` those for the other vectors.
    """
    clique_sizes = entries.groupBy("leaf", "clique").agg(count("*").alias("size"))
    clique_size = when(col("clique").isNotNull(), col("size"))
    max_clique_size = zeroifnull(F.max(clique_size))
    leaf_stats = clique_sizes.groupBy("leaf").agg(
        F.sum("size").alias("total"),
        max_by("clique", clique_size).alias("largest"),
        ceil(max_clique_size / CELL_VECTORS).alias("own_cells"),
        ceil((F.sum("size") - max_clique_size) / CELL_VECTORS).alias("mixed_cells"),
    )
    return leaf_stats.where(col("total") > CELL_VECTORS)


def _replicate_to_cell_pairs(entries: DataFrame, skewed: DataFrame) -> DataFrame:
    """Assign each leaf entry a ``cell`` and replicate it once per cell it must be compared with.

    The last cells of a skewed leaf are reserved for its largest clique and are not compared with
    each other.
    """
    df = lookup_join(entries, skewed, ["leaf"], "left").fillna(
        {"own_cells": 0, "mixed_cells": 1}
    )

    in_largest = col("clique") == col("largest")
    n_own = df.own_cells
    n_mixed = df.mixed_cells
    salt = xxhash64("node")
    cell = when(in_largest, n_mixed + pmod(salt, n_own)).otherwise(pmod(salt, n_mixed))
    n_replicas = when(in_largest, n_mixed).otherwise(n_mixed + n_own)
    other_cells = when(n_replicas > 0, sequence(lit(0), n_replicas - 1))
    return df.withColumn("other", explode(other_cells)).select(
        "node",
        "copies",
        "clique",
        "embedding",
        F.filter("leaves", lambda leaf: leaf < col("leaf")).alias("earlier_leaves"),
        xxhash64("leaf", cell).alias("cell"),
        xxhash64("leaf", "other").alias("other_cell"),
    )


def _match_in_first_shared_leaf(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of similar pairs that share no earlier leaf, so each edge is counted once."""
    left_vecs = _to_scaled_matrix(left["embedding"])
    right_vecs = _to_scaled_matrix(right["embedding"])
    norms = np.outer(
        np.linalg.norm(left_vecs, axis=1), np.linalg.norm(right_vecs, axis=1)
    )
    is_match = left_vecs @ right_vecs.T / norms >= threshold
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    shared_leaf_counts = count_intersections(
        RaggedArray.from_arrow(left["earlier_leaves"].take(rows)),
        RaggedArray.from_arrow(right["earlier_leaves"].take(columns)),
    )
    is_match[np.ix_(rows, columns)] &= shared_leaf_counts == 0
    return is_match
