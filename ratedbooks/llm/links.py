"""Near-duplicate clustering from tiled comparisons, without materialising all matching pairs.

A *node* represents all ``copies`` of one text or vector. A *tile* compares a bounded set of nodes
with another, or with itself. It emits one row per connected node, however many edges it finds.

The nodes within half the distance threshold of a pivot form a *clique*: by the triangle
inequality, every pair of them has an edge. These edges are counted without pairwise comparison, so
the cost of a large group of near duplicates is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, nvl2, zeroifnull

from ratedbooks.operators.components import connected_components
from ratedbooks.operators.joins import lookup_join
from ratedbooks.session import shuffle_partitions
from ratedbooks.sources.scratch import materialize

EdgePredicate = Callable[[pa.Table, pa.Table], np.ndarray]


def build_tile_edges(probes_df: DataFrame, edge_predicate: EdgePredicate) -> DataFrame:
    """Find edges between the nodes of each ``cell`` and those of the ``other_cell`` they probe.

    ``probes_df`` has those two columns, ``node``, ``copies``, a nullable ``clique``, and whatever
    ``edge_predicate`` needs to compute the boolean adjacency matrix between two tables. Probes must
    be symmetric.

    Returns one row per tile and connected ``node``, with ``leader`` (the smallest node reachable
    within the tile) and ``n_links``. Intra-clique edges are handled by :func:`build_clique_edges`.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(pc.equal(tile["cell"], tile["low"]))
        right = tile.filter(pc.equal(tile["cell"], tile["high"]))
        cliques = left["clique"].fill_null(-1), right["clique"].fill_null(-2)
        adjacency = edge_predicate(left, right) & np.not_equal.outer(*cliques)
        is_diagonal = tile["low"][0] == tile["high"][0]
        return _summarize_edges(
            left, right, np.triu(adjacency, 1) if is_diagonal else adjacency
        )

    tiles_df = probes_df.withColumns(
        {"low": least("cell", "other_cell"), "high": greatest("cell", "other_cell")}
    )
    # Tiles are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    partitioned_df = tiles_df.repartition(
        shuffle_partitions(probes_df.sparkSession), "low", "high"
    )
    return partitioned_df.groupBy("low", "high").applyInArrow(
        compare_tile, "node long, leader long, n_links long"
    )


def build_clique_edges(nodes_df: DataFrame) -> DataFrame:
    """Summarise the edges within each ``clique``, which is identified by its pivot node.

    The output schema matches :func:`build_tile_edges`.
    """
    members_df = nodes_df.select("node", "copies", "clique").dropna()
    sizes_df = members_df.groupBy("clique").agg(F.sum("copies").alias("size"))
    return lookup_join(members_df, sizes_df, ["clique"]).select(
        "node",
        col("clique").alias("leader"),
        (col("size") - col("copies")).alias("n_links"),
    )


def _summarize_edges(
    left: pa.Table, right: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    rows, columns = np.nonzero(adjacency)
    nodes, node_idx = np.unique(
        np.append(left["node"], right["node"]), return_inverse=True
    )
    endpoints = np.array([node_idx[rows], node_idx[len(left) + columns]])
    neighbour_copies = np.append(
        right["copies"].to_numpy()[columns], left["copies"].to_numpy()[rows]
    )
    degrees = np.bincount(endpoints.ravel(), neighbour_copies, len(nodes)).astype(
        np.int64
    )

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_edges = degrees > 0
    return pa.table(
        {
            "node": nodes[has_edges],
            "leader": nodes[parent[has_edges]],
            "n_links": degrees[has_edges],
        }
    )


def assign_components(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component`` and ``component_id`` (its smallest ``id``) to every member.

    A member is an input row with an ``id``, a ``node`` and that node's number of ``copies``, which
    all have edges to each other. A member with a null node has no edges and a null ``component``.
    """
    edges_df = materialize(edges_df)
    components_df = connected_components(
        edges_df.select("node", "leader").toDF("a", "b")
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = degrees_df.join(components_df, "node")
    assigned_df = materialize(
        lookup_join(members_df, nodes_df, ["node"], "left").withColumns(
            {
                "component": coalesce("component", "node"),
                "n_links": zeroifnull("n_links")
                + nvl2("node", col("copies") - 1, lit(0)),
            }
        )
    )
    min_ids_df = (
        assigned_df.where("n_links > 0")
        .groupBy("component")
        .agg(F.min("id").alias("smallest"))
    )
    joined_df = lookup_join(assigned_df, min_ids_df, ["component"], "left")
    return joined_df.withColumn("component_id", coalesce("smallest", "id")).drop(
        "smallest"
    )
