"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ratedbooks.operators.joins import lookup_join
from ratedbooks.sources.scratch import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded. Each
    pass maps every node to the minimum of itself and its neighbours in a new pseudo-random order.
    This removes a roughly constant fraction of the nodes regardless of topology, so even a long
    chain takes a logarithmic number of passes, each smaller than the last. No component is ever
    collected into a single task.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = _deduplicate_edges(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping_df = materialize(_find_min_neighbours(edges, pass_number=len(mappings)))
        mappings.append(mapping_df)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping_df), "b", mapping_df)
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    ordered_df = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered_df.distinct())


def _place(node: str, pass_number: int) -> Column:
    """Return a node's sort key for a pass.

    The first pass orders by id, so any star centred on its lowest id contracts immediately.
    """
    return xxhash64(lit(pass_number), node) if pass_number else col(node)


def _find_min_neighbours(edges: DataFrame, pass_number: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours."""
    sort_key_a = _place("a", pass_number)
    sort_key_b = _place("b", pass_number)
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(sort_key_a < sort_key_b, col("a")).otherwise(col("b")).alias("offer"),
        least(sort_key_a, sort_key_b).alias("place"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "place").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` using ``mapping_df``, leaving unmapped nodes unchanged."""
    mapping_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_moved_to")
    )
    joined_df = lookup_join(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, coalesce("_moved_to", column)).select(
        *df.columns
    )
