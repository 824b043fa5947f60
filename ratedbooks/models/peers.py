"""Peer clustering by margins and balance sheet ratios, since the sources have no industry code."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, struct

from ratedbooks.models.features import clamp, current_annual_statements, share
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

NUM_PEER_GROUPS = 5

# Maps each feature to its (numerator, denominator) measures.
PEER_FEATURES = {
    "gross_margin": ("grossprofit", "salesrevenues"),
    "ebitda_margin": ("ebitda", "salesrevenues"),
    "fixed_share": ("netfixedassets", "totalassets"),
    "liability_share": ("totalliabilities", "totalassets"),
}

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
NUM_RESTARTS = 3

Centroids = list[list[float]]


def peer_features() -> dict[str, Column]:
    """Return the clustering feature expressions, each clamped to [0, 1]."""
    return {name: clamp(share(*pair), 0.0, 1.0) for name, pair in PEER_FEATURES.items()}


def fit_peer_centroids(
    points: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> Centroids:
    """Fit k-means centroids on materialized rows with no missing features.

    Produces ``num_groups`` non-empty clusters if there are enough distinct points.
    """
    if points.isEmpty():
        return []
    assembler = VectorAssembler(inputCols=list(PEER_FEATURES), outputCol="features")
    vectors = assembler.transform(points).select("features")
    models = [
        KMeans(k=num_groups, seed=seed, tol=1e-3).fit(vectors)
        for seed in range(NUM_RESTARTS)
    ]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        _reseed_empty_clusters(
            points, [c.tolist() for c in best.clusterCenters()], num_groups
        )
    )


def nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of a row's nearest centroid, or null if any feature is missing."""
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def peer_clusters(
    spark: SparkSession, source: Source, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster the current annual statements that have all four features into peer groups."""
    measures = [name for pair in PEER_FEATURES.values() for name in pair]
    statements = current_annual_statements(open_warehouse(spark, source), measures)
    features = statements.withColumns(peer_features()).select("pkid_", *PEER_FEATURES)
    points = materialize(features.dropna())
    return points.withColumn(
        "peer_group", nearest_centroid(fit_peer_centroids(points, num_groups))
    )


def _squared_distances(centroids: Centroids) -> Column:
    distances = [
        sum(
            (col(name) - value) ** 2
            for name, value in zip(PEER_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    ]
    return array(*distances).cast("array<double>")


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_groups: int
) -> Centroids:
    """Drop empty clusters and seed new ones at the points farthest from their nearest centroid."""
    while True:
        distance = array_min(_squared_distances(centroids)).alias("distance")
        farthest_points = (
            points.groupBy(nearest_centroid(centroids).alias("group"))
            .agg(F.max(struct(distance, *PEER_FEATURES)).alias("farthest"))
            .collect()
        )
        centroids = [
            centroids[group] for group in sorted(row.group for row in farthest_points)
        ]
        max_distance, *point = max(row.farthest for row in farthest_points)
        if len(centroids) == num_groups or max_distance == 0:
            return centroids
        centroids.append(point)
