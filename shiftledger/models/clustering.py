"""K-means with multiple restarts to reduce sensitivity to initialisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.session import run_concurrently

_NUM_RESTARTS = 4
_MAX_ITERATIONS = 40


def with_clusters(points: DataFrame, num_clusters: int, output_col: str) -> DataFrame:
    """Add ``output_col`` with each ``features`` vector's cluster, using the lowest-cost of several k-means fits.

    ``points`` is scanned on every pass and should be materialized. No cluster is left empty, unless there are fewer
    than ``num_clusters`` distinct points, in which case each gets its own cluster.
    """
    num_clusters = points.select("features").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return points.withColumn(output_col, F.lit(0))

    def fit(seed: int):
        return KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(_NUM_RESTARTS))
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    # When a few points dominate the data, random initialisation misses rare ones and yields too few centroids.
    while True:
        assigned = points.withColumn(output_col, _nearest_centroid(centroids))
        farthest_point = F.max(
            F.struct(
                f"{output_col}.distance", vector_to_array("features").alias("point")
            )
        )
        farthest_by_cluster = dict(
            assigned.groupBy(f"{output_col}.centre").agg(farthest_point).collect()
        )
        if (
            len(farthest_by_cluster) == num_clusters
            or not max(farthest_by_cluster.values()).distance
        ):
            return assigned.withColumn(output_col, F.col(f"{output_col}.centre"))
        centroids = [
            *(centroids[i] for i in sorted(farthest_by_cluster)),
            max(farthest_by_cluster.values()).point,
        ]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` from ``features`` to the nearest centroid, and its index as ``centre``."""

    def make_candidate(index: int, centroid: Sequence[float]) -> Column:
        squared_diffs = F.zip_with(
            vector_to_array("features"),
            F.lit(list(map(float, centroid))),
            lambda x, y: (x - y) ** 2,
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), F.lit(index).alias("centre"))

    return F.array_min(
        F.array(
            *(
                make_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
