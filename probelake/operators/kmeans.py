"""Deterministic k-means clustering, initialized from a given grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, struct

# Points within this distance of their centroid are treated as coinciding with it.
_CENTROID_TOLERANCE = 1e-9


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: Sequence[tuple]
) -> DataFrame:
    # Pass the centroids as a single array literal so every iteration reuses the same generated code.
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_distance_sql = " + ".join(
        f"pow(`{name}` - c[{axis}], 2)" for axis, name in enumerate(features)
    )
    nearest = expr(
        f"array_min(transform(CAST(array({centroids_sql}) AS array<array<double>>),"
        f" (c, i) -> named_struct('distance', sqrt({squared_distance_sql}), 'cluster', i)))"
    )
    return points.withColumn("nearest", nearest).select(
        *points.columns, "nearest.cluster", "nearest.distance"
    )


def _mean_vector(features: Sequence[str]) -> Column:
    # Decimal sums are exact, so the means do not depend on the order of the points.
    means = [avg(col(name).cast("decimal(28,18)")).cast("double") for name in features]
    return array(*means).alias("mean")


def kmeans(
    points: DataFrame, features: Sequence[str], k: int, initial_grouping: Column
) -> DataFrame:
    """Add a ``cluster`` ID below ``k`` and the ``distance`` to its centroid to materialized points.

    Runs Lloyd's algorithm to convergence, starting from the means of ``initial_grouping`` (at most
    ``k`` groups). Empty clusters are seeded with the points farthest from their centroids. The sum
    of squared distances never increases, so the result is no worse than the initial grouping.
    Only per-cluster aggregates are collected to the driver.
    """
    seeds = points.groupBy(initial_grouping).agg(_mean_vector(features)).take(k + 1)
    if len(seeds) > k:
        raise ValueError(f"the first grouping has more than {k} groups")
    centroids = sorted({tuple(row.mean) for row in seeds})
    farthest_point = F.max(struct("distance", array(*features).alias("point"))).alias(
        "worst"
    )
    aggregates = [_mean_vector(features), farthest_point]
    visited = []
    while centroids not in visited:
        visited.append(centroids)
        clusters = (
            _assign_clusters(points, features, centroids)
            .groupBy("cluster")
            .agg(*aggregates)
            .collect()
        )
        outliers = sorted((row.worst for row in clusters), reverse=True)[
            : k - len(clusters)
        ]
        centroids = sorted(
            {tuple(row.mean) for row in clusters}
            | {
                tuple(outlier.point)
                for outlier in outliers
                if outlier.distance > _CENTROID_TOLERANCE
            }
        )
    return _assign_clusters(points, features, centroids)
