"""Deterministic k-means: results depend only on the points, regardless of scale or partitioning."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.draws import random_exponential
from ordertide.sources.scratch import cached

Centroids = list[list[float]]

# Round centroids so that floating-point summation order cannot change the result.
_ROUNDING_DIGITS = 6


def fit_kmeans(
    points: DataFrame,
    key: str,
    k: int,
    seed: int = 0,
    num_runs: int = 4,
    tolerance: float = 0.03,
    max_iter: int = 60,
) -> Centroids:
    """Return up to ``k`` sorted centroids for the ``point`` column, from the best of ``num_runs``.

    All runs share each pass over the data. Initialization follows k-means++: points are sampled
    with probability proportional to their squared distance from the nearest existing centroid,
    using random values derived by hashing ``key``.
    """
    run_col = F.explode(F.sequence(F.lit(0), F.lit(num_runs - 1))).alias("attempt")
    with cached(points.select(key, "point")) as cached_points:
        run_points = cached_points.select("*", run_col)
        centroids: list[Centroids] = [[] for _ in range(num_runs)]
        for cluster in range(k):
            weight = F.coalesce(
                F.array_min(_squared_distances(centroids, F.col("attempt"))), F.lit(1.0)
            )
            random_draw = random_exponential(seed, f"centre {cluster}", "attempt", key)
            sampled_point = F.min_by("point", F.try_divide(random_draw, weight)).alias(
                "point"
            )
            for run, point in (
                run_points.groupBy("attempt").agg(sampled_point).dropna().collect()
            ):
                centroids[run].append(point)

        mean = F.array(
            *(F.avg(F.col("point")[axis]) for axis in range(len(centroids[0][0])))
        )
        for _ in range(max_iter):
            with_distances = run_points.withColumn(
                "distances", _squared_distances(centroids, F.col("attempt"))
            )
            clusters = with_distances.groupBy("attempt", _argmin(F.col("distances")))
            costs, max_shift = np.zeros(num_runs), 0.0
            cluster_stats = clusters.agg(mean, F.sum(F.array_min("distances")))
            for run, cluster, centroid, cost in cluster_stats.collect():
                max_shift = max(
                    max_shift,
                    np.linalg.norm(np.subtract(centroid, centroids[run][cluster])),
                )
                centroids[run][cluster] = np.round(centroid, _ROUNDING_DIGITS).tolist()
                costs[run] += cost
            if max_shift < tolerance:
                break
    return sorted(centroids[costs.astype(np.float32).argmin()])


def nearest_centroid_index(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    return _argmin(_squared_distances([centroids], 0))


def _squared_distances(centroids_by_run: list[Centroids], run: Column | int) -> Column:
    centroids = F.from_json(
        F.lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroids[run], squared_distance)


def _argmin(values: Column) -> Column:
    return F.array_position(values, F.array_min(values)).cast("int") - 1
