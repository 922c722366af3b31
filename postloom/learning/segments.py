"""Segment authors by audience and activity with k-means.

The initial centroids come from a sample chosen by hashed id and all sums are exact, so the
clustering is deterministic for any number of cores and partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.learning.common import MICROS_PER_UNIT, to_fixed_point
from postloom.model.tables import PROFILE_COUNT_COLUMNS
from postloom.scratch import materialize

_INIT_SAMPLE_SIZE = 8_192
_N_INIT_RUNS = 8
_CONVERGENCE_TOLERANCE = 0.005 * MICROS_PER_UNIT


def segment_authors(authors: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``segment`` column by clustering the logarithms of the four profile counts.

    An author with a null or negative count is not ``usable`` and gets a null segment. Centroids
    are initialized on a sample, then updated over all usable authors until they converge.
    """
    is_usable = F.expr(
        " AND ".join(f"coalesce({name} >= 0, false)" for name in PROFILE_COUNT_COLUMNS)
    )
    point = F.array(*(to_fixed_point(F.log1p(name)) for name in PROFILE_COUNT_COLUMNS))
    features = materialize(
        authors.select(
            "id",
            *PROFILE_COUNT_COLUMNS,
            is_usable.alias("usable"),
            point.alias("point"),
        )
    )
    points = features.filter("usable")
    sample = points.orderBy(F.xxhash64("id", F.lit(seed)), "id").take(_INIT_SAMPLE_SIZE)
    if not sample:
        return features.drop("point").withColumn("segment", F.lit(None).cast("int"))
    centroids = _init_centroids(np.array([row.point for row in sample], float), k, seed)
    sums = F.array(
        *(F.sum(F.col("point")[axis]) for axis in range(len(PROFILE_COUNT_COLUMNS)))
    )
    previous = np.full_like(centroids, np.inf)
    while np.abs(centroids - previous).max() > _CONVERGENCE_TOLERANCE:
        previous = centroids.copy()
        segments = points.groupBy(_nearest_centroid(centroids))
        for segment, total, size in segments.agg(sums, F.count("*")).collect():
            centroids[segment] = np.array(total) / size
    return features.withColumn(
        "segment", F.when(F.col("usable"), _nearest_centroid(centroids))
    ).drop("point")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {value:.0f}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _init_centroids(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Run k-means++ several times on a sample and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1) + 1
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        previous = np.full_like(centroids, np.inf)
        while np.abs(centroids - previous).max() > _CONVERGENCE_TOLERANCE:
            previous = centroids.copy()
            labels = squared_distances(centroids).argmin(axis=1)
            for segment in np.unique(labels):
                centroids[segment] = points[labels == segment].mean(axis=0)
        return centroids

    runs = (run_kmeans() for _ in range(_N_INIT_RUNS))
    return min(
        runs, key=lambda centroids: squared_distances(centroids).min(axis=1).sum()
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and the mean logarithm of each profile count."""
    return (
        segmented.filter("usable")
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_authors"),
            *(
                F.avg(F.log1p(name)).alias(f"log_{name}")
                for name in PROFILE_COUNT_COLUMNS
            ),
        )
    )
