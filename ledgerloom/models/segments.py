"""Behavioural segmentation using k-means clustering on the scaled features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import dist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    get,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from ledgerloom.features.table import FEATURES
from ledgerloom.models.scaling import Scaling
from ledgerloom.session import materialize

NUM_SEGMENTS = 6
# K-means can converge to a poor local optimum, so run it this many times on a sample of members
# and use the best run to initialise training on the full dataset.
NUM_RESTARTS = 100
SAMPLE_SIZE = 2000
# Stop when no centroid moves more than this many standard deviations. There is no iteration limit.
TOLERANCE = 0.005

Point = list[float]
# The mean of identical points can differ from them due to floating-point error.
_DISTANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class SegmentModel:
    """K-means model that assigns each member to the nearest centroid in ``centres``.

    ``means`` holds the cluster means, which differ from the centroids by one negligible update.
    """

    scaling: Scaling
    centres: list[Point]
    means: list[Point]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        num_segments: int = NUM_SEGMENTS,
        sample_size: int = SAMPLE_SIZE,
    ) -> "SegmentModel":
        """Fit ``num_segments`` non-empty clusters, or one per distinct point if there are fewer.

        Segments are numbered in order of their minimum ``member_id``.
        """
        scaling = Scaling.fit(features, FEATURES)
        scaled = array(*scaling.values()).alias("point")
        points = materialize(features.select("member_id", scaled))
        sample = points.orderBy(xxhash64("member_id")).limit(sample_size).collect()
        if not sample:
            return cls(scaling, [], [])
        means = _select_initial_centroids(
            np.array([row.point for row in sample]), num_segments
        )
        while True:
            centroids, means = _compute_cluster_means(points, means)
            if len(centroids) < num_segments:
                # Reseed an empty cluster with the point farthest from its nearest centroid.
                farthest = F.max(
                    struct(_nearest_centroid(centroids)["distance"], "point")
                )
                distance, point = points.select(farthest).first()[0]
                if distance > _DISTANCE_EPSILON:
                    means = [*centroids, point]
                    continue
            if max(map(dist, centroids, means)) <= TOLERANCE:
                return cls(scaling, centroids, means)

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each member's 1-based ``segment`` and ``distance`` to the segment mean."""
        return (
            features.withColumn("point", array(*self.scaling.values()))
            .withColumn("index", _nearest_centroid(self.centres)["index"])
            .select(
                "member_id",
                (col("index") + 1).alias("segment"),
                _distance_to(get(_points_literal(self.means), "index")).alias(
                    "distance"
                ),
            )
        )


def _select_initial_centroids(points: np.ndarray, k: int) -> list[Point]:
    rng = np.random.default_rng(0)
    return min(_k_means(points, k, rng) for _ in range(NUM_RESTARTS))[1]


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run Lloyd's algorithm with k-means++ initialisation and return the cost and centroids."""
    centroids, costs = [], np.ones(len(points))
    while len(centroids) < k and costs.any():
        centroids.append(rng.choice(points, p=costs / costs.sum()))
        costs = np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
    means = np.array(centroids)
    while True:
        centroids = means
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        used_labels = np.unique(labels)
        cluster_masks = labels == used_labels[:, None]
        means = cluster_masks @ points / cluster_masks.sum(axis=1, keepdims=True)
        if np.linalg.norm(means - centroids[used_labels], axis=1).max() <= TOLERANCE:
            return ((points - centroids[labels]) ** 2).sum(), means.tolist()


def _compute_cluster_means(
    points: DataFrame, centroids: Sequence[Point]
) -> tuple[list[Point], list[Point]]:
    """Return the centroids and means of non-empty clusters, ordered by minimum ``member_id``."""
    mean = array(*[avg(col("point")[dim]) for dim in range(len(FEATURES))])
    centroid = get(
        _points_literal(centroids), _nearest_centroid(centroids)["index"]
    ).alias("centre")
    clusters = points.groupBy(centroid).agg(
        mean.alias("mean"), F.min("member_id").alias("first_id")
    )
    cluster_rows = sorted(clusters.collect(), key=lambda row: row.first_id)
    return [row.centre for row in cluster_rows], [row.mean for row in cluster_rows]


def _points_literal(points: Sequence[Point]) -> Column:
    return lit(list(points)).cast("array<array<double>>")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the ``distance`` and ``index`` of the centroid nearest to ``point``."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(_distance_to(centroid).alias("distance"), index.alias("index"))

    return array_min(transform(_points_literal(centroids), build_candidate))


def _distance_to(other: Column) -> Column:
    return sqrt(
        sum((col("point")[dim] - other[dim]) ** 2 for dim in range(len(FEATURES)))
    )
