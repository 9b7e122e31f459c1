"""Balanced clustering of a bounded sample of vectors."""

from __future__ import annotations

import numpy as np

_KMEANS_ITERATIONS = 6


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, at most one per point.

    Uses bisecting k-means with a fixed size for each side of a split.
    """
    num_clusters = min(num_clusters, len(points))
    if num_clusters <= 1:
        return points.mean(axis=0, keepdims=True)
    left_clusters = num_clusters // 2
    split_index = len(points) * left_clusters // num_clusters
    direction = rng.standard_normal(points.shape[1]).astype(points.dtype)
    for _ in range(_KMEANS_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, left_clusters, rng),
            fit_balanced_centroids(right, num_clusters - left_clusters, rng),
        ]
    )
