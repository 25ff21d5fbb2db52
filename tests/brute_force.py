"""Brute-force reference implementations of the clustering metrics, for small datasets."""

import numpy as np


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - other_points[None]).sum(axis=2)


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    distances = np.sqrt(squared_distances(points, points))
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in set(labels)}
    for index, point_label in enumerate(labels):
        if masks[point_label].sum() > 1:
            a = distances[index, masks[point_label]].sum() / (
                masks[point_label].sum() - 1
            )
            b = min(
                distances[index, masks[label]].mean()
                for label in masks
                if label != point_label
            )
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def reference_kmeans_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(k), []
    for _ in range(25):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(30):
            centroids = cluster_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)
