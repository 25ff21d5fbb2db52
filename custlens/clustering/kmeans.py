"""Multi-start k-means that shares each pass over the data across all starts and values of k.

MLlib fits one start at a time, so 25 starts for each of seven k would take thousands of passes.
Here one pass samples the next seed for every start, and later passes each run a Lloyd iteration for
every unconverged start. Each start runs on all points until convergence, and each task returns
only partial sums per start and cluster. For each k, the start with the lowest inertia is selected.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from custlens.clustering.kernels import (
    PointBlock,
    cluster_sums,
    merge_trials,
    evaluate_seed_candidates,
)
from custlens.clustering.points import Points
from custlens.clustering.scaling import FEATURES

# Default random seed, number of starts per k, and iteration limit per start.
SEED = 20260921
STARTS = 25
MAX_ITERATIONS = 300

# A start has converged when no centre moves by more than this fraction of its cluster's radius.
CONVERGENCE_TOLERANCE = 0.01
# Number of candidates evaluated for each k-means++ seed.
SEED_CANDIDATES = 3


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, ordered by ascending monetary value, and their inertia.

    `radii`, the mean distance of each cluster's points from its centre, is only set by a fresh fit.
    """

    centres: tuple[tuple[float, ...], ...] = ()
    inertia: float = 0.0
    radii: tuple[float, ...] = field(default=(), compare=False)

    def nearest_cluster(self) -> Column:
        """Return the index of the nearest centre, or null if any feature is null."""
        if not self.centres:
            return lit(None).cast("long")
        distance_exprs = [
            " + ".join(
                f"pow({feature} - {coord!r}D, 2)"
                for feature, coord in zip(FEATURES, centre, strict=True)
            )
            for centre in self.centres
        ]
        structs_sql = ", ".join(
            f"struct({expr}, {index}L)" for index, expr in enumerate(distance_exprs)
        )
        has_all_features = " AND ".join(
            f"{feature} IS NOT NULL" for feature in FEATURES
        )
        return F.expr(
            f"IF({has_all_features}, array_min(array({structs_sql})).col2, NULL)"
        )


def fit_kmeans(
    points: Points, k_values: Sequence[int], starts: int = STARTS, seed: int = SEED
) -> dict[int, Clustering]:
    """Return the best of `starts` clusterings for each k, capping k at the distinct point count."""
    effective_k = {k: min(k, points.n_distinct) for k in k_values}
    best_by_k = {0: Clustering()}
    if cluster_counts := sorted(set(effective_k.values()) - {0}):
        seeds = init_kmeans_plus_plus(points, max(cluster_counts), starts, seed)
        best_by_k |= run_lloyd_iterations(
            points,
            [
                centres[:n_clusters]
                for n_clusters in cluster_counts
                for centres in seeds
            ],
        )
    return {k: best_by_k[n_clusters] for k, n_clusters in effective_k.items()}


def init_kmeans_plus_plus(points: Points, k: int, starts: int, seed: int) -> np.ndarray:
    """Select k seeds per start with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each pass scores the current candidates and samples the next ones for each, so k seeds take
    k + 1 passes. A seed depends only on earlier seeds, so the first j can initialise j clusters.
    """
    seeds = np.empty((starts, 0, len(FEATURES)))
    # There are no centres to measure distance from yet, so sample the first ones by weight alone.
    candidates = _run_seed_trials(
        points, seeds, np.full((starts, 1, len(FEATURES)), np.nan), [seed, 0]
    )
    candidates = candidates[:, 0, :1, 2:]
    start_indices = np.arange(starts)
    for step in range(1, k + 1):
        trials = _run_seed_trials(points, seeds, candidates, [seed, step])
        best_indices = trials[:, :, 0, 0].astype(np.float32).argmin(axis=1)
        seeds = np.concatenate(
            [seeds, candidates[start_indices, best_indices, None]], axis=1
        )
        candidates = trials[start_indices, best_indices, :, 2:]
    return seeds


def run_lloyd_iterations(
    points: Points, starts: list[np.ndarray]
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm to convergence or MAX_ITERATIONS; return the best start for each k."""
    best_by_k: dict[int, Clustering] = {}
    for iterations_left in reversed(range(MAX_ITERATIONS)):
        active_starts = []
        for centres, sums in zip(starts, _sum_clusters(points, starts), strict=True):
            new_centres, inertia, has_converged = _lloyd_step(centres, sums)
            if iterations_left and not has_converged:
                active_starts.append(new_centres)
            elif (
                len(new_centres) not in best_by_k
                or inertia < best_by_k[len(new_centres)].inertia
            ):
                order = np.lexsort(new_centres.T)
                radii = sums[:, 2] / np.maximum(sums[:, 0], 1)
                sorted_centres = tuple(map(tuple, new_centres[order].tolist()))
                best_by_k[len(new_centres)] = Clustering(
                    sorted_centres, inertia, tuple(radii[order].tolist())
                )
        if not (starts := active_starts):
            break
    return best_by_k


def _run_seed_trials(
    points: Points, seeds: np.ndarray, candidates: np.ndarray, seed: list
) -> np.ndarray:
    """Run `evaluate_seed_candidates` for every start in a single pass over the points."""
    salts = np.random.default_rng(seed).integers(
        0, 2**64, (len(seeds), SEED_CANDIDATES), np.uint64
    )
    width = 2 + len(FEATURES)

    def evaluate_block(block: PointBlock) -> np.ndarray:
        return np.ravel(
            [
                evaluate_seed_candidates(*start, block)
                for start in zip(seeds, candidates, salts)
            ]
        )

    merged = points.fold(
        evaluate_block, salts.size, functools.partial(merge_trials, width=width)
    )
    return merged.reshape(len(seeds), -1, SEED_CANDIDATES, width)


def _sum_clusters(points: Points, starts: list[np.ndarray]) -> list[np.ndarray]:
    """Compute `cluster_sums` for every start in a single pass over the points."""

    def sum_block(block: PointBlock) -> np.ndarray:
        return np.vstack([cluster_sums(centres, block) for centres in starts]).ravel()

    end_offsets = np.cumsum([len(centres) for centres in starts])
    return np.split(
        points.fold(sum_block, len(starts)).reshape(end_offsets[-1], -1),
        end_offsets[:-1],
    )


def _lloyd_step(
    centres: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return the updated centres, their inertia and a convergence flag from `cluster_sums`."""
    sizes = sums[:, 0]
    cluster_inertias = sums[:, 1]
    coord_sums = sums[:, 3:]
    if not sizes.all():
        return (
            _reseed_empty_clusters(centres, sizes, cluster_inertias),
            float(cluster_inertias.sum()),
            False,
        )
    means = coord_sums / sizes[:, None]
    inertia_reductions = sizes * np.square(means - centres).sum(axis=1)
    is_rounding_error = (np.abs(means - centres) <= 1e-9 * np.abs(centres)).all(axis=1)
    has_converged = (
        (inertia_reductions <= CONVERGENCE_TOLERANCE**2 * cluster_inertias)
        | is_rounding_error
    ).all()
    return (
        means,
        max(0.0, float((cluster_inertias - inertia_reductions).sum())),
        has_converged,
    )


def _reseed_empty_clusters(
    centres: np.ndarray, sizes: np.ndarray, cluster_inertias: np.ndarray
) -> np.ndarray:
    """Reseed one empty cluster by splitting the cluster with the highest inertia."""
    split_index = cluster_inertias.argmax()
    direction = np.random.default_rng(SEED).normal(size=len(FEATURES))
    new_centres = centres.copy()
    perturbation = (
        1e-3 * np.sqrt(cluster_inertias[split_index] / sizes[split_index]) * direction
    )
    new_centres[sizes.argmin()] = centres[split_index] + perturbation
    new_centres[split_index] -= perturbation
    return new_centres
