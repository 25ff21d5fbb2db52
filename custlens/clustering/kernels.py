"""NumPy kernels that clustering tasks run on each batch of points."""

import functools
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCES_PER_BLOCK = 30_000
# SplitMix64 multipliers, used to decorrelate similar inputs.
_MIXING_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PointBlock(NamedTuple):
    """A batch of points, one per row, with their weights and pseudorandom draws."""

    points: np.ndarray
    weights: np.ndarray
    draws: np.ndarray


def to_point_block(batch: pa.RecordBatch, features: Sequence[str]) -> PointBlock:
    """Convert an Arrow batch's feature, `weight` and `draw` columns to NumPy arrays."""
    points = np.array([batch[name].to_numpy() for name in features]).T
    weights = batch["weight"].to_numpy()
    draws = batch["draw"].to_numpy()
    return PointBlock(points, weights.astype(float), draws.view(np.uint64))


def squared_distances(centre: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from `centre` to each point.

    Subtracting before squaring avoids precision loss far from the origin.
    """
    total = np.zeros(len(points))
    for point_coords, centre_coord in zip(points.T, centre):
        diffs = point_coords - centre_coord
        total += np.square(diffs, out=diffs)
    return total


def nearest_centres(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.argmin([squared_distances(centre, points) for centre in centres], axis=0)


def cluster_sums(centres: np.ndarray, block: PointBlock) -> np.ndarray:
    """Return weighted sums of (1, squared distance, distance, *coordinates) by nearest centre."""
    sq_dists = [squared_distances(centre, block.points) for centre in centres]
    min_sq_dist = functools.reduce(np.minimum, sq_dists)
    values = np.stack(
        [np.ones(len(min_sq_dist)), min_sq_dist, np.sqrt(min_sq_dist), *block.points.T]
    )
    unassigned_weights = block.weights.copy()
    sums = []
    for sq_dist in sq_dists:
        assigned_weights = unassigned_weights * (sq_dist == min_sq_dist)
        unassigned_weights -= assigned_weights
        sums.append(values @ assigned_weights)
    return np.array(sums)


def evaluate_seed_candidates(
    seeds: np.ndarray, candidates: np.ndarray, salts: np.ndarray, block: PointBlock
) -> np.ndarray:
    """Return (inertia, priority, *next candidate) per salt for each candidate added to the seeds.

    Uses weighted reservoir sampling: a point's priority is its weight times its squared distance to
    the nearest seed, divided by an exponential variate. Taking the highest priority across all
    blocks samples a point with probability proportional to that product.
    """
    hashes = block.draws ^ salts[:, None]
    for multiplier in _MIXING_MULTIPLIERS:
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(multiplier)
    exp_variates = -np.log(((hashes >> np.uint64(12)) + 0.5) / 2**52)

    seed_sq_dists = [squared_distances(seed, block.points) for seed in seeds]
    trials = []
    for candidate in candidates:
        min_sq_dist = functools.reduce(
            np.minimum, seed_sq_dists, squared_distances(candidate, block.points)
        )
        sampling_weights = block.weights * (
            1 if np.isnan(candidate).any() else min_sq_dist
        )
        priorities = sampling_weights / exp_variates
        next_candidates = block.points[priorities.argmax(axis=1)]
        inertia = np.full(len(salts), sampling_weights.sum())
        trials.append(
            np.column_stack([inertia, priorities.max(axis=1), next_candidates])
        )
    return np.array(trials)


def merge_trials(one: np.ndarray, other: np.ndarray, width: int) -> np.ndarray:
    """Merge the flattened `evaluate_seed_candidates` results of two blocks.

    Sums the inertias and keeps the higher-priority candidate.
    """
    one = one.reshape(-1, width)
    other = other.reshape(-1, width)
    merged = np.where(one[:, 1:2] >= other[:, 1:2], one, other)
    merged[:, 0] = one[:, 0] + other[:, 0]
    return merged.ravel()


def distance_sums(cells: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Approximate each point's total distance to the members of (size, variance, *mean) cells.

    The mean distance to a cell's members lies between the distance d to their mean and
    sqrt(d^2 + variance). Using half the variance approximates the midpoint of that interval.
    """
    sizes, origin = cells[:, 0], cells[cells[:, 0].argmax(), 2:]
    means = cells[:, 2:] - origin
    points = points - origin
    # Compute |p - m|^2 = |p|^2 - 2pm + |m|^2 as one matrix product. With the origin inside the
    # group, float32 rounding error is negligible relative to the cell width.
    left = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    constants = np.square(means).sum(axis=1) + cells[:, 1] / 2
    right = np.vstack([-2 * means.T, np.ones(len(cells)), constants])
    left, right, sizes = (array.astype(np.float32) for array in (left, right, sizes))
    sums = np.empty(len(points))
    block_size = 1 + DISTANCES_PER_BLOCK // len(cells)
    for start in range(0, len(points), block_size):
        block = left[start : start + block_size] @ right
        sums[start : start + block_size] = (
            np.sqrt(np.abs(block, out=block), out=block) @ sizes
        )
    return sums


def silhouette_scores(
    groups: list[np.ndarray], points: np.ndarray, group_indices: np.ndarray
) -> np.ndarray:
    """Return each point's silhouette score, given every group's cells and the point's group index."""
    sizes = np.array([cells[:, 0].sum() for cells in groups])
    sums = np.stack([distance_sums(cells, points) for cells in groups])
    point_indices = np.arange(len(points))
    n_peers = sizes[group_indices] - 1
    intra_dist = sums[group_indices, point_indices] / np.maximum(n_peers, 1)
    sums[group_indices, point_indices] = np.inf
    inter_dist = (sums / sizes[:, None]).min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (n_peers > 0) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(points)), where=is_defined
    )
