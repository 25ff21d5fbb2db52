"""Task-local phase of the trie self-join, which traverses small node pairs to the leaves.

A binary trie node is a range of the sorted keys, and its height is the number of low-order bits
below their common prefix. Each traversal step is vectorized over arrays of node pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BITS = 64
PAIRS_PER_STEP = 2**16

_POWERS_OF_TWO = np.uint64(1) << np.arange(BITS, dtype=np.uint64)

# (depth, maximum Hamming distance up to that depth) entries, ending with the full depth.
DistanceBudget = list[tuple[int, int]]


class _Trie:
    """An implicit binary trie over runs of sorted, distinct keys, with an index of split points."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        positions = np.arange(1, len(keys))
        self.forks = np.sort(_bit_length(keys[1:] ^ keys[:-1]) * len(keys) + positions)

    def children(self, start: np.ndarray, end: np.ndarray, height: np.ndarray) -> tuple:
        """Return each node's child ranges. The second is empty if there is no split at `height`."""
        level_offset = height * len(self.keys)
        split = (
            self.forks.take(
                np.searchsorted(self.forks, level_offset + start + 1), mode="clip"
            )
            - level_offset
        )
        middle = np.where((start < split) & (split < end), split, end)
        return (start, middle), (middle, end)

    def close_leaves(
        self, pairs: np.ndarray, budget: DistanceBudget
    ) -> Iterator[np.ndarray]:
        """Yield indices of key pairs within budget under the (start, end, start, end) node pairs.

        Traversal is depth-first in batches, so memory does not grow with the number of pairs.
        """
        stack = [pairs]
        while stack:
            pairs = stack.pop()
            pairs = pairs[
                :,
                (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2]),
            ]
            left = self.keys[pairs[0]]
            right = self.keys[pairs[2]]
            height = _bit_length(
                (left ^ self.keys[pairs[1] - 1]) | (right ^ self.keys[pairs[3] - 1])
            )
            suffix_bits = height.astype(np.uint64)
            diff_mask = (left ^ right) >> suffix_bits << suffix_bits
            within_budget = np.logical_and.reduce(
                [
                    np.bitwise_count(diff_mask >> (BITS - depth)) <= limit
                    for depth, limit in budget
                ]
            )
            yield pairs[::2, within_budget & (height == 0)]

            should_expand = within_budget & (height > 0)
            left_children = self.children(
                *pairs[:2, should_expand], height[should_expand]
            )
            right_children = self.children(
                *pairs[2:, should_expand], height[should_expand]
            )
            child_pairs = np.hstack(
                [np.stack([*a, *b]) for a in left_children for b in right_children]
            )
            for offset in range(0, child_pairs.shape[1], PAIRS_PER_STEP):
                stack.append(child_pairs[:, offset : offset + PAIRS_PER_STEP])


def find_spanning_edges(
    batch: pa.RecordBatch, budget: DistanceBudget
) -> pa.RecordBatch:
    """Traverse (turn, differing, fingerprints) node pairs and return a spanning forest of matches.

    Matches are merged with union-find as they are found. The output has at most one (node, other)
    edge per fingerprint, even for dense groups, and the same connectivity as all matching pairs.
    """
    members = batch["fingerprints"]
    sizes = members.value_lengths().to_numpy()
    fingerprints = members.flatten().to_numpy()
    rotation = np.repeat(batch["turn"].to_numpy(), sizes).astype(np.uint64)
    keys = fingerprints.view(np.uint64) << rotation | fingerprints.view(np.uint64) >> (
        BITS - rotation
    )
    order = np.lexsort((keys, np.repeat(np.arange(len(sizes)), sizes)))
    trie = _Trie(keys[order])

    end = np.cumsum(sizes)
    height = _bit_length(batch["differing"].to_numpy().view(np.uint64))
    left, right = trie.children(end - sizes, end, height)
    pairs = np.vstack([left, np.where(height == 0, left, right)])

    nodes, node_indices = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    for leaf_pairs in trie.close_leaves(pairs, budget):
        _union_components(roots, node_indices[leaf_pairs])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(_POWERS_OF_TWO, values, side="right")


def _union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Merge the components joined by each edge in place, pointing all nodes at the smaller root."""
    while (unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, unmerged]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
