"""A segment tree that sums character and token counts over the chunks of a text."""

from dataclasses import dataclass
from typing import Self

# The (character count, token count) of one text chunk.
Leaf = tuple[int, int]


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and node i has children 2i and 2i + 1.

    The second half of each list stores the leaves in text order. Some leaves may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> Self:
        """Build the smallest tree that fits the given leaves."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.replace(capacity, 2 * capacity - 1, leaves)
        return tree

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.tokens[1]

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return (node, start, end) for the leaf at a character offset, clamped to the text bounds."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start, start + self.chars[node]

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace nodes `first` through `last` with `leaves` and update the ancestor sums.

        If the leaves don't fit, the tree is rebuilt, reusing the existing counts.
        """
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens, strict=True))
            merged_leaves = (
                old_nodes[len(old_nodes) // 2 : first] + leaves + old_nodes[last + 1 :]
            )
            rebuilt = self.of([leaf for leaf in merged_leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, leaf in enumerate(leaves + [(0, 0)] * free_slots, first):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
