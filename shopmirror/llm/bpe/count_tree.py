"""A segment tree over the pre-tokens of one document."""

import numpy as np

CHARACTERS, TOKENS = 0, 1


class CountTree:
    """Segment tree of character and token counts, where each leaf covers a few pre-tokens.

    ``sums`` has one row per node: the root is 1, and the children of node n are 2n and 2n + 1.
    Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums.reshape(-1, 2)
        self._first_leaf = len(self.sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from one (character count, token count) row per leaf."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), np.int32))
        tree._write(0, leaves)
        return tree

    @property
    def characters(self) -> int:
        """The character count of the document."""
        return int(self.sums[1, CHARACTERS])

    @property
    def tokens(self) -> int:
        """The token count of the document."""
        return int(self.sums[1, TOKENS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self.characters - 1), 0)
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= (middle := start + int(self.sums[node, CHARACTERS])):
                node, start = node + 1, middle
        return node - self._first_leaf, start, start + int(self.sums[node, CHARACTERS])

    def replace(self, changes: list[tuple[range, np.ndarray]]) -> "CountTree":
        """Return a new tree with the given leaf ranges replaced. Ranges must be in ascending order.

        Only the ancestors of these leaves are recomputed. If a replacement needs more than two
        leaves per slot, the tree is rebuilt from its leaves, which requires no re-encoding.
        """
        if any(len(leaves) > 2 * len(slots) for slots, leaves in changes):
            old_leaves = self.sums[self._first_leaf :]
            parts = []
            cursor = 0
            for slots, leaves in changes:
                parts += [old_leaves[cursor : slots.start], leaves]
                cursor = slots.stop
            spliced = np.concatenate([*parts, old_leaves[cursor:]])
            return CountTree.over(spliced[spliced[:, CHARACTERS] > 0])
        tree = CountTree(self.sums.copy())
        for slots, leaves in changes:
            packed = np.zeros((len(slots), 2), np.int32)
            np.add.at(
                packed,
                np.arange(len(leaves)) * len(slots) // max(len(leaves), 1),
                leaves,
            )
            tree._write(slots.start, packed)
        return tree

    def _write(self, start_index: int, leaves: np.ndarray) -> None:
        low = self._first_leaf + start_index
        high = low + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self.sums[low:high])
