"""A balanced-parentheses tree with a range min-max tree (Navarro and Sadakane, 2014), supporting vectorised queries.

A depth-first traversal emits an opening parenthesis on entering a node and a closing one on leaving it. The *excess*
after a position is the number of parentheses still open. It changes in steps of one, so a range of positions contains
a given excess if and only if that value lies between the range's minimum and maximum.
"""

from __future__ import annotations

import numpy as np

from gridframe.llm.arrays import counts_to_offsets

BLOCK_BITS = 8
# For each possible block value, the cumulative change in excess after each bit.
_PREFIX_EXCESS_TABLE = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8)
    - 1
).cumsum(axis=1)


class _RankBitVector:
    """A bit vector packed into blocks, with a precomputed count of set bits before each block."""

    def __init__(self, bits: np.ndarray) -> None:
        self.blocks = np.packbits(bits)
        self.ones_before = counts_to_offsets(np.bitwise_count(self.blocks))[:-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit = np.divmod(positions, BLOCK_BITS)
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] >> (BLOCK_BITS - bit)
        )


class BalancedParenthesesTree:
    """A tree encoded as one boolean per parenthesis (true if opening). Nodes are identified by opening position."""

    def __init__(self, is_open: np.ndarray) -> None:
        self._opens = _RankBitVector(is_open)
        self._leaves = _RankBitVector(is_open & ~np.roll(is_open, -1))
        blocks = self._opens.blocks
        self._excess_before = 2 * self._opens.ones_before - BLOCK_BITS * np.arange(
            len(blocks)
        )

        # A complete binary tree over the blocks, in heap order. Padding leaves have an empty range and never match.
        self._width = 1 << (len(blocks) - 1).bit_length()
        self._least, self._greatest = np.full(2 * self._width, len(is_open)), np.full(
            2 * self._width, -2
        )
        leaf_slice = slice(self._width, self._width + len(blocks))
        self._least[leaf_slice] = (
            self._excess_before + _PREFIX_EXCESS_TABLE.min(axis=1)[blocks]
        )
        self._greatest[leaf_slice] = (
            self._excess_before + _PREFIX_EXCESS_TABLE.max(axis=1)[blocks]
        )
        level = self._width
        while level := level // 2:
            self._least[level : 2 * level] = (
                self._least[2 * level : 4 * level].reshape(-1, 2).min(axis=1)
            )
            self._greatest[level : 2 * level] = (
                self._greatest[2 * level : 4 * level].reshape(-1, 2).max(axis=1)
            )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of nodes that open before each position. For a node, this is its preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of leaves (``()`` pairs) that open before each position."""
        return self._leaves.rank(positions)

    def depth(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of ancestors of each node."""
        return 2 * self.rank(nodes) - nodes

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's closing parenthesis. Its descendants all open in between."""
        return self._search(nodes, self.depth(nodes), 1)

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. ``nodes`` must not include the root."""
        return self._search(nodes, self.depth(nodes) - 1, -1) + 1

    def _search(
        self, starts: np.ndarray, excess: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the nearest position past each start in ``direction`` (1 or -1) with the given excess, else -1."""
        matches = self._scan(starts // BLOCK_BITS, starts, excess, direction)
        unresolved = np.flatnonzero(matches < 0)
        blocks = self._nearest_block(
            starts[unresolved] // BLOCK_BITS, excess[unresolved], direction
        )
        unresolved = unresolved[blocks >= 0]
        blocks = blocks[blocks >= 0]
        matches[unresolved] = self._scan(
            blocks, starts[unresolved], excess[unresolved], direction
        )
        return matches

    def _scan(
        self, blocks: np.ndarray, starts: np.ndarray, excess: np.ndarray, direction: int
    ) -> np.ndarray:
        """Like :meth:`_search`, but restricted to one block per query."""
        values = self._opens.blocks[blocks]
        delta = excess - self._excess_before[blocks]
        matches = np.full(len(blocks), -1)
        for bit in range(BLOCK_BITS)[::-direction]:
            positions = BLOCK_BITS * blocks + bit
            matches = np.where(
                (_PREFIX_EXCESS_TABLE[values, bit] == delta)
                & (direction * (positions - starts) > 0),
                positions,
                matches,
            )
        return matches

    def _nearest_block(
        self, blocks: np.ndarray, excess: np.ndarray, direction: int
    ) -> np.ndarray:
        """Walk up, then down the min-max tree to the nearest other block containing the excess; negative if none."""

        def contains_excess(
            heap_indices: np.ndarray, queries: np.ndarray
        ) -> np.ndarray:
            return (self._least[heap_indices] <= excess[queries]) & (
                excess[queries] <= self._greatest[heap_indices]
            )

        cursors = blocks + self._width
        ascending = np.arange(len(blocks))
        while len(ascending):
            current = cursors[ascending]
            sibling = cursors[ascending] ^ 1
            in_sibling = (
                (current > 1)
                & (sibling - current == direction)
                & contains_excess(sibling, ascending)
            )
            cursors[ascending] = np.where(in_sibling, sibling, current // 2)
            ascending = ascending[~in_sibling & (current > 1)]
        while len(
            descending := np.flatnonzero((cursors > 0) & (cursors < self._width))
        ):
            near_child = 2 * cursors[descending] + (direction < 0)
            cursors[descending] = np.where(
                contains_excess(near_child, descending), near_child, near_child ^ 1
            )
        return cursors - self._width
