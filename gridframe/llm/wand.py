"""Block-max WAND (Ding and Suel, 2011) for retrieving every indexed unit that scores at or above a fixed threshold."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from gridframe.llm.arrays import counts_to_offsets, concat_ranges, run_offsets

BLOCK_POSTINGS = 32


class BlockMaxIndex:
    """An inverted index built from postings given as three parallel arrays: term hash, unit id and score."""

    def __init__(
        self, terms: np.ndarray, units: np.ndarray, scores: np.ndarray
    ) -> None:
        order = np.lexsort((units, terms))
        self.units = units[order]
        self.scores = scores[order]
        self.offsets = run_offsets(terms[order])
        self.terms = terms[order[self.offsets[:-1]]]
        self.term_max = np.maximum.reduceat(self.scores, self.offsets[:-1])

        block_counts = -(-np.diff(self.offsets) // BLOCK_POSTINGS)
        block_starts = np.repeat(
            self.offsets[:-1], block_counts
        ) + BLOCK_POSTINGS * concat_ranges(0, block_counts)
        self.block_offsets = counts_to_offsets(block_counts)
        self.block_max = np.maximum.reduceat(self.scores, block_starts)
        self.block_last = np.maximum.reduceat(self.units, block_starts)

    def search(
        self, term_indices: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (unit, score) for each unit scoring at least ``threshold``, given distinct indices into ``self.terms``."""
        posting_starts = self.offsets[term_indices]
        cursors = sorted(
            zip(
                self.units[posting_starts].tolist(),
                self.term_max[term_indices].tolist(),
                term_indices.tolist(),
                posting_starts.tolist(),
            )
        )
        while True:
            upper_bounds = list(accumulate(max_score for _, max_score, _, _ in cursors))
            pivot_index = bisect_left(upper_bounds, threshold)
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index][0]
            active_cursors = cursors[: bisect_left(cursors, (pivot + 1,))]
            remaining_cursors = cursors[len(active_cursors) :]
            blocks = [
                block
                for _, _, term, _ in active_cursors
                if (block := self._block(term, pivot)) is not None
            ]
            if self.block_max[blocks].sum() < threshold:
                # No unit can reach the threshold until one of these blocks ends or another posting list contributes.
                target = min(
                    [
                        self.block_last[blocks].min() + 1,
                        *(cursor[0] for cursor in remaining_cursors[:1]),
                    ]
                )
            elif active_cursors[0][0] < pivot:
                target = pivot
            else:
                score = self.scores[
                    [posting for _, _, _, posting in active_cursors]
                ].sum()
                target = pivot + 1
                if score >= threshold:
                    yield pivot, float(score)
            cursors = sorted(
                [*self._advanced(active_cursors, target), *remaining_cursors]
            )

    def _block(self, term: int, unit: int) -> int | None:
        """Return the block of the term's posting list that would contain ``unit``, or None if the list ends before it."""
        block = bisect_left(
            self.block_last,
            unit,
            self.block_offsets[term],
            self.block_offsets[term + 1],
        )
        return block if block < self.block_offsets[term + 1] else None

    def _advanced(self, cursors: list[tuple], target: int) -> Iterator[tuple]:
        for _, max_score, term, posting in cursors:
            posting = bisect_left(self.units, target, posting, self.offsets[term + 1])
            if posting < self.offsets[term + 1]:
                yield int(self.units[posting]), max_score, term, posting
