"""Set similarity join within one task: build an inverted index of the resident sets and probe it one set at a time."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gridframe.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from gridframe.llm.frames import Columns

SUFFIX_PARTS = 8


class TileIndex:
    """Inverted index over the sets of one or more tiles.

    A set is compared only with indexed (``resident``) sets in the same tile that share a key with it.
    ``size`` may exceed the number of ``tokens``, since tokens that occur in no other set can be omitted.
    """

    def __init__(self, tile_rows: pa.Table) -> None:
        self.sizes = tile_rows["size"].to_numpy()
        self.resident = tile_rows["resident"].to_numpy()
        tokens, self.offsets = from_list_array(tile_rows["tokens"])
        self.counts = np.diff(self.offsets)
        distinct_tokens, self.tokens = np.unique(tokens, return_inverse=True)
        self.marks = np.zeros(len(distinct_tokens), bool)
        self.cells = (
            counts_to_segment_ids(self.counts) * len(distinct_tokens) + self.tokens
        )

        keys, self.key_offsets = from_list_array(tile_rows["keys"])
        key_rows = counts_to_segment_ids(np.diff(self.key_offsets))
        key_positions = concat_ranges(0, np.diff(self.key_offsets))
        keys = keys + tile_rows["tile"].to_numpy()[key_rows]
        postings = np.flatnonzero(self.resident[key_rows])
        postings = postings[np.argsort(keys[postings], kind="stable")]
        self.posted_rows = key_rows[postings]
        self.posted_places = key_positions[postings]
        self.list_starts = np.searchsorted(keys[postings], keys)
        list_ends = np.searchsorted(keys[postings], keys, "right")
        # A resident set scans only the postings before its own, so each pair of resident sets is compared once.
        list_ends[postings] = np.arange(len(postings))
        self.list_sizes = list_ends - self.list_starts

    def candidates(self, row: int) -> tuple[np.ndarray, ...]:
        """Return the sets sharing keys with ``row``, the shared key counts, and each side's position after the last match."""
        key_slice = slice(self.key_offsets[row], self.key_offsets[row + 1])
        postings = concat_ranges(
            self.list_starts[key_slice], self.list_sizes[key_slice]
        )
        matched_rows = self.posted_rows[postings]
        shared_counts = np.bincount(matched_rows)
        others = np.flatnonzero(shared_counts)
        last_match = np.zeros(len(shared_counts), np.int64)
        np.maximum.at(last_match, matched_rows, np.arange(len(matched_rows)))
        last_match = last_match[others]
        return (
            others,
            shared_counts[others],
            counts_to_segment_ids(self.list_sizes[key_slice])[last_match] + 1,
            self.posted_places[postings[last_match]] + 1,
        )

    def suffix_bound(
        self,
        row: int,
        others: np.ndarray,
        probe_starts: np.ndarray,
        other_starts: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap: split both at the same pivots and sum the smaller part sizes."""
        probe_splits = np.arange(SUFFIX_PARTS + 1) * self.counts[row] // SUFFIX_PARTS
        pivots = np.append(
            self.tokens[self.offsets[row] + probe_splits[:-1]], len(self.marks)
        )
        other_splits = (
            np.searchsorted(self.cells, others[:, None] * len(self.marks) + pivots)
            - self.offsets[others, None]
        )
        probe_boundaries = np.maximum(probe_splits, probe_starts[:, None])
        other_boundaries = np.maximum(other_splits, other_starts[:, None])
        return np.minimum(np.diff(probe_boundaries), np.diff(other_boundaries)).sum(
            axis=1
        )

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the exact number of tokens that ``row`` shares with each of ``others``."""
        probe_tokens = self.tokens[self.offsets[row] : self.offsets[row + 1]]
        counts = self.counts[others]
        self.marks[probe_tokens] = True
        is_shared = self.marks[self.tokens[concat_ranges(self.offsets[others], counts)]]
        self.marks[probe_tokens] = False
        return np.add.reduceat(
            is_shared, counts_to_offsets(counts)[:-1], dtype=np.int64
        )

    def partners(
        self, row: int, threshold: Fraction, keys_are_prefix: bool
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with ``row`` is at least ``threshold``."""
        others, shared_counts, probe_starts, other_starts = self.candidates(row)
        combined_sizes = self.sizes[row] + self.sizes[others]
        min_overlap = -(
            -combined_sizes
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        is_candidate = np.minimum(self.counts[row], self.counts[others]) >= min_overlap
        if keys_are_prefix:
            is_candidate &= (
                shared_counts
                + np.minimum(
                    self.counts[row] - probe_starts, self.counts[others] - other_starts
                )
                >= min_overlap
            )
            upper_bound = shared_counts[is_candidate] + self.suffix_bound(
                row,
                others[is_candidate],
                probe_starts[is_candidate],
                other_starts[is_candidate],
            )
            is_candidate[np.flatnonzero(is_candidate)] = (
                upper_bound >= min_overlap[is_candidate]
            )
        others = others[is_candidate]
        return others[self.overlaps(row, others) >= min_overlap[is_candidate]]


def compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, keys_are_prefix: bool
) -> Iterator[Columns]:
    """Yield one row per matched set, not per pair, with its local component's lowest item and its matches' total copies."""
    tile_rows = pa.Table.from_batches(batches)
    index = TileIndex(tile_rows)
    items = tile_rows["item"].to_numpy()
    copies = tile_rows["copies"].to_numpy()
    roots = items.copy()
    link_counts = np.zeros(len(items), np.int64)
    has_candidates = np.add.reduceat(index.list_sizes, index.key_offsets[:-1]) > 0
    for row in np.flatnonzero(tile_rows["probes"].to_numpy() & has_candidates):
        matches = index.partners(row, threshold, keys_are_prefix)
        if len(matches):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            min_root, *other_roots = sorted({roots[row], *np.unique(roots[matches])})
            for root in other_roots:
                roots[roots == root] = min_root
    is_linked = link_counts > 0
    yield {
        "item": items[is_linked],
        "root": roots[is_linked],
        "links": link_counts[is_linked],
    }
