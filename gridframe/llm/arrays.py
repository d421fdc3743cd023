"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment offsets."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each value, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    runs = run_offsets(sorted_values)
    return sorted_values[runs[:-1]], np.diff(runs)


def sum_by_key(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate ``(keys, counts)`` batches into the distinct keys, in ascending order, and their totals."""
    keys = totals = np.zeros(0, np.int64)
    for batch_keys, counts in batches:
        keys = np.append(keys, batch_keys)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        keys = keys[order[runs[:-1]]]
        totals = np.diff(counts_to_offsets(np.append(totals, counts)[order])[runs])
    return keys, totals


def counts_at_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return each value's count at the index of its first occurrence, and zero at its duplicates."""
    order = np.argsort(values)
    runs = run_offsets(values[order])
    counts = np.zeros(len(values), np.int32)
    counts[np.minimum.reduceat(order, runs[:-1])] = np.diff(runs)
    return counts


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Starts and ends need not be in the same order."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists become empty segments."""
    counts = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), counts_to_offsets(counts)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment into an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def binary_offsets(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the offset of each row of a binary column in the output of :func:`unpack_binary`."""
    return counts_to_offsets(
        pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    )


def unpack_binary(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the raw bytes of a binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
