"""Distributed exchange clustering for a vocabulary of any size, iterated until the likelihood converges.

In each step, every corpus block computes *context counts* for the active words: the classes that follow and precede
each word, and its bigrams with itself. Each bucket aggregates these counts in a streaming pass, moves every word to
the class with the largest likelihood gain, and applies the moves to the per-block vocabularies (``parcels``).
Only the class bigram counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    packed,
    lookup_indices,
    run_offsets,
    sum_by_key,
    value_counts,
    unpack_binary,
)
from gridframe.llm.exchange import NUM_FIXED_CLASSES, log_likelihood
from gridframe.llm.frames import (
    Columns,
    map_ordered_groups,
    map_slices,
    with_null_columns,
)
from gridframe.llm.word_blocks import (
    CLASS_DTYPE,
    BLOCK_VOCAB_SCHEMA,
    TokenBlock,
    IndexedCorpus,
    reclassified,
)
from gridframe.llm.words import mix_hash
from gridframe.operators.joins import get_shuffle_partitions
from gridframe.session import release_staged, stage

# Minimum gain required to move a word, so that rounding error alone cannot cause a move.
MIN_GAIN = 1e-6
_WORD_BATCH_SIZE = 4096
# The class bigram counts are one small value per block, so a single task can sum many partitions.
_PARTITIONS_PER_SUM = 32
_CONTEXT_COUNTS_SCHEMA = "words binary, classes binary, sizes binary, cells binary, counts binary, bucket bigint"


class Clustering(NamedTuple):
    """A corpus with class assignments, its class bigram counts (``pairs``), and per-token log likelihood by step."""

    corpus: IndexedCorpus
    pairs: np.ndarray
    likelihoods: list[float]


def refine_clustering(corpus: IndexedCorpus, size: int, tolerance: float) -> Clustering:
    """Reassign words among ``size`` classes until two steps together gain at most ``tolerance`` per token.

    The first step empties the first fixed class, which may hold unassigned words. After that, half of the words are
    active in one step and the other half in the next, so that neighbouring words do not oscillate.
    Returns the clustering with the highest likelihood.
    """
    best, likelihoods = None, []
    for step in count():
        block_counts = corpus.map_blocks(
            partial(count_contacts, size, step),
            f"{_CONTEXT_COUNTS_SCHEMA}, pairs array<bigint>",
        )
        context_counts = stage(block_counts, "contacts")
        bigram_counts = _count_class_bigrams(context_counts, size)
        if step:
            likelihoods.append(
                float(log_likelihood(bigram_counts) / max(bigram_counts.sum(), 1))
            )
            if likelihoods[-1] == max(likelihoods):
                if best:
                    release_staged(best.corpus.parcels)
                best = Clustering(corpus, bigram_counts, likelihoods)
        has_converged = (
            len(likelihoods) > 2 and likelihoods[-1] - likelihoods[-3] <= tolerance
        )
        updated_vocab = (
            None
            if has_converged
            else _apply_class_moves(corpus.parcels, context_counts, bigram_counts)
        )
        release_staged(context_counts)
        if not best or corpus is not best.corpus:
            release_staged(corpus.parcels)
        if has_converged:
            return best
        corpus = replace(corpus, parcels=updated_vocab)


def count_contacts(size: int, step: int, block: TokenBlock) -> Iterator[Columns]:
    """Yield the context counts of the block's active words, one row per bucket, then a row of class bigram counts."""
    if step:
        is_active = mix_hash(block.words + (step + 1) // 2) % 2 == step % 2
    else:
        is_active = block.classes == size - NUM_FIXED_CLASSES
    tokens, width = block.tokens, 2 * size + 1
    classes = np.append(block.classes, size - 1).astype(np.uint32)[tokens]
    positions = np.flatnonzero(np.append(is_active, False)[tokens])
    active_tokens = tokens[positions].astype(
        np.result_type(np.uint32, np.min_scalar_type(len(is_active) * width))
    )
    next_cells = active_tokens * width + np.where(
        tokens[positions + 1] == active_tokens, 2 * size, classes[positions + 1]
    )
    prev_cells = (active_tokens * width + size + classes[positions - 1])[
        tokens[positions - 1] != active_tokens
    ]
    cells, counts = value_counts(np.append(next_cells, prev_cells))

    word_offsets = run_offsets(cells // width)
    buckets = np.repeat(block.buckets, np.diff(block.cuts))[is_active]
    bucket_offsets = run_offsets(buckets)
    context_counts = {
        "words": packed(block.words[is_active], bucket_offsets),
        "classes": packed(block.classes[is_active], bucket_offsets),
        "sizes": packed(np.diff(word_offsets).astype(np.uint16), bucket_offsets),
        "cells": packed(
            (cells % width).astype(np.uint16), word_offsets[bucket_offsets]
        ),
        "counts": packed(counts.astype(np.uint32), word_offsets[bucket_offsets]),
        "bucket": buckets[bucket_offsets[:-1]],
    }
    yield with_null_columns(context_counts, "pairs")
    yield with_null_columns(
        {
            "pairs": [
                np.bincount(np.roll(classes, 1) * size + classes, minlength=size * size)
            ]
        },
        *context_counts,
    )


def find_best_moves(
    bigram_counts: np.ndarray, context_batches: Iterable[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words that change class, in ascending order, and their new classes. Ties go to the lowest class."""
    size, width = len(bigram_counts), 2 * len(bigram_counts) + 1
    words, classes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def index_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nonlocal words, classes
        batch_words = unpack_binary(batch["words"], np.int64)
        words = np.append(
            words, value_counts(batch_words[lookup_indices(words, batch_words) < 0])[0]
        )
        word_indices, classes = lookup_indices(words, batch_words).astype(
            np.int64
        ), np.pad(classes, (0, len(words) - len(classes)))
        classes[word_indices] = unpack_binary(batch["classes"], CLASS_DTYPE)
        row_starts = np.repeat(
            word_indices * width, unpack_binary(batch["sizes"], np.uint16)
        )
        return row_starts + unpack_binary(batch["cells"], np.uint16), unpack_binary(
            batch["counts"], np.uint32
        )

    cells, counts = sum_by_key(map(index_batch, context_batches))
    # Exclude empty classes: one is optimal for any word in isolation, so all words would move into it at once.
    targets, is_eligible = classes.copy(), bigram_counts.any(axis=1) & (
        np.arange(size) < size - NUM_FIXED_CLASSES
    )
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        current_classes = classes[start : start + _WORD_BATCH_SIZE]
        cell_slice = slice(
            *np.searchsorted(
                cells, [start * width, (start + len(current_classes)) * width]
            )
        )
        gains = compute_move_gains(
            bigram_counts,
            current_classes,
            cells[cell_slice] - start * width,
            counts[cell_slice],
        )
        gains[np.arange(len(current_classes)), current_classes] += MIN_GAIN
        gains[:, ~is_eligible] = -np.inf
        targets[start : start + len(current_classes)] = gains.argmax(axis=1)
    moved = np.flatnonzero(targets != classes)
    moved = moved[np.argsort(words[moved])]
    return words[moved], targets[moved]


def compute_move_gains(
    bigram_counts: np.ndarray,
    current_classes: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class, after removing it from its current class.

    Each word is evaluated independently. ``cells`` (ascending flat indices) and ``counts`` define a sparse matrix
    with one row per word, whose columns are the following classes, the preceding classes and the self-loop.
    """
    size = len(bigram_counts)
    words = np.arange(len(current_classes))
    context_matrix = np.zeros((len(current_classes), 2 * size + 1), np.int64)
    context_matrix.ravel()[cells] = counts
    next_counts = context_matrix[:, :size]
    prev_counts = context_matrix[:, size:-1]
    self_loops = context_matrix[:, -1]
    rows = cells // context_matrix.shape[1]
    cols = cells - rows * context_matrix.shape[1]
    rows, cols, counts = (array[cols < 2 * size] for array in (rows, cols, counts))
    is_next = cols < size
    neighbour_classes = np.where(is_next, cols, cols - size)
    source_classes = current_classes[rows]
    word_counts = (
        np.bincount(rows, counts * is_next, len(current_classes)).astype(np.int64)
        + self_loops
    )
    # base_counts[context, class] is the bigram count that increases when the word joins that class.
    base_counts = np.vstack([bigram_counts.T, bigram_counts])
    class_counts = bigram_counts.sum(axis=1)
    diagonal = bigram_counts.diagonal()

    unique_counts, codes = _factorize(word_counts)
    gains = (-2 * _n_log_n_delta(class_counts, unique_counts[:, None])).take(
        codes, axis=0
    )
    context_keys, codes = _factorize(counts * len(base_counts) + cols)
    deltas = _n_log_n_delta(
        base_counts[context_keys % len(base_counts)],
        context_keys[:, None] // len(base_counts),
    )
    gains += _sum_rows_by_segment(
        deltas, codes, np.bincount(rows, minlength=len(current_classes))
    )

    # The cell between the target class and the current class no longer includes the word's reverse bigrams.
    reverse_cols = source_classes + size * is_next
    idx = np.flatnonzero(context_matrix[rows, reverse_cols])
    base = base_counts[reverse_cols[idx], neighbour_classes[idx]]
    added = context_matrix[rows[idx], reverse_cols[idx]]
    np.add.at(
        gains,
        (rows[idx], neighbour_classes[idx]),
        _n_log_n_delta(base - counts[idx], added) - _n_log_n_delta(base, added),
    )
    # Bigrams in both directions and self-loops all add to the diagonal cell of the target class.
    idx = np.flatnonzero(is_next & (prev_counts[rows, neighbour_classes] > 0))
    base = diagonal[neighbour_classes[idx]]
    added = prev_counts[rows[idx], neighbour_classes[idx]]
    gains[rows[idx], neighbour_classes[idx]] += _n_log_n_delta(
        base + counts[idx], added
    ) - _n_log_n_delta(base, added)
    idx = np.flatnonzero(self_loops)
    gains[idx] += _n_log_n_delta(
        diagonal + next_counts[idx] + prev_counts[idx], self_loops[idx, None]
    )

    intra_class_counts = (
        next_counts[words, current_classes]
        + prev_counts[words, current_classes]
        + self_loops
    )
    inter_class_gains = np.bincount(
        rows,
        _n_log_n_delta(base_counts[cols, source_classes] - counts, counts)
        * (neighbour_classes != source_classes),
        len(current_classes),
    )
    gains[words, current_classes] = (
        inter_class_gains
        + _n_log_n_delta(
            diagonal[current_classes] - intra_class_counts, intra_class_counts
        )
        - 2 * _n_log_n_delta(class_counts[current_classes] - word_counts, word_counts)
    )
    return gains


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index among them. Saves work as rare words share a few counts."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _sum_rows_by_segment(
    matrix: np.ndarray, row_indices: np.ndarray, segment_sizes: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows selected by each segment of ``row_indices``, adding the nth row of all segments at once."""
    order = np.argsort(-segment_sizes)
    sums = np.zeros((len(segment_sizes), matrix.shape[1]))
    starts = counts_to_offsets(segment_sizes)[order]
    for position, num_active in enumerate(
        len(segment_sizes) - np.cumsum(np.bincount(segment_sizes))[:-1]
    ):
        sums[:num_active] += matrix.take(
            row_indices[starts[:num_active] + position], axis=0
        )
    return sums.take(np.argsort(order), axis=0)


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Return the increase in n log n, in a form that is numerically stable for small increments to large counts."""
    return added * np.log(np.maximum(counts + added, 1)) + counts * np.log1p(
        added / np.maximum(counts, 1)
    )


def _count_class_bigrams(context_counts: DataFrame, size: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_sums = (
            from_list_array(batch["pairs"])[0].reshape(-1, size * size).sum(axis=0)
            for batch in batches
        )
        yield {
            "cell": np.arange(size * size),
            "count": sum(batch_sums, np.zeros(size * size, np.int64)),
        }

    block_bigrams = (
        context_counts.select("pairs")
        .dropna()
        .coalesce(get_shuffle_partitions(context_counts) // _PARTITIONS_PER_SUM + 1)
    )
    totals = (
        map_slices(block_bigrams, sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size * size).reshape(
        size, size
    )


def _apply_class_moves(
    block_vocab: DataFrame, context_counts: DataFrame, bigram_counts: np.ndarray
) -> DataFrame:
    def reassign_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moves = find_best_moves(bigram_counts, [])
        for is_vocab, group in groupby(
            batches, lambda batch: batch["is_parcel"][0].as_py()
        ):
            if is_vocab:
                yield from map(partial(reclassified, *moves), group)
            else:
                moves = find_best_moves(bigram_counts, group)

    combined = (
        context_counts.filter("bucket IS NOT NULL")
        .drop("pairs")
        .unionByName(block_vocab, allowMissingColumns=True)
    )
    combined = combined.withColumn("is_parcel", F.col("block").isNotNull())
    return stage(
        map_ordered_groups(
            combined, "bucket", "is_parcel", reassign_bucket, BLOCK_VOCAB_SCHEMA
        ),
        "parcels",
    )
