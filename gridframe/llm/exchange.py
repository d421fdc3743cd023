"""Distributed exchange clustering of words for a class bigram model.

Each word moves to the class that most increases the corpus likelihood (Kneser and Ney, 1993). Words are partitioned
into shards that are updated in parallel, each against its own copy of the class counts. Only half of the words may
move in each pass, to avoid oscillation between shards (Uszkoreit and Brants, 2008).

Word ids start at 0. The last ``NUM_FIXED_CLASSES`` ids are special symbols, each fixed in its own class.
The full class assignment is sent to every task, so the vocabulary must be bounded; :mod:`settling` handles any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import run_offsets, value_counts, unpack_binary
from gridframe.llm.frames import Columns, map_groups, map_slices
from gridframe.llm.words import mix_hash
from gridframe.operators.joins import get_shuffle_partitions
from gridframe.session import release_staged, stage

NUM_FIXED_CLASSES = 2
WORDS_PER_SHARD = 128
# Each shard stores the successor and predecessor counts of each of its words.
BIGRAM_COUNTS_SCHEMA = "cells binary, counts binary, shard int"


def count_bigrams(left: np.ndarray, right: np.ndarray, words: int) -> Columns:
    """Aggregate pairs of word ids into partial counts matching ``BIGRAM_COUNTS_SCHEMA``, one row per shard."""
    bigrams, counts = value_counts(left * words + right)
    left, right = np.divmod(bigrams, words)
    flat_indices = np.concatenate(
        [2 * left * words + right, (2 * right + 1) * words + left]
    )
    shards, flat_indices = np.divmod(flat_indices, 2 * words * WORDS_PER_SHARD)
    order = np.argsort(shards.astype(np.uint16), kind="stable")
    offsets = run_offsets(shards[order])
    columns = {
        "cells": flat_indices.astype(np.uint32)[order],
        "counts": np.tile(counts, 2)[order],
    }
    packed = {
        name: [part.tobytes() for part in np.split(values, offsets[1:-1])]
        for name, values in columns.items()
    }
    return packed | {"shard": shards[order[offsets[:-1]]]}


def run_exchange_clustering(
    partial_counts: DataFrame, classes: np.ndarray, num_passes: int
) -> np.ndarray:
    """Run ``num_passes`` exchange passes from ``classes`` and return the highest-likelihood assignment seen.

    ``partial_counts`` holds ``BIGRAM_COUNTS_SCHEMA`` rows for each ``block`` of the corpus.
    """
    merge = partial(_merge_partial_counts, len(classes))
    num_salts = get_shuffle_partitions(partial_counts) // -(
        -len(classes) // WORDS_PER_SHARD
    )
    if num_salts > 1:
        # The shard count is fixed, so on larger clusters pre-aggregate by a salted key to increase parallelism.
        salted = partial_counts.withColumn(
            "part", F.expr(f"shard * {num_salts} + pmod(hash(block), {num_salts})")
        )
        partial_counts = map_groups(salted, "part", merge, BIGRAM_COUNTS_SCHEMA)
    shards = stage(
        map_groups(partial_counts, "shard", merge, BIGRAM_COUNTS_SCHEMA), "neighbours"
    )
    class_bigrams = _count_class_bigrams(shards, classes)
    best = classes, class_bigrams
    for pass_index in range(num_passes):
        moves = map_slices(
            shards,
            partial(_propose_moves, classes, class_bigrams, pass_index),
            "word int, target int",
        ).toArrow()
        classes = classes.copy()
        classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
        class_bigrams = _count_class_bigrams(shards, classes)
        best = max(
            best,
            (classes, class_bigrams),
            key=lambda candidate: log_likelihood(candidate[1]),
        )
    release_staged(shards)
    return best[0]


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(axis=0)).sum()
        - _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _merge_partial_counts(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = np.zeros(2 * words * WORDS_PER_SHARD, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            unpack_binary(batch["cells"], np.uint32),
            unpack_binary(batch["counts"], np.int64),
        )
        shard = batch["shard"][:1]
    flat_indices = np.flatnonzero(totals)
    yield {
        "cells": [flat_indices.astype(np.uint32).tobytes()],
        "counts": [totals[flat_indices].tobytes()],
        "shard": shard,
    }


def _neighbours(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each shard's word, direction (0 = successor, 1 = predecessor), neighbour and count arrays, in word order."""
    for batch in batches:
        for row in batch.to_pylist():
            packed_keys, neighbours = np.divmod(
                np.frombuffer(row["cells"], np.uint32), np.uint32(words)
            )
            counts = np.frombuffer(row["counts"], np.int64)
            yield row["shard"] * WORDS_PER_SHARD + (
                packed_keys >> 1
            ), packed_keys & 1, neighbours, counts


def _count_class_bigrams(shards: DataFrame, classes: np.ndarray) -> np.ndarray:
    num_classes = classes[-1] + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(num_classes * num_classes)
        for words, directions, neighbours, counts in _neighbours(batches, len(classes)):
            is_successor = directions == 0
            totals += np.bincount(
                classes[words[is_successor]] * num_classes
                + classes[neighbours[is_successor]],
                counts[is_successor],
                len(totals),
            )
        yield {"pairs": [totals.tobytes()]}

    partial_counts = map_slices(shards, count_partition, "pairs binary").toArrow()[
        "pairs"
    ]
    return (
        unpack_binary(partial_counts, np.float64)
        .reshape(-1, num_classes, num_classes)
        .sum(axis=0)
    )


def _propose_moves(
    start: np.ndarray,
    start_pairs: np.ndarray,
    turn: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the best class for each word that moves in pass ``turn``. Each pair of passes covers every movable word."""
    is_eligible = (
        mix_hash(np.arange(len(start)) + turn // 2 * len(start)) % 2 == turn % 2
    )
    is_eligible[-NUM_FIXED_CLASSES:] = False
    for words, directions, neighbours, counts in _neighbours(batches, len(start)):
        classes, class_bigrams, offsets = (
            start.copy(),
            start_pairs.copy(),
            run_offsets(words),
        )
        for span in (
            slice(begin, end)
            for begin, end in zip(offsets[:-1], offsets[1:])
            if is_eligible[words[begin]]
        ):
            word = words[span.start]
            num_classes = len(class_bigrams)
            is_self_loop = neighbours[span] == word
            histogram = np.bincount(
                directions[span] * num_classes + classes[neighbours[span]],
                counts[span] * ~is_self_loop,
                2 * num_classes,
            )
            context_counts = (
                histogram[:num_classes],
                histogram[num_classes:],
                counts[span][is_self_loop].sum() / 2,
            )
            _add_word_to_class(
                class_bigrams, classes[word], *(-part for part in context_counts)
            )
            classes[word] = _compute_likelihood_gains(class_bigrams, *context_counts)[
                :-NUM_FIXED_CLASSES
            ].argmax()
            _add_word_to_class(class_bigrams, classes[word], *context_counts)
        moved = np.flatnonzero(classes != start)
        yield {"word": moved, "target": classes[moved]}


def _add_word_to_class(
    class_bigrams: np.ndarray,
    target: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> None:
    """Add a word's per-class successor and predecessor counts and its self-loop count to class ``target``, in place."""
    class_bigrams[target] += successors
    class_bigrams[:, target] += predecessors
    class_bigrams[target, target] += self_loops


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the gain in :func:`log_likelihood`, up to a constant, from adding an unassigned word to each class."""
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_gains = _n_log_n(class_bigrams + successors) - baseline
    col_gains = _n_log_n(class_bigrams + predecessors[:, None]) - baseline
    diagonal_correction = (
        _n_log_n(diagonal + successors + predecessors + self_loops)
        - baseline.diagonal()
        - row_gains.diagonal()
        - col_gains.diagonal()
    )
    class_totals = class_bigrams.sum(axis=1) + predecessors
    size_penalty = _n_log_n(class_totals + successors.sum() + self_loops) - _n_log_n(
        class_totals
    )
    return (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        + diagonal_correction
        - 2 * size_penalty
    )
