"""Find the hashed keys that occur more than once in a corpus.

A corpus has about as many shingles as words, and most are unique. One Spark row per key would make the shuffle
several times larger than the text, so keys are shuffled as packed arrays, one payload per input slice and hash bucket.
When the bucket count would make payloads tiny, the shuffle runs in multiple hops, one per digit of the bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridframe.llm.arrays import run_offsets, counts_at_first_occurrence, unpack_binary
from gridframe.llm.frames import Columns, map_groups, map_slices
from gridframe.llm.words import mix_hash
from gridframe.operators.joins import get_shuffle_partitions

KEYS_PER_BUCKET = 1_000_000
MAX_FAN_OUT = 8192
_SLICE_BYTES = 2 << 20
_KEY_PAYLOAD_SCHEMA = "bucket bigint, keys binary, senders binary"

# Maps a batch of documents to (hashed keys, row index of each key, caller-defined "slot" number of each key).
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_duplicate_key_slots(
    documents: DataFrame, extract_keys: KeyExtractor, max_keys: int
) -> DataFrame:
    """Return the ``doc_id`` and ``slot`` of every occurrence of each duplicated key.

    This is an approximate prefilter. Keys within a bucket are compared on 32 bits, so a few in ten thousand unique
    keys are returned as false positives.
    """
    return _shuffle_and_filter_keys(
        documents, extract_keys, max_keys, np.uint32, lambda counts: counts != 1
    )


def find_non_first_key_slots(
    documents: DataFrame, extract_keys: KeyExtractor, max_keys: int
) -> DataFrame:
    """Return the ``doc_id`` and ``slot`` of every occurrence of a key but the first, ordered by document, then slot."""
    return _shuffle_and_filter_keys(
        documents, extract_keys, max_keys, np.uint64, lambda counts: counts == 0
    )


def _shuffle_and_filter_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    max_keys: int,
    width: type,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Co-locate equal keys and keep the occurrences whose :func:`counts_at_first_occurrence` satisfies ``predicate``.

    Each slice sends a key to its bucket only once. Further occurrences are already resolved and are bucketed by
    document instead, so a hot key (say, one found in a third of all documents) does not skew a single task.
    """
    num_buckets = max(
        -(-max_keys // KEYS_PER_BUCKET), get_shuffle_partitions(documents)
    )
    num_hops = max(math.ceil(math.log(num_buckets, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(num_buckets ** (1 / num_hops))
    key_dtypes = [np.uint64] * (num_hops - 1) + [width]

    def build_payloads(
        keys: np.ndarray,
        ids: np.ndarray,
        notes: np.ndarray,
        source_bucket: int,
        hop: int,
    ) -> Columns:
        counts = counts_at_first_occurrence(keys)
        notes = (notes | predicate(counts)).astype(np.uint32)
        keys[counts == 0] = mix_hash(ids[counts == 0]) << 32
        digits = ((keys >> 32) // fan_out**hop % fan_out).astype(np.uint16)
        order, keys = np.argsort(digits, kind="stable"), keys.astype(key_dtypes[hop])
        offsets = run_offsets(digits[order])
        groups = [order[start:end] for start, end in zip(offsets[:-1], offsets[1:])]
        return {
            "bucket": [
                (source_bucket * fan_out + int(digits[group[0]])) % fan_out**num_hops
                for group in groups
            ],
            "keys": [keys[group].tobytes() for group in groups],
            "senders": [
                _compress_occurrences(ids[group], notes[group]) for group in groups
            ],
        }

    def partition_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("doc_id")
        (keys, rows, slots), ids = extract_keys(batch), batch[
            "doc_id"
        ].to_numpy().astype(np.int64)
        return build_payloads(
            keys, ids[rows], 2 * slots, int(mix_hash(ids[:1])[0]), hop=0
        )

    def repartition_bucket(
        hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        yield build_payloads(*_read_bucket(batches, np.uint64), hop)

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys, ids, notes, _ = _read_bucket(batches, width)
        is_match = (notes % 2 == 1) | predicate(counts_at_first_occurrence(keys))
        yield {"doc_id": ids[is_match], "slot": notes[is_match] // 2}

    payloads_df = map_slices(
        documents, partial(map, partition_batch), _KEY_PAYLOAD_SCHEMA, _SLICE_BYTES
    )
    for next_hop in range(1, num_hops):
        payloads_df = map_groups(
            payloads_df,
            "bucket",
            partial(repartition_bucket, next_hop),
            _KEY_PAYLOAD_SCHEMA,
        )
    return map_groups(payloads_df, "bucket", filter_bucket, "doc_id bigint, slot int")


def _read_bucket(
    batches: Iterator[pa.RecordBatch], width: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return a bucket's keys, ids and notes sorted by document, and its id. A note is ``2 * slot + match_flag``."""
    bucket = pa.Table.from_batches(batches)
    keys = unpack_binary(bucket["keys"], width)
    sizes = pc.binary_length(bucket["keys"]).to_numpy() // width().itemsize
    ids, notes = map(
        np.concatenate,
        zip(
            *map(_decompress_occurrences, bucket["senders"].to_pylist(), sizes.tolist())
        ),
    )
    # A document's keys arrive in a single payload, so its slots are already sorted.
    order = np.argsort(ids, kind="stable")
    return keys[order], ids[order], notes[order], bucket["bucket"][0].as_py()


def _compress_occurrences(ids: np.ndarray, notes: np.ndarray) -> bytes:
    """Compress ids and notes with zstd. Delta encoding shrinks the sorted ids to a few bits each."""
    return pa.compress(
        np.diff(ids, prepend=0).tobytes() + notes.tobytes(), "zstd", asbytes=True
    )


def _decompress_occurrences(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    raw = pa.decompress(packed, 12 * size, "zstd", asbytes=True)
    return np.frombuffer(raw, np.int64, size).cumsum(), np.frombuffer(
        raw[8 * size :], np.uint32
    )
