"""A dictionary-encoded corpus, materialised once for jobs that make multiple passes over it.

Texts are grouped into *blocks* of roughly equal size, each with its own local vocabulary. The global vocabulary is
hash-partitioned into *buckets*, whose number scales with the corpus. A *parcel* is the part of one block's vocabulary
that falls in one bucket. Per-word data is shuffled as parcels, so nothing is broadcast and even the most frequent word
contributes at most one entry per block, which limits skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridframe.llm.arrays import (
    counts_to_offsets,
    packed,
    binary_offsets,
    run_offsets,
    sum_by_key,
    unpack_binary,
)
from gridframe.llm.frames import (
    Columns,
    map_groups,
    map_slices,
    total_text_bytes,
    with_null_columns,
)
from gridframe.llm.words import TokenizedBatch
from gridframe.operators.joins import get_shuffle_partitions
from gridframe.session import stage

BLOCK_TOKENS = 1 << 21
# Bytes of text per vocabulary bucket. There are always at least as many buckets as shuffle partitions.
BUCKET_BYTES = 16 << 20
CLASS_DTYPE = np.uint16
BLOCK_VOCAB_SCHEMA = "words binary, classes binary, block bigint, bucket bigint"


class TokenBlock:
    """One block's vocabulary (``words``), its word ``classes``, and its texts encoded as ``tokens``.

    A token is an index into ``words``, or the end-of-text sentinel ``len(words)``. ``cuts`` holds the parcel offsets.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(batches)
        parcels = table.filter(table["words"].is_valid()).sort_by("bucket")
        self.number = table["block"][0].as_py()
        self.tokens = unpack_binary(table["tokens"].drop_null(), np.uint32)
        self.words = unpack_binary(parcels["words"], np.int64)
        self.classes = unpack_binary(parcels["classes"], CLASS_DTYPE)
        self.buckets = parcels["bucket"].to_numpy()
        self.cuts = binary_offsets(parcels["words"], np.int64)


@dataclass(frozen=True)
class IndexedCorpus:
    """An encoded corpus. ``texts`` has each text's ``tokens`` and ``block``; ``parcels`` has the blocks' words and classes."""

    texts: DataFrame
    parcels: DataFrame

    def map_blocks(
        self, block_fn: Callable[[TokenBlock], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the resulting rows."""
        rows = self.texts.unionByName(self.parcels, allowMissingColumns=True)
        return map_groups(
            rows, "block", lambda batches: block_fn(TokenBlock(batches)), schema
        )

    def word_classes(self) -> DataFrame:
        """Return each distinct ``word`` with its ``word_class``."""

        def deduplicate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            words = np.zeros(0, np.int64)
            classes = np.zeros(0, CLASS_DTYPE)
            for batch in batches:
                words, first_indices = np.unique(
                    np.append(words, unpack_binary(batch["words"], np.int64)),
                    return_index=True,
                )
                classes = np.append(
                    classes, unpack_binary(batch["classes"], CLASS_DTYPE)
                )[first_indices]
            yield {"word": words, "word_class": classes}

        return map_groups(
            self.parcels, "bucket", deduplicate_words, "word bigint, word_class int"
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words and each text's offset into them."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    return words.hashes.view(np.int64), words.offsets


def index_corpus(documents: DataFrame) -> tuple[IndexedCorpus, DataFrame]:
    """Encode the ``text`` column and return the corpus, with all words in class 0, and the ``count`` of each ``word``."""
    build_blocks = partial(
        _build_block_rows,
        max(
            total_text_bytes(documents) // BUCKET_BYTES,
            get_shuffle_partitions(documents),
        ),
    )
    rows = stage(
        map_slices(
            documents.select("text"),
            build_blocks,
            f"{BLOCK_VOCAB_SCHEMA}, counts binary, tokens binary",
        ),
        "word-blocks",
    )
    texts = rows.filter("bucket IS NULL").select("tokens", "block")
    parcels = rows.filter("bucket IS NOT NULL")

    def sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = (
            (
                unpack_binary(batch["words"], np.int64),
                unpack_binary(batch["counts"], np.uint32),
            )
            for batch in batches
        )
        yield dict(zip(("word", "count"), sum_by_key(partial_counts)))

    word_counts = map_groups(
        parcels.select("words", "counts", "bucket"),
        "bucket",
        sum_word_counts,
        "word bigint, count bigint",
    )
    return IndexedCorpus(texts, parcels.drop("counts", "tokens")), word_counts


def reclassified(
    words: np.ndarray,
    classes: np.ndarray,
    parcels: pa.RecordBatch,
    others: int | None = None,
) -> Columns:
    """Return ``parcels`` with ``classes`` assigned to the sorted ``words``, and class ``others``, if given, to the rest."""
    parcel_words = unpack_binary(parcels["words"], np.int64)
    parcel_classes = (
        unpack_binary(parcels["classes"], CLASS_DTYPE)
        if others is None
        else np.full(len(parcel_words), others, CLASS_DTYPE)
    )
    if len(words):
        indices = np.searchsorted(words[:-1], parcel_words)
        parcel_classes = np.where(
            words[indices] == parcel_words, classes[indices], parcel_classes
        ).astype(CLASS_DTYPE)
    passthrough_columns = {name: parcels[name] for name in ("words", "block", "bucket")}
    return passthrough_columns | {
        "classes": packed(parcel_classes, binary_offsets(parcels["words"], np.int64))
    }


def _iter_hashed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the :func:`hash_words` output for each block. A text is never split across blocks."""
    hashes, word_counts, num_tokens = [], [], 0
    for batch in batches:
        batch_hashes, offsets = hash_words(batch["text"])
        hashes = [*hashes, batch_hashes]
        word_counts = [*word_counts, np.diff(offsets)]
        num_tokens = num_tokens + len(batch_hashes) + len(batch)
        if num_tokens >= BLOCK_TOKENS:
            yield np.concatenate(hashes), counts_to_offsets(np.concatenate(word_counts))
            hashes, word_counts, num_tokens = [], [], 0
    if num_tokens:
        yield np.concatenate(hashes), counts_to_offsets(np.concatenate(word_counts))


def _build_block_rows(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each block's text and parcel rows. A single task writes both, so they stay consistent across retries."""
    for block_id, (hashes, offsets) in enumerate(
        _iter_hashed_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        encoded = pa.array(hashes).dictionary_encode()
        words, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        token_ids = ranks.astype(np.uint32)[encoded.indices.to_numpy()]
        texts = packed(
            np.insert(token_ids, offsets[1:], len(words)),
            offsets + np.arange(len(offsets)),
        )
        yield with_null_columns(
            {"tokens": texts, "block": np.full(len(texts), block_id)},
            "words",
            "classes",
            "counts",
            "bucket",
        )

        bucket_ids = ((words >> 32) + (1 << 31)) * buckets >> 32
        parcel_offsets = run_offsets(bucket_ids)
        parcels = {
            "words": packed(words, parcel_offsets),
            "classes": packed(np.zeros(len(words), CLASS_DTYPE), parcel_offsets),
            "counts": packed(np.bincount(token_ids).astype(np.uint32), parcel_offsets),
            "block": np.full(len(parcel_offsets) - 1, block_id),
            "bucket": bucket_ids[parcel_offsets[:-1]],
        }
        yield with_null_columns(parcels, "tokens")
