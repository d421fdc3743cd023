"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, two similar sets
must share a shingle in their prefixes. Sets are joined on those prefixes, candidates are pruned by length,
positional and suffix filters, and each remaining pair is verified once.

Only ASCII letters are lowercased. A text shorter than the shingle width produces a single shingle. A null text or
one without words produces no shingles and matches nothing. The input is first deduplicated by ``doc_id``
(see :func:`frames.deduplicate_by_doc_id`).
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import counts_to_segment_ids, segment_sums, to_list_array
from gridframe.llm.frames import (
    Columns,
    deduplicate_by_doc_id,
    select_ids_for_join,
    map_slices,
)
from gridframe.llm.linking import threshold_to_fraction, link_components, link_counts
from gridframe.llm.recurrence import find_duplicate_key_slots
from gridframe.llm.words import (
    TokenizedBatch,
    sorted_unique_segments,
    mix_hash,
    shingles,
)
from gridframe.session import stage, staging


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their similarity is at least ``threshold``. ``n_links`` counts a document's matches,
    including exact duplicates. ``component_id`` is the minimum ``doc_id`` in its connected component, or its own ID
    if it has no links. Columns other than ``doc_id`` and ``text`` are ignored. Empty input yields an empty result.
    """
    ratio = threshold_to_fraction(threshold)
    texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    members = _group_copies(texts, shingle_words)
    links = link_counts(
        _prefixed_sets(texts, members, shingle_words, ratio),
        ratio,
        keys_are_prefix=True,
    )
    return members.join(links, "item", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, item) AS component_id",
        "copies - 1 + nvl(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each :func:`jaccard_join` component, with all its columns."""
    ratio = threshold_to_fraction(threshold)
    documents = deduplicate_by_doc_id(documents)
    members = _group_copies(documents, shingle_words)
    links = link_components(
        _prefixed_sets(documents, members, shingle_words, ratio),
        ratio,
        keys_are_prefix=True,
    )
    duplicate_ids = (
        members.filter("doc_id != item")
        .select("doc_id")
        .union(links.filter("item != component").select("item"))
    )
    return documents.join(
        select_ids_for_join(stage(duplicate_ids, "surplus")), "doc_id", "left_anti"
    )


def _build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch(pc.ascii_lower(batch["text"]))
    return sorted_unique_segments(
        *shingles(words.hashes, words.offsets[:-1], words.counts, width)
    )


@staging
def _group_copies(documents: DataFrame, width: int) -> DataFrame:
    """Group documents with identical shingle sets.

    Return each document's ``n_shingles``, its group's minimum ``doc_id`` as ``item``, and the group size as ``copies``.
    """

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = _build_shingle_sets(batch, width)
        low = segment_sums(tokens, offsets)
        high = segment_sums(mix_hash(tokens).view(np.int64), offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "low": low,
            "high": high,
        }

    schema = "doc_id bigint, n_shingles bigint, low bigint, high bigint"
    digest_cols = ["n_shingles", "low", "high"]
    digests = stage(
        map_slices(
            documents.select("text", "doc_id"), partial(map, compute_digests), schema
        ),
        "digests",
    )
    groups = digests.groupBy(*digest_cols).agg(
        F.expr("min(doc_id) AS item"), F.expr("count(*) AS copies")
    )
    members = digests.join(
        stage(groups.filter("copies > 1 AND n_shingles > 0"), "copies"),
        digest_cols,
        "left",
    )
    return members.selectExpr(
        "doc_id", "n_shingles", "nvl(item, doc_id) AS item", "nvl(copies, 1) AS copies"
    )


def _find_candidates(
    documents: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the items whose prefix contains a shingle shared with another item. No other item can have a match."""

    def extract_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens, offsets = _build_shingle_sets(batch, width)
        return (
            tokens.view(np.uint64),
            counts_to_segment_ids(np.diff(offsets)),
            np.zeros(len(tokens), np.uint8),
        )

    items = members.filter("doc_id = item")
    unique_docs = documents.join(
        select_ids_for_join(members.filter("doc_id != item")), "doc_id", "left_anti"
    ).select("text", "doc_id")
    shared_shingles = find_duplicate_key_slots(
        unique_docs, extract_shingles, items.agg(F.sum("n_shingles")).first()[0] or 0
    )
    has_min_overlap = (
        f"count * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    return stage(
        shared_shingles.groupBy("doc_id")
        .count()
        .join(items, "doc_id")
        .filter(has_min_overlap),
        "contenders",
    )


@staging
def _prefixed_sets(
    documents: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build each candidate's linking input: shared shingles sorted rarest first, with the prefix as join keys."""

    def to_shingle_lists(batch: pa.RecordBatch) -> Columns:
        return {
            "item": batch["doc_id"],
            "shingles": to_list_array(*_build_shingle_sets(batch, width)),
        }

    candidates = _find_candidates(documents, members, width, threshold)
    texts = documents.join(
        select_ids_for_join(candidates), "doc_id", "left_semi"
    ).select("text", "doc_id")
    sets = stage(
        map_slices(
            texts, partial(map, to_shingle_lists), "item bigint, shingles array<bigint>"
        ),
        "sets",
    )
    postings = sets.select("item", F.explode("shingles").alias("shingle"))
    frequencies = stage(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    # Pack the log-scaled frequency into the top byte, so one sorted array encodes both frequency order and identity.
    token_expr = "shiftleft(least(floor(3 * log2(count)), 127), 56) | shiftrightunsigned(shingle, 8)"
    sorted_sets = (
        postings.join(frequencies, "shingle")
        .groupBy("item")
        .agg(
            F.expr(f"sort_array(collect_list({token_expr})) AS tokens"),
            F.expr("min(shingle) AS family"),
        )
    )
    sizes = candidates.selectExpr("item", "copies", "n_shingles AS size")
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    return (
        sorted_sets.join(sizes, "item")
        .filter(f"size(tokens) >= {min_overlap}")
        .withColumn("unshared", F.expr("size - size(tokens)"))
        .withColumn(
            "keys", F.expr(f"slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))")
        )
    )
