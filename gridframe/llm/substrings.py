"""Substring deduplication: remove text that occurs earlier in the corpus and keep the rest of each document.

Near-duplicate paragraphs (lines) are found with MinHash LSH. Candidates that collide in a band are verified by exact
Jaccard similarity and grouped into connected components, and each component keeps its first paragraph. Paragraphs of
any length are compared, but duplicates are only removed where a run of one or more has at least ``min_words`` words.

Paragraph similarity misses a passage that is pasted into the middle of a paragraph or wrapped differently.
An exact-match pass therefore finds any sequence of ``min_words`` words that occurred earlier, at any offset.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    spans_to_mask,
    from_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    value_counts,
    to_list_array,
)
from gridframe.llm.frames import (
    Columns,
    deduplicate_by_doc_id,
    select_ids_for_join,
    map_slices,
    make_struct_udf,
    join_document_text,
    with_struct_fields,
)
from gridframe.llm.linking import threshold_to_fraction, link_components
from gridframe.llm.recurrence import find_non_first_key_slots, find_duplicate_key_slots
from gridframe.llm.words import (
    Lines,
    TokenizedBatch,
    sorted_unique_segments,
    mix_hash,
    shingles,
)
from gridframe.session import release_staged, stage, staging

# A band key shared by more distinct paragraphs than this is considered skewed and is split before comparison.
CROWDED_BAND = 64
MAX_FREQUENT_HASHES = 1 << 18

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for duplicate detection. Spans shorter than ``min_words`` are never removed.

    Paragraphs are near-duplicates if their shingles of ``shingle_words`` words have a Jaccard similarity of at least
    ``threshold``. Each LSH band has ``band_rows`` MinHash values, and enough bands are used to detect a pair at the
    threshold with probability ``recall``.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 4
    recall: float = 0.999

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to reach the target recall."""
        miss_probability = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_words`` and ``removed_spans`` columns.

    The first occurrence, ordered by ``doc_id`` and then position, is kept unless its whole paragraph is a
    near-duplicate of an earlier one. Matching ignores ASCII case and whitespace differences.

    Spans are half-open code point ranges in the original text, and each includes the whitespace on one side.
    Null, empty and short texts are unchanged, and a fully duplicated text becomes blank. Rows are first deduplicated
    by ``doc_id`` (see :func:`frames.deduplicate_by_doc_id`). Other columns pass through, except that existing columns
    with the added names are overwritten. Long texts are never truncated, and empty input produces empty output.
    """
    documents = deduplicate_by_doc_id(documents)
    spans = _cuts(documents.select("text", "doc_id"), settings)
    affected_ids = select_ids_for_join(spans)
    documents = documents.drop("removed_words", "removed_spans")
    remove_spans_udf = make_struct_udf(
        _remove_word_spans,
        f"text string, removed_words bigint, removed_spans {_SPANS_SCHEMA}",
    )
    affected = documents.join(affected_ids, "doc_id", "left_semi").join(spans, "doc_id")
    unchanged = documents.join(affected_ids, "doc_id", "left_anti").withColumns(
        {"removed_words": F.expr("0L"), "removed_spans": F.array().cast(_SPANS_SCHEMA)}
    )
    return unchanged.unionByName(
        with_struct_fields(
            affected,
            remove_spans_udf("text", "removed_spans.starts", "removed_spans.ends"),
        )
    )


@staging
def _cuts(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the start and exclusive end word offsets of the duplicate spans in each affected document."""
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    total_bytes, total_lines = (
        total or 0
        for total in texts.agg(
            F.sum(F.octet_length("text")), F.sum(newline_count + 1)
        ).first()
    )
    spans = _repeated_paragraphs(texts, total_lines, settings).union(
        _find_duplicate_windows(texts, total_bytes // 2, settings)
    )
    merge_expr = "struct(flatten(collect_list(starts)) AS starts, flatten(collect_list(ends)) AS ends) AS removed_spans"
    return spans.groupBy("doc_id").agg(F.expr(merge_expr))


def _group_slots_by_document(slots: DataFrame) -> DataFrame:
    return stage(
        slots.groupBy("doc_id").agg(F.collect_set("slot").alias("slots")), "slots"
    )


def _to_batch_positions(
    text_offsets: np.ndarray, position_lists: pa.Array
) -> np.ndarray:
    """Convert lists of text-relative positions to a flat array of batch-relative positions."""
    relative_positions, offsets = from_list_array(position_lists)
    return relative_positions + np.repeat(text_offsets[:-1], np.diff(offsets))


def _split_paragraphs(
    batch: pa.RecordBatch, settings: RepeatSettings
) -> tuple[TokenizedBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenized batch and the row index, first word offset and word count of each line."""
    words = TokenizedBatch(pc.ascii_lower(batch["text"]))
    lines = Lines(words)
    return words, lines.text, lines.word_offsets[:-1], lines.word_counts


def _compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> np.ndarray:
    """Compute one row of LSH band keys for each segment of shingle hashes."""
    multipliers = (
        mix_hash(np.arange(settings.bands * settings.band_rows)).astype(np.uint32) | 1
    )
    hashes = hashes.astype(np.uint32)
    keys = np.empty((len(offsets) - 1, settings.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers.reshape(settings.bands, -1)):
        key = mix_hash(np.full(len(keys), band))
        for multiplier in band_multipliers:
            key = mix_hash(key + np.minimum.reduceat(hashes * multiplier, offsets[:-1]))
        keys[:, band] = key
    return keys


@staging
def _colliding_paragraphs(
    texts: DataFrame, most_lines: int, settings: RepeatSettings
) -> DataFrame:
    """Return the position, shingle set and colliding band keys of each paragraph with an LSH collision."""
    num_bands = settings.bands

    def extract_band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words, rows, first_words, word_counts = _split_paragraphs(batch, settings)
        keys = _compute_band_keys(
            *shingles(words.hashes, first_words, word_counts, settings.shingle_words),
            settings,
        )
        return (
            keys.ravel(),
            np.repeat(rows, num_bands),
            concat_ranges(0, np.bincount(rows) * num_bands),
        )

    def extract_candidates(batch: pa.RecordBatch) -> Columns:
        words, rows, first_words, word_counts = _split_paragraphs(batch, settings)
        slots = _to_batch_positions(
            np.searchsorted(rows, np.arange(len(batch) + 1)) * num_bands, batch["slots"]
        )
        candidates, counts = value_counts(slots // num_bands)
        tokens, offsets = sorted_unique_segments(
            *shingles(
                words.hashes,
                first_words[candidates],
                word_counts[candidates],
                settings.shingle_words,
            )
        )
        keys = _compute_band_keys(tokens, offsets, settings).view(np.int64)[
            counts_to_segment_ids(counts), np.sort(slots) % num_bands
        ]
        starts = (first_words - words.offsets[rows])[candidates]
        return {
            "doc_id": batch["doc_id"].take(rows[candidates]),
            "start": starts,
            "end": starts + word_counts[candidates],
            "item": segment_sums(tokens, offsets),
            "tokens": to_list_array(tokens, offsets),
            "keys": to_list_array(keys, counts_to_offsets(counts)),
        }

    collisions = _group_slots_by_document(
        find_duplicate_key_slots(texts, extract_band_keys, most_lines * num_bands)
    )
    schema = "doc_id bigint, start int, end int, item bigint, tokens array<bigint>, keys array<bigint>"
    return map_slices(
        join_document_text(texts, collisions), partial(map, extract_candidates), schema
    )


def _get_most_frequent_hashes(
    hash_counts: DataFrame, count_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``MAX_FREQUENT_HASHES`` hashes above ``count_threshold`` and their totals, sorted by hash."""
    totals = (
        hash_counts.groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > count_threshold)
    )
    table = (
        totals.orderBy(F.desc("count"), "hash")
        .limit(MAX_FREQUENT_HASHES)
        .toArrow()
        .sort_by("hash")
    )
    return table["hash"].to_numpy(), table["count"].to_numpy()


def _lookup_counts(
    hashes: np.ndarray, frequent_hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(frequent_hashes, hashes)
    return np.append(counts, 0)[indices] * (
        np.append(frequent_hashes, 0)[indices] == hashes
    )


def _split_skewed_bands(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace skewed band keys, such as those of templated lines, with prefix-filter keys (rarest shingles first).

    Under any global shingle order, two similar sets share a shingle in their prefixes. No match is therefore lost,
    whichever bands and shingles fit in the bounded frequency tables. Sets that share only a template stop colliding.
    """
    skewed_bands = _get_most_frequent_hashes(
        shingle_sets.selectExpr("explode(keys) AS hash", "1L AS count"), CROWDED_BAND
    )
    if not len(skewed_bands[0]):
        return shingle_sets

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        keys, offsets = from_list_array(batch["keys"])
        skewed_sets = batch["tokens"].filter(
            segment_sums(_lookup_counts(keys, *skewed_bands), offsets) > 0
        )
        return dict(
            zip(("hash", "count"), value_counts(from_list_array(skewed_sets)[0]))
        )

    def rekey(batch: pa.RecordBatch) -> Columns:
        keys, offsets = from_list_array(batch["keys"])
        is_skewed = _lookup_counts(keys, *skewed_bands) > 0
        rows = np.flatnonzero(segment_sums(is_skewed, offsets))
        tokens, token_offsets = from_list_array(batch["tokens"].take(rows))
        sizes = np.diff(token_offsets)
        ranks = (3 * np.log2(_lookup_counts(tokens, *frequent_shingles) + 1)).astype(
            np.int64
        )
        prefix_lengths = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )
        prefix_indices = np.lexsort((tokens, ranks, counts_to_segment_ids(sizes)))[
            concat_ranges(token_offsets[:-1], prefix_lengths)
        ]
        # Near-duplicates share the first shingle of the highest frequency rank in their prefixes.
        rank_keys = counts_to_segment_ids(prefix_lengths) << 8 | ranks[prefix_indices]
        families = batch["family"].to_numpy().copy()
        families[rows] = tokens[
            prefix_indices[
                np.searchsorted(rank_keys, rank_keys[np.cumsum(prefix_lengths) - 1])
            ]
        ]
        key_rows = np.append(
            counts_to_segment_ids(np.diff(offsets))[~is_skewed],
            np.repeat(rows, prefix_lengths),
        )
        keys = np.append(keys[~is_skewed], tokens[prefix_indices])[
            np.argsort(key_rows, kind="stable")
        ]
        updated_columns = {
            "keys": to_list_array(keys, counts_to_offsets(np.bincount(key_rows))),
            "family": families,
        }
        return dict(zip(batch.column_names, batch.columns)) | updated_columns

    shingle_counts = map_slices(
        shingle_sets.select("tokens", "keys"),
        partial(map, count_shingles),
        "hash bigint, count bigint",
    )
    frequent_shingles = _get_most_frequent_hashes(shingle_counts, 1)
    reordered = shingle_sets.selectExpr("tokens", "* EXCEPT (tokens)")
    rekeyed = stage(
        map_slices(
            reordered, partial(map, rekey), ", ".join(map(" ".join, reordered.dtypes))
        ),
        "sets",
    )
    release_staged(shingle_sets)
    return rekeyed


@staging
def _repeated_paragraphs(
    texts: DataFrame, most_lines: int, settings: RepeatSettings
) -> DataFrame:
    """Return spans of at least ``min_words`` words made of adjacent paragraphs that are not first in their component."""
    paragraphs = _colliding_paragraphs(texts, most_lines, settings)
    distinct_sets = paragraphs.select("item", "tokens", "keys").dropDuplicates(["item"])
    metadata_exprs = (
        "bigint(size(tokens)) AS size",
        "keys[0] AS family",
        f"{settings.bands} - size(keys) AS unshared",
    )
    shingle_sets = stage(
        distinct_sets.selectExpr("*", "1L AS copies", *metadata_exprs), "sets"
    )
    threshold = threshold_to_fraction(settings.threshold)
    components = link_components(
        _split_skewed_bands(shingle_sets, threshold), threshold
    )
    labelled = paragraphs.join(components, "item", "left")
    labelled = stage(
        labelled.selectExpr(
            "doc_id", "start", "end", "nvl(component, item) AS component"
        ),
        "placed",
    )
    first_occurrences = stage(
        labelled.groupBy("component").agg(
            F.expr("min(struct(doc_id, start)) AS keeper")
        ),
        "keepers",
    )
    duplicates = labelled.join(first_occurrences, "component").filter(
        "struct(doc_id, start) != keeper"
    )
    boundaries = duplicates.groupBy("doc_id").agg(
        *(
            F.sort_array(F.collect_list(column)).alias(column)
            for column in ("start", "end")
        )
    )
    # Merge adjacent paragraphs into runs by dropping offsets that are both an end and a start.
    runs = F.arrays_zip(
        F.array_except("start", "end").alias("starts"),
        F.array_except("end", "start").alias("ends"),
    )
    long_runs = boundaries.withColumn(
        "runs",
        F.filter(runs, lambda run: run["ends"] - run["starts"] >= settings.min_words),
    )
    return long_runs.filter("size(runs) > 0").select(
        "doc_id", "runs.starts", "runs.ends"
    )


def _compute_minimizers(
    words: TokenizedBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of the minimizer (lowest-hash half-width subwindow) of each ``width``-word window.

    Identical windows have the same minimizer, and neighbouring windows usually share one (winnowing).
    """
    half_width = (width + 1) // 2
    hashes, first_words, counts = words.windows(half_width)
    indices = concat_ranges(
        counts_to_offsets(counts)[:-1], np.maximum(words.counts - width + 1, 0)
    )
    if len(indices):
        indices += sliding_window_view(
            (hashes >> 48).astype(np.uint16), width - half_width + 1
        ).argmin(axis=1)[indices]
    return hashes[indices], first_words[indices]


def _find_duplicate_windows(
    texts: DataFrame, max_words: int, settings: RepeatSettings
) -> DataFrame:
    """Return word spans of the windows that occurred earlier. Only windows with a repeated minimizer are compared."""
    width = settings.min_words

    def extract_distinct_minimizers(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = TokenizedBatch(pc.ascii_lower(batch["text"]))
        hashes, positions = _compute_minimizers(words, width)
        run_starts = run_offsets(positions)[:-1]
        rows = np.searchsorted(words.offsets, positions[run_starts], "right") - 1
        return (
            mix_hash(hashes[run_starts]),
            rows,
            positions[run_starts] - words.offsets[rows],
        )

    def extract_candidate_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = TokenizedBatch(pc.ascii_lower(batch["text"]))
        is_candidate = np.isin(
            _compute_minimizers(words, width)[1],
            _to_batch_positions(words.offsets, batch["slots"]),
        )
        hashes, first_words, counts = words.windows(width)
        rows = counts_to_segment_ids(counts)[is_candidate]
        return (
            hashes[is_candidate],
            rows,
            first_words[is_candidate] - words.offsets[rows],
        )

    repeated_minimizers = _group_slots_by_document(
        find_duplicate_key_slots(
            texts, extract_distinct_minimizers, max_words * 4 // width
        )
    )
    max_windows = (repeated_minimizers.agg(F.sum(F.size("slots"))).first()[0] or 0) * (
        width // 2 + 1
    )
    duplicates = find_non_first_key_slots(
        join_document_text(texts, repeated_minimizers),
        extract_candidate_windows,
        max_windows,
    )
    slots = duplicates.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(slot)) AS slots")
    )
    first_slots_expr, last_slots_expr = (
        f"filter(slots, (slot, i) -> NOT get(slots, i {step}) <=> slot {step})"
        for step in ("- 1", "+ 1")
    )
    return slots.selectExpr(
        "doc_id",
        f"{first_slots_expr} AS starts",
        f"transform({last_slots_expr}, slot -> slot + {width}) AS ends",
    )


def _remove_word_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
    """Remove the given word spans, which may overlap, from each text."""
    words = TokenizedBatch(texts)
    is_removed = spans_to_mask(
        _to_batch_positions(words.offsets, starts),
        _to_batch_positions(words.offsets, ends),
        len(words.starts),
    )
    data = words.data.tobytes()
    cleaned_texts = []
    removed_spans = []
    for row in range(len(texts)):
        fragments = []
        row_spans = []
        byte_offset = words.text_offsets[row]
        char_offset = 0
        for byte_start, byte_end in _to_byte_spans(words, data, row, is_removed):
            fragments.append(data[byte_offset:byte_start].decode())
            char_start = char_offset + len(fragments[-1])
            byte_offset = byte_end
            char_offset = char_start + len(data[byte_start:byte_end].decode())
            row_spans.append((char_start, char_offset))
        cleaned_texts.append(
            "".join(fragments)
            + data[byte_offset : words.text_offsets[row + 1] - 1].decode()
        )
        removed_spans.append(row_spans)
    return {
        "text": cleaned_texts,
        "removed_words": segment_sums(is_removed, words.offsets),
        "removed_spans": removed_spans,
    }


def _to_byte_spans(
    words: TokenizedBatch, data: bytes, row: int, is_removed: np.ndarray
) -> list[tuple[int, int]]:
    """Return byte spans for a text's runs of removed words, including whitespace on the side with fewer newlines."""
    row_start = words.offsets[row]
    row_end = words.offsets[row + 1]
    spans = []
    for run_start, run_end in row_start + np.flatnonzero(
        np.diff(is_removed[row_start:row_end], prepend=False, append=False)
    ).reshape(-1, 2):
        byte_start = words.starts[run_start]
        byte_end = words.ends[run_end - 1]
        candidates = [(byte_start, words.starts[run_end])] if run_end < row_end else []
        candidates += (
            [(words.ends[run_start - 1], byte_end)] if run_start > row_start else []
        )
        spans.append(
            min(
                candidates,
                key=lambda span: data.count(b"\n", *span),
                default=(byte_start, byte_end),
            )
        )
    return spans
