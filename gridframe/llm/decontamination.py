"""Detect benchmark contamination in training documents.

Questions and answers are split into overlapping *units* of bounded length and indexed with BM25 weights. Terms are
word trigrams, so unrelated prose in the same language does not score on stop words; a shorter text is a single term.
Every passage of every document is run as a block-max WAND query. Retrieved candidates are then verified by checking
which words of the question and answer actually occur in the document.

All matching ignores case and punctuation. In scripts written without spaces, each character is treated as a word.
"""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    spans_to_mask,
    from_list_array,
    counts_to_segment_ids,
    lookup_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    value_counts,
)
from gridframe.llm.frames import (
    Columns,
    deduplicate_by_doc_id,
    select_ids_for_join,
    map_slices,
    total_text_bytes,
)
from gridframe.llm.routing import find_routes, search_shards
from gridframe.llm.wand import BlockMaxIndex
from gridframe.llm.words import TokenizedBatch, sequence_hashes, shingles
from gridframe.operators.skew import salted_join
from gridframe.session import stage

UNIT_TERMS = 64
# Passages start this many terms apart and overlap by one unit, so any quoted unit is fully contained in a passage.
PASSAGE_STRIDE = 128
BM25_K1, BM25_B = 1.2, 0.75
SHARD_BYTES = 8 << 20

# Latin-1 symbols, general punctuation, CJK punctuation and full-width punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_ITEM_FIELDS = ("question", "answer")
_MATCH_COLUMN_TYPES = {
    "doc_id": "bigint",
    "item_id": "bigint",
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    A unit is retrieved if a passage reaches ``min_score`` of the unit's BM25 self-score, or the score of the unit's
    lowest-scoring ``quote_words``-gram if that is lower. Overlap is the fraction of words covered by
    ``run_words``-grams found in the document; a shorter text must match in full.

    N-grams shared by at least ``template_items`` distinct texts, such as an instruction, are *template* text and are
    not evidence of a leak. Counting only non-template words, a question or answer leaks if ``quote_words`` consecutive
    words match, or if at least ``min_words`` match and they make up ``min_overlap`` of the whole text or of one unit.
    A question also leaks if it matches in full, but one shorter than ``min_words`` only does so if its answer, if
    any, also matches in full.
    """

    term_words: int = 3
    min_score: float = 0.2
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    quote_words: int = 13
    template_items: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.unit_overlap <= PASSAGE_STRIDE - UNIT_TERMS:
            raise ValueError(
                f"quote_words must exceed term_words by 0 to {PASSAGE_STRIDE - UNIT_TERMS}."
            )

    @property
    def unit_overlap(self) -> int:
        """Number of terms shared by adjacent units, so that every ``quote_words``-gram fits within one unit."""
        return self.quote_words - self.term_words


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, ``bm25``, ``question_overlap`` and ``answer_overlap``.

    ``bm25`` is the best normalised BM25 score. ``items`` has an integer ``item_id``, ``question`` and ``answer``; other
    columns of either DataFrame are ignored. Null texts are treated as empty, and an empty field has overlap 0. Only
    items with no words are undetectable. Items are deduplicated, each document row is searched separately and in full
    regardless of length, and either input may be empty.

    For a benchmark of up to ``SHARD_BYTES``, the index is sent to every task. A larger benchmark is sharded and
    documents are routed to the shards (see :mod:`routing`); the result is the same.
    """
    items = items.selectExpr(
        "bigint(item_id)", "string(question)", "string(answer)"
    ).distinct()
    items = _with_templates(
        stage(items.withColumn("key", F.monotonically_increasing_id()), "items"),
        settings,
    )
    num_shards = (
        total_text_bytes(items.selectExpr("concat_ws('', question, answer) AS text"))
        // SHARD_BYTES
        + 1
    )
    postings, schema = _build_postings(items, settings), ", ".join(
        map(" ".join, _MATCH_COLUMN_TYPES.items())
    )
    texts = documents.select("text", "doc_id")
    if num_shards == 1:
        searcher = _ShardSearcher(items.toArrow(), postings.toArrow(), settings)
        return stage(map_slices(texts, partial(map, searcher.leaks), schema), "leaks")

    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    items, postings = (
        df.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(num_shards)))
        for df in (items, postings)
    )
    scaled_postings = postings.withColumn("score", F.col("score") / F.col("bar"))
    routes = find_routes(
        _extract_query_terms(texts, items, settings),
        scaled_postings,
        _ShardSearcher.THRESHOLD,
    )
    return search_shards(
        texts,
        routes,
        [items, postings],
        lambda *tables: _ShardSearcher(*tables, settings).leaks,
        schema,
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Deduplicate documents (see :func:`frames.deduplicate_by_doc_id`) and return those without a leak, unchanged."""
    documents = deduplicate_by_doc_id(documents)
    return documents.join(
        select_ids_for_join(find_leaks(documents, items, settings)),
        "doc_id",
        "left_anti",
    )


def _tokenize_normalised(texts: pa.Array) -> TokenizedBatch:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    spaced = pc.replace_substring_regex(
        casefolded,
        f"({_UNSPACED_SCRIPT_PATTERN})|{_UNICODE_PUNCTUATION_PATTERN}",
        r" \1 ",
    )
    return TokenizedBatch(spaced, string.punctuation)


def _with_templates(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Add the start positions of template n-grams as ``question_template`` and ``answer_template``, and stage the result."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        hashes, _, counts = _tokenize_normalised(batch["text"]).windows(
            settings.run_words
        )
        metadata = batch.drop_columns("text").take(counts_to_segment_ids(counts))
        return dict(
            zip(metadata.column_names, metadata.columns),
            run=hashes.view(np.int64),
            start=concat_ranges(0, counts),
        )

    field_texts = items.selectExpr(
        "stack(2, question, 0, answer, 1) AS (text, side)", "key"
    )
    schema = "key bigint, side int, version bigint, run bigint, start int"
    ngrams = map_slices(
        field_texts.withColumn("version", F.xxhash64("text")),
        partial(map, extract_ngrams),
        schema,
    )
    doc_freqs = ngrams.groupBy("run").agg(F.count_distinct("version").alias("texts"))
    template_ngrams = salted_join(
        ngrams,
        stage(doc_freqs.filter(F.col("texts") >= settings.template_items), "templates"),
        ["run"],
    )
    agg_exprs = (
        F.expr(f"collect_list(IF(side = {i}, start, NULL)) AS {field}_template")
        for i, field in enumerate(_ITEM_FIELDS)
    )
    return stage(
        items.join(template_ngrams.groupBy("key").agg(*agg_exprs), "key", "left"),
        "items",
    )


def _non_template_mask(
    words: TokenizedBatch, template_starts: pa.Array, settings: LeakSettings
) -> np.ndarray:
    """Return a mask of the words not covered by any template n-gram."""
    starts, offsets = from_list_array(template_starts)
    starts = starts + np.repeat(words.offsets[:-1], np.diff(offsets))
    return ~spans_to_mask(starts, starts + settings.run_words, len(words.hashes))


def _extract_unit_terms(batch: pa.RecordBatch, settings: LeakSettings) -> Columns:
    """Return each unit's terms in order; ``begins`` flags those that start a template-free ``quote_words``-gram."""
    words = _tokenize_normalised(batch["text"])
    terms, offsets = shingles(
        words.hashes, words.offsets[:-1], words.counts, settings.term_words
    )
    counts = np.diff(offsets)
    field_ids = batch["side"].to_numpy()
    # Skip answers too short to leak on their own, such as "yes"; they would only retrieve spurious candidates.
    unit_counts = -(-counts // UNIT_TERMS) * (
        (field_ids == 0)
        | (words.counts >= min(settings.min_words, settings.quote_words))
    )
    rows, unit_indices = counts_to_segment_ids(unit_counts), concat_ranges(
        0, unit_counts
    )
    starts, ends = (
        -(-boundary * counts[rows] // unit_counts[rows])
        for boundary in (unit_indices, unit_indices + 1)
    )
    sizes = np.minimum(ends + settings.unit_overlap, counts[rows]) - starts
    rows, positions = np.repeat(rows, sizes), concat_ranges(starts, sizes)

    prefix_sums = np.append(
        0, np.cumsum(_non_template_mask(words, batch["template"], settings))
    )
    word_indices = words.offsets[rows] + positions
    non_template_counts = (
        prefix_sums[
            np.minimum(word_indices + settings.quote_words, words.offsets[rows + 1])
        ]
        - prefix_sums[word_indices]
    )
    return {
        "key": batch["key"].take(rows),
        "unit": 2 * np.repeat(unit_indices, sizes) + field_ids[rows],
        "place": positions,
        "term": terms[offsets[rows] + positions].view(np.int64),
        "begins": (non_template_counts == settings.quote_words)
        & (positions < np.repeat(ends, sizes)),
    }


def _build_postings(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Build one posting per item ``key``, ``unit`` and ``term``.

    ``score`` is the term's fraction of the unit's BM25 self-score, and ``bar`` is the unit's retrieval threshold on
    the same scale.
    """
    stack_args = ", ".join(
        f"{field}, {field}_template, {i}" for i, field in enumerate(_ITEM_FIELDS)
    )
    field_texts = items.selectExpr(
        f"stack(2, {stack_args}) AS (text, template, side)", "key"
    )
    schema = "key bigint, unit bigint, place bigint, term bigint, begins boolean"
    terms = stage(
        map_slices(
            field_texts,
            partial(map, partial(_extract_unit_terms, settings=settings)),
            schema,
        ),
        "terms",
    )
    num_units, total_terms = terms.agg(
        F.count_distinct("key", "unit"), F.count("*")
    ).first()
    doc_freqs = terms.groupBy("term").agg(
        F.count_distinct("key", "unit").alias("holders")
    )

    unit_window = Window.partitionBy("key", "unit")
    tf = F.col("count")
    idf = F.log1p((num_units - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = (
        idf
        * tf
        * (BM25_K1 + 1)
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * F.col("relative_length")))
    )
    # Split a term's score across its occurrences, so an n-gram's sum is a lower bound for any passage containing it.
    ngram_score = F.sum(F.col("score") / tf).over(
        unit_window.orderBy("place").rowsBetween(0, settings.unit_overlap)
    )
    scored = (
        terms.join(doc_freqs, "term")
        .withColumn(
            "relative_length",
            F.count("*").over(unit_window) * num_units / (total_terms or 1),
        )
        .withColumn(
            "count", F.count("*").over(Window.partitionBy("key", "unit", "term"))
        )
        .withColumn("score", weight / F.sum(weight / tf).over(unit_window))
        .withColumn("run_score", F.when(F.col("begins"), ngram_score))
        .withColumn(
            "bar",
            F.least(F.min("run_score").over(unit_window), F.lit(settings.min_score)),
        )
    )
    return stage(
        scored.select("key", "unit", "term", "score", "bar").distinct(), "postings"
    )


def _assign_terms_to_passages(
    words: TokenizedBatch,
    term_ids: np.ndarray,
    term_starts: np.ndarray,
    settings: LeakSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage start, term id) pairs as two arrays. All starts are word indices in the batch."""
    positions = (
        term_starts
        - words.offsets[np.searchsorted(words.offsets, term_starts, "right") - 1]
    )
    passage_index, passage_offset = np.divmod(positions, PASSAGE_STRIDE)
    starts = term_starts - passage_offset
    in_overlap = (passage_index > 0) & (
        passage_offset < UNIT_TERMS + settings.unit_overlap
    )
    packed_keys = np.append(
        starts, starts[in_overlap] - PASSAGE_STRIDE
    ) << 32 | np.append(term_ids, term_ids[in_overlap])
    return np.divmod(value_counts(packed_keys)[0], 1 << 32)


def _extract_query_terms(
    texts: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return each distinct ``term`` per ``row`` and ``passage``, for every n-gram width used by the items' terms."""

    def extract_widths(batch: pa.RecordBatch) -> Columns:
        return {
            "width": np.unique(
                np.minimum(
                    _tokenize_normalised(batch["text"]).counts, settings.term_words
                )
            )
        }

    field_texts = items.selectExpr("explode(array(question, answer)) AS text")
    item_widths = (
        map_slices(field_texts, partial(map, extract_widths), "width bigint")
        .filter("width > 0")
        .distinct()
    )
    widths = {settings.term_words, *(row.width for row in item_widths.collect())}

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_normalised(batch["text"])
        hashes, term_starts, _ = map(np.concatenate, zip(*map(words.windows, widths)))
        unique_terms, term_ids = np.unique_inverse(hashes.view(np.int64))
        passage_starts, term_ids = _assign_terms_to_passages(
            words, term_ids, term_starts, settings
        )
        rows = np.searchsorted(words.offsets, passage_starts, "right") - 1
        return {
            "row": batch["row"].take(rows),
            "bytes": np.diff(words.text_offsets)[rows],
            "passage": passage_starts - words.offsets[rows],
            "term": unique_terms[term_ids],
        }

    return map_slices(
        texts,
        partial(map, extract_terms),
        "row bigint, bytes bigint, passage bigint, term bigint",
    )


class _ShardSearcher:
    """Search one benchmark shard, using its index for retrieval and its tokenized items for verification.

    Indexed scores are divided by their unit's retrieval threshold (``bar``), so one threshold applies to all units.
    """

    THRESHOLD = 1 - 1e-9

    def __init__(
        self, items: pa.Table, postings: pa.Table, settings: LeakSettings
    ) -> None:
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.parts = []
        self.term_widths = {settings.term_words}
        for field in _ITEM_FIELDS:
            words = _tokenize_normalised(items[field].combine_chunks())
            self.parts.append(
                (
                    words.hashes,
                    _non_template_mask(words, items[f"{field}_template"], settings),
                    words.offsets,
                )
            )
            self.term_widths |= set(range(1, settings.term_words)).intersection(
                words.counts.tolist()
            )
        item_indices = lookup_indices(
            items["key"].to_numpy(), postings["key"].to_numpy()
        ).astype(np.int64)
        unit_keys, first_indices, unit_ids, _ = np.unique_all(
            item_indices << 32 | postings["unit"].to_numpy()
        )
        self.unit_items = unit_keys >> 32
        self.bars = postings["bar"].to_numpy()[first_indices]
        scores = postings["score"].to_numpy() / self.bars[unit_ids]
        self.index = BlockMaxIndex(postings["term"].to_numpy(), unit_ids, scores)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the verified matches in a batch of documents."""
        words = _tokenize_normalised(batch["text"])
        matches = []
        for (row, item), hits in sorted(self._retrieve(words).items()):
            spans = [slice(*offsets[item : item + 2]) for _, _, offsets in self.parts]
            margin = (
                sum(span.stop - span.start for span in spans)
                + UNIT_TERMS
                + self.settings.unit_overlap
            )
            doc_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            context = doc_hashes[
                max(min(hits)[0] - margin, 0) : max(hits)[0] + PASSAGE_STRIDE + margin
            ]
            (question_mask, question_leaks), (answer_mask, answer_leaks) = (
                self._verify(hashes[span], non_template[span], context)
                for (hashes, non_template, _), span in zip(self.parts, spans)
            )
            is_full_match = (
                len(question_mask)
                and question_mask.all()
                and (len(question_mask) >= self.settings.min_words or answer_mask.all())
            )
            if is_full_match or question_leaks or answer_leaks:
                overlaps = question_mask.sum() / max(
                    len(question_mask), 1
                ), answer_mask.sum() / max(len(answer_mask), 1)
                best_score = max(score for _, score in hits)
                matches.append(
                    (
                        batch["doc_id"][row].as_py(),
                        self.item_ids[item],
                        best_score,
                        *overlaps,
                    )
                )
        return {
            name: [match[i] for match in matches]
            for i, name in enumerate(_MATCH_COLUMN_TYPES)
        }

    def _retrieve(
        self, words: TokenizedBatch
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (row, item) to the start position and score of every passage that retrieves one of its units."""
        hashes, term_starts, _ = map(
            np.concatenate, zip(*map(words.windows, self.term_widths))
        )
        term_ids = lookup_indices(self.index.terms, hashes.view(np.int64))
        passage_starts, term_ids = _assign_terms_to_passages(
            words, term_ids[term_ids >= 0], term_starts[term_ids >= 0], self.settings
        )

        # Most passages have no WAND pivot and can be skipped: their terms' maximum scores sum to below the threshold.
        query_offsets = run_offsets(passage_starts)
        hits = defaultdict(list)
        for query in np.flatnonzero(
            segment_sums(self.index.term_max[term_ids], query_offsets) >= self.THRESHOLD
        ):
            start = passage_starts[query_offsets[query]]
            row = np.searchsorted(words.offsets, start, "right") - 1
            for unit, score in self.index.search(
                term_ids[query_offsets[query] : query_offsets[query + 1]],
                self.THRESHOLD,
            ):
                hits[row, self.unit_items[unit]].append(
                    (start - words.offsets[row], score * self.bars[unit])
                )
        return hits

    def _verify(
        self, field_hashes: np.ndarray, non_template: np.ndarray, context: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Return a mask of the matched words in a question or answer, and whether the non-template ones are a leak."""
        settings = self.settings
        if not len(field_hashes):
            return non_template, False
        width = min(settings.run_words, len(field_hashes))
        ngram_starts = _find_shared_ngrams(field_hashes, context, width)
        quote_starts = _find_shared_ngrams(field_hashes, context, settings.quote_words)
        matched = spans_to_mask(ngram_starts, ngram_starts + width, len(field_hashes))
        num_terms = max(len(field_hashes) - settings.term_words + 1, 1)
        num_units = -(-num_terms // UNIT_TERMS)
        boundaries = -(-np.arange(num_units + 1) * num_terms // num_units)
        spans = [
            slice(None),
            *map(slice, boundaries[:-1], boundaries[1:] + settings.term_words - 1),
        ]
        counts = (
            (np.sum(matched[span] & non_template[span]), non_template[span].sum())
            for span in spans
        )
        meets_overlap = any(
            num_matched >= max(settings.min_overlap * size, settings.min_words)
            for num_matched, size in counts
        )
        return matched, meets_overlap or any(
            non_template[start : start + settings.quote_words].all()
            for start in quote_starts
        )


def _find_shared_ngrams(
    field_hashes: np.ndarray, text: np.ndarray, width: int
) -> np.ndarray:
    """Return the start index of each ``width``-gram of ``field_hashes`` that also occurs in ``text``."""
    starts = np.arange(len(field_hashes) - width + 1)
    text_starts = np.arange(len(text) - width + 1)
    return starts[
        np.isin(
            sequence_hashes(field_hashes, starts, starts + width),
            sequence_hashes(text, text_starts, text_starts + width),
        )
    ]
