"""Rule-based quality filtering on document length, repetition and the fraction of words in content lines.

A conditional random field (CRF) labels each line as content or boilerplate. It is weakly supervised and needs no
annotated text: heuristics label the unambiguous lines of a sample, and the CRF learns from those to classify the rest
using line features and neighbouring labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    from_list_array,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from gridframe.llm.crf import UNKNOWN_LABEL, ChainCrf
from gridframe.llm.frames import (
    Columns,
    hash_sample,
    map_slices,
    make_struct_udf,
    with_struct_fields,
)
from gridframe.llm.words import Lines, TokenizedBatch, ascii_mask

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
LINES_PER_SEQUENCE = 32

# Phrases typical of legal notices, consent banners and site navigation.
BOILERPLATE_CUE_PATTERN = (
    "all rights reserved|copyright|licensed? under|released under|privacy policy|terms of (use|service)"
    "|cookies|sign (in|up)|log ?in|subscribe|click here|read more|enable javascript"
)
# Each cue match is weighted as this many words, so it dominates a short banner but barely affects a long paragraph.
WORDS_PER_CUE = 40
# Prior weight of each line feature. Features range from 0 to 1, and positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "length": -3.0,
    "sentence_end": -1.0,
    "symbols": 7.0,
    "capitals": 6.0,
    "digits": 5.0,
    "repeats": 6.0,
    "duplicate": 4.0,
    "cue": 8.0,
    "outermost": 0.5,
}
PRIOR_LABELLER = ChainCrf(
    np.outer(list(PRIOR_WEIGHTS.values()), [-0.5, 0.5]), np.eye(2) * 0.75
)


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of repeated words, and minimum fraction of words in content lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(documents: DataFrame, sample_size: int = 2000) -> ChainCrf:
    """Train on at most ``sample_size`` sequences of ``LINES_PER_SEQUENCE`` lines, sampled from as many documents.

    If there are no lines to train on, the result equals ``PRIOR_LABELLER``.
    """

    def build_sequences(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"])
        lines = Lines(words)
        features = _extract_line_features(
            words, lines, _compute_line_counts(words, lines)
        )
        line_numbers = concat_ranges(0, np.diff(lines.offsets))
        starts = np.flatnonzero(line_numbers % LINES_PER_SEQUENCE == 0)
        offsets = np.append(starts, len(line_numbers))
        return {
            "draw": batch["draw"].take(lines.text[starts]),
            "place": line_numbers[starts],
            "features": to_list_array(
                _to_feature_matrix(features).ravel(), offsets * len(features)
            ),
            "labels": to_list_array(
                _assign_weak_labels(features, lines.word_counts), offsets
            ),
        }

    sampled_ids = F.broadcast(hash_sample(documents.select("doc_id"), sample_size))
    texts = documents.join(sampled_ids, "doc_id", "left_semi").select(
        "text", F.xxhash64("text").alias("draw")
    )
    schema = "draw bigint, place bigint, features array<double>, labels array<int>"
    examples = map_slices(texts, partial(map, build_sequences), schema)
    sample = examples.orderBy(F.xxhash64("draw", "place")).limit(sample_size).toArrow()
    features = from_list_array(sample["features"])[0].reshape(-1, len(PRIOR_WEIGHTS))
    return PRIOR_LABELLER.fit(features, *from_list_array(sample["labels"]))


def evaluate_quality(
    documents: DataFrame,
    labeller: ChainCrf,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a boolean ``kept`` column to every row.

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``SYMBOLS`` characters;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in trigrams that occur more than once in the text;
    - ``boilerplate_lines``, 0-based indices among non-blank lines; ``content_share``, the fraction of words in the rest;
    - ``base_failed``, true if the text is too short or too repetitive, regardless of its line labels.

    Null or blank text has all metrics 0 and is not kept. Rows are evaluated independently, so duplicates get the same
    result. Texts are never truncated, and empty input produces empty output. Existing columns with these names are
    replaced.
    """
    return with_struct_fields(documents, _build_verdict_column(labeller, thresholds))


def filter_by_quality(
    documents: DataFrame,
    labeller: ChainCrf,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, without adding columns."""
    return documents.filter(_build_verdict_column(labeller, thresholds)["kept"])


def _build_verdict_column(labeller: ChainCrf, thresholds: QualityThresholds) -> Column:
    def evaluate_batch(texts: pa.Array) -> Columns:
        words = TokenizedBatch(texts)
        lines = Lines(words)
        counts = _compute_line_counts(words, lines)
        is_content = (
            labeller.decode(
                _to_feature_matrix(_extract_line_features(words, lines, counts)),
                lines.offsets,
            )
            == CONTENT
        )
        totals = {
            name: segment_sums(values, lines.offsets) for name, values in counts.items()
        }
        content_share = segment_sums(
            lines.word_counts * is_content, lines.offsets
        ) / np.maximum(words.counts, 1)
        is_repetitive = (
            100 * totals["n_repeat_words"]
            > thresholds.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | is_repetitive
        boilerplate_indices = np.flatnonzero(~is_content)
        boilerplate_lines = to_list_array(
            boilerplate_indices - lines.offsets[lines.text[boilerplate_indices]],
            np.searchsorted(boilerplate_indices, lines.offsets),
        )
        passed = ~base_failed & (content_share >= thresholds.min_content_share)
        return totals | {
            "base_failed": base_failed,
            "kept": passed,
            "content_share": content_share,
            "boilerplate_lines": boilerplate_lines,
        }

    schema = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""
    return make_struct_udf(evaluate_batch, schema)("text")


def _compute_line_counts(words: TokenizedBatch, lines: Lines) -> dict[str, np.ndarray]:
    return {
        "n_words": lines.word_counts,
        "word_chars": lines.count(words.characters()),
        "n_symbols": lines.count(ascii_mask(words.data, SYMBOLS)),
        "n_dup_lines": lines.duplicates(),
        "n_repeat_words": segment_sums(
            words.repeated(REPEAT_WINDOW), lines.word_offsets
        ),
    }


def _extract_line_features(
    words: TokenizedBatch, lines: Lines, counts: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    word_counts = lines.word_counts
    line_indices = np.arange(len(lines.text))
    symbol_counts = counts["n_symbols"] + lines.count(ascii_mask(words.data, "!{}=~^"))
    return {
        "bias": np.ones(len(word_counts)),
        "length": np.minimum(np.log2(word_counts) / 6, 1),
        "sentence_end": ascii_mask(
            words.data[words.ends[lines.word_offsets[1:] - 1] - 1], ".?!\"'"
        ),
        "symbols": np.minimum(2 * symbol_counts / (word_counts + 4), 1),
        "capitals": lines.count(ascii_mask(words.data, string.ascii_uppercase))
        / (counts["word_chars"] + 4),
        "digits": lines.count(ascii_mask(words.data, string.digits))
        / (counts["word_chars"] + 4),
        "repeats": counts["n_repeat_words"] / word_counts,
        "duplicate": counts["n_dup_lines"],
        "cue": np.minimum(
            WORDS_PER_CUE
            * lines.matches(rf"(?i)©|\b({BOILERPLATE_CUE_PATTERN})")
            / word_counts,
            1,
        ),
        "outermost": (line_indices == lines.offsets[lines.text])
        | (line_indices + 1 == lines.offsets[lines.text + 1]),
    }


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _assign_weak_labels(
    features: dict[str, np.ndarray], word_counts: np.ndarray
) -> np.ndarray:
    """Label unambiguous lines heuristically and mark the rest as ``UNKNOWN_LABEL``."""
    boilerplate_signals = (
        "symbols",
        "capitals",
        "digits",
        "repeats",
        "duplicate",
        "cue",
    )
    max_signal = np.max([features[name] for name in boilerplate_signals], axis=0)
    return np.select(
        [max_signal > 0.75, (word_counts >= 8) & (max_signal < 0.25)],
        [BOILERPLATE, CONTENT],
        UNKNOWN_LABEL,
    )
