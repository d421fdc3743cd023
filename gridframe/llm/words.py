"""Vectorised word tokenization and 64-bit hashing over the raw bytes of an Arrow string column.

Words are delimited by spaces and the ASCII control characters from tab to carriage return. Words, lines and word
sequences are compared by hash, so two distinct values collide with probability 2^-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridframe.llm.arrays import (
    spans_to_mask,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    counts_at_first_occurrence,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_GOLDEN_INVERSE = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def encode_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, each wrapped in ``before`` and ``after``. Nulls count as empty."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    joined = pc.binary_join_element_wise(
        prefix,
        texts.cast(pa.large_string()),
        suffix,
        separator,
        null_handling="replace",
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def ascii_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(code) in characters for code in range(256))),
        bool,
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix_hash(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + remaining_bytes.view(np.uint64) * _GOLDEN
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_starts = np.repeat(starts[long_spans], chunk_counts) + 8 * concat_ranges(
        1, chunk_counts
    )
    hashes[long_spans] += segment_sums(
        hash_chunks(
            chunk_starts, np.repeat(ends[long_spans], chunk_counts) - chunk_starts
        ),
        counts_to_offsets(chunk_counts),
    )
    return hashes


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of each span of word hashes. The cost is independent of span length."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), _GOLDEN)), out=prefix_sums[1:])
    return mix_hash(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(prefix_sums), _GOLDEN_INVERSE))[starts]
    )


def windows(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and start index of each ``width``-word n-gram in the spans, and the n-gram count per span."""
    counts = np.maximum(sizes - width + 1, 0)
    ngram_starts = concat_ranges(starts, counts)
    return (
        sequence_hashes(hashes, ngram_starts, ngram_starts + width),
        ngram_starts,
        counts,
    )


def shingles(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-span offsets. A non-empty span shorter than ``width`` words yields one shingle."""
    counts = np.maximum(sizes - width + 1, sizes > 0)
    shingle_starts = concat_ranges(starts, counts)
    return sequence_hashes(
        hashes,
        shingle_starts,
        shingle_starts + np.repeat(np.minimum(sizes, width), counts),
    ), counts_to_offsets(counts)


def sorted_unique_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the hashes in each segment as signed integers, returning the values and new offsets."""
    values = values.astype(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


class TokenizedBatch:
    """A batch of texts split into words. ``separators`` lists additional ASCII delimiters.

    ``data`` holds the bytes of the texts, each terminated by a line feed and starting at its entry in ``text_offsets``.
    ``starts`` and ``ends`` are the words' byte offsets in ``data``; ``offsets`` and ``counts`` give each text's words.
    """

    def __init__(self, texts: pa.Array, separators: str = "") -> None:
        self.data, self.text_offsets = encode_utf8(texts, after="\n")
        self.blank = ascii_mask(self.data, " \t\n\v\f\r" + separators)
        boundaries = np.flatnonzero(np.diff(self.blank, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, ...]:
        """Return the hash and start index of each ``width``-word n-gram within a text, and the n-gram count per text."""
        return windows(self.hashes, self.offsets[:-1], self.counts, width)

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        hashes, ngram_starts, counts = self.windows(width)
        ngram_starts = ngram_starts[
            counts_at_first_occurrence(
                hashes + np.repeat(mix_hash(np.arange(len(counts))), counts)
            )
            != 1
        ]
        return spans_to_mask(ngram_starts, ngram_starts + width, len(self.hashes))

    def characters(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point within a word."""
        return ~self.blank & (self.data & 0xC0 != 0x80)


class Lines:
    """The non-blank lines of a batch: their byte ranges (``starts``, ``ends``), word ranges and source ``text`` indices."""

    def __init__(self, words: TokenizedBatch) -> None:
        self._data = words.data
        line_offsets = np.concatenate(
            [[0], np.flatnonzero(words.data == ord("\n")) + 1]
        )
        first_word_indices = np.searchsorted(words.starts, line_offsets)
        non_blank_lines = np.flatnonzero(np.diff(first_word_indices))
        self.starts = line_offsets[non_blank_lines]
        self.ends = line_offsets[non_blank_lines + 1] - 1
        self.word_offsets = np.append(
            first_word_indices[non_blank_lines], len(words.starts)
        )
        self.word_counts = np.diff(self.word_offsets)
        self.offsets = np.searchsorted(self.starts, words.text_offsets)
        self.text = counts_to_segment_ids(np.diff(self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each line. The mask must not select whitespace or separators."""
        return segment_sums(mask, np.append(self.starts, len(mask)))

    def matches(self, pattern: str) -> np.ndarray:
        """Count the matches of a regular expression in each line."""
        buffers = pa.py_buffer(np.append(self.starts, len(self._data))), pa.py_buffer(
            self._data
        )
        lines = pa.LargeStringArray.from_buffers(len(self.starts), *buffers)
        return pc.count_substring_regex(lines, pattern).to_numpy()

    def duplicates(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        return (
            counts_at_first_occurrence(
                span_hashes(self._data, self.starts, self.ends) + mix_hash(self.text)
            )
            == 0
        )
