"""Lattice search for SentencePiece models, where the best path gives the encoding of a text.

For a unigram model, the best path has the highest sum of piece scores. For a BPE model, it is the unique path on which
every adjacent pair of pieces, encoded in isolation, yields the same pair (Berglund and van der Merwe, 2023). In both
cases, the only *state* a path carries across a split point is the piece covering the character before the split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gridframe.llm.arrays import to_list_array
from gridframe.llm.words import encode_utf8

SPACE = "▁"
PAIR_CACHE_SIZE = 100_000

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE, _USER_DEFINED = 1, 2, 4
# Appended to a serialised model to disable add_dummy_prefix and remove_extra_whitespaces when encoding text fragments.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# Subtracted from a unigram model's lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10

Span = tuple[int, int]
Lattice = dict[Span, tuple[float, Span | None]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        end = next(i for i in range(offset, len(message)) if message[i] < 0x80) + 1
        varint_bytes, offset = message[offset:end], end
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint_bytes))

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[offset : offset + size]
            offset += size


class PieceModel:
    """A unigram or BPE model without user-defined symbols, whose pieces do not span words."""

    def __init__(self, model_file: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model_file)
        self._bare = SentencePieceProcessor(
            model_proto=model_file + _PRESERVE_WHITESPACE_SPEC
        )
        pieces = self._whole.id_to_piece(list(range(len(self._whole))))
        special_checks = (
            self._whole.is_byte,
            self._whole.is_control,
            self._whole.is_unknown,
            self._whole.is_unused,
        )
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        types = [
            (field, dict(_fields(body)).get(_TYPE))
            for field, body in _fields(model_file)
            if field <= _TRAINER
        ]
        model_type = dict(types).get(_TRAINER) or _UNIGRAM
        spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or (_PIECES, _USER_DEFINED) in types
            or spans_words
        ):
            raise ValueError(f"Unsupported model. {type(self).__doc__}")
        self._is_bpe, self.longest = model_type == _BPE, max(map(len, self._ids))
        self._spellings = pa.array(
            [self._spelling(piece_id, piece) for piece_id, piece in enumerate(pieces)],
            pa.binary(),
        )
        self._prefix = " " if self._whole.normalize("a").startswith(SPACE) else ""
        self._joints = {
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        }
        self._unknown_score = (
            min(self._whole.get_score(list(self._ids.values()))) - _UNKNOWN_PENALTY
        )
        self._neighbours: dict[tuple[str, str], bool] = {}

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation, which replaces spaces with ``SPACE``. Null is treated as empty."""
        return [self._whole.normalize(text or "") for text in texts.to_pylist()]

    def encode_words(self, normalised: list[str]) -> pa.ListArray:
        """Encode texts that start and end at a break. Word boundaries are breaks, so each distinct word is encoded once."""
        data, text_offsets = encode_utf8(pa.array(normalised, pa.large_string()))
        space_offsets = np.flatnonzero(data == SPACE.encode()[0])
        for i in (1, 2):
            space_offsets = space_offsets[data[space_offsets + i] == SPACE.encode()[i]]
        word_offsets = np.sort(
            np.append(
                space_offsets[np.diff(space_offsets, prepend=-4) != 3], text_offsets
            )
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_encodings = self._bare.encode(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        ids = pa.array(distinct_encodings, pa.list_(pa.int32())).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. A null list, or one with an out-of-range id, decodes to null."""
        rows = (
            None if row.values is None else row.values.to_numpy(zero_copy_only=False)
            for row in ids
        )
        vocab_size = len(self._spellings)
        return [
            (
                self._spell(row)
                if row is not None and ((row >= 0) & (row < vocab_size)).all()
                else None
            )
            for row in rows
        ]

    def is_break(self, text: str, position: int) -> bool:
        """Return whether all paths split at ``position`` because no piece contains the two characters around it."""
        return (
            text[position] in self._ids
            and text[position - 1 : position + 1] not in self._joints
        )

    def states(self, text: str, split_point: int) -> list[Span]:
        """Return the spans that can cover the character before ``split_point``, or the empty span at the text start."""
        starts = range(max(split_point - self.longest, 0), split_point)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= split_point
        ] or [(0, 0)]

    def best_paths(self, text: str, entry: Span, split_point: int) -> Lattice:
        """Run Viterbi from ``entry`` to ``split_point``, mapping each reachable span to its score and backpointer."""
        lattice = {entry: (0.0, None)}
        spans_by_end = defaultdict(list, {entry[1]: [entry]})
        for start in range(entry[1], split_point):
            predecessors = [
                (lattice[span][0], span, text[slice(*span)])
                for span in spans_by_end.pop(start, [])
            ]
            for end in self._ends(text, start) if predecessors else ():
                piece = text[start:end]
                if candidates := [
                    (score, span)
                    for score, span, prev_piece in predecessors
                    if self._may_follow(prev_piece, piece)
                ]:
                    score, prev_span = max(
                        candidates, key=lambda candidate: candidate[0]
                    )
                    lattice[start, end] = score + self._score(piece), prev_span
                    spans_by_end[end].append((start, end))
        return lattice

    def piece_ids(self, prev_piece: str, piece: str) -> list[int]:
        """Return the ids for a piece. Unknown characters use byte fallback, or one unknown id per consecutive run."""
        if piece in self._ids:
            return [self._ids[piece]]
        return self._bare.encode(prev_piece + piece)[
            len(self._bare.encode(prev_piece)) :
        ]

    def _ends(self, text: str, start: int) -> list[int]:
        ends = range(start + 2, min(start + self.longest, len(text)) + 1)
        return [start + 1, *(end for end in ends if text[start:end] in self._ids)]

    def _score(self, piece: str) -> float:
        if self._is_bpe:
            return 0.0
        return (
            self._whole.get_score(self._ids[piece])
            if piece in self._ids
            else self._unknown_score
        )

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        if not self._is_bpe:
            return True
        if (prev_piece, piece) not in self._neighbours:
            if len(self._neighbours) > PAIR_CACHE_SIZE:
                self._neighbours.clear()
            known_pieces = [p for p in (prev_piece, piece) if p in self._ids]
            self._neighbours[prev_piece, piece] = self._bare.encode(
                "".join(known_pieces)
            ) == [self._ids[p] for p in known_pieces]
        return self._neighbours[prev_piece, piece]

    def _spelling(self, piece_id: int, piece: str) -> bytes | None:
        if self._whole.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE, " ").encode() if piece in self._ids else None

    def _spell(self, ids: np.ndarray) -> str:
        """Decode by table lookup, falling back to SentencePiece for leading spaces, special ids and invalid UTF-8."""
        parts = self._spellings.take(ids)
        if len(parts) and not parts.null_count:
            text = (
                parts.buffers()[2][: parts.total_values_length]
                .to_pybytes()
                .decode(errors="replace")
            )
            if parts[0].as_py().strip() and "\N{REPLACEMENT CHARACTER}" not in text:
                return text.removeprefix(self._prefix)
        return self._whole.decode(ids.tolist()) if len(ids) else ""
