"""SentencePiece encoding and decoding, with long texts distributed across tasks by a max-plus parallel scan.

A long text is split into chunks at arbitrary positions, even inside a word. Each chunk yields a transfer matrix: the
best score from every state at its start boundary to every state at its end boundary (see :mod:`pieces`). The max-plus
product of these matrices is associative, so a tree reduction finds the best path's state at every boundary without
reading the text. Each chunk is then backtraced independently.

For a BPE model, the ids match those from encoding the whole text. For a unigram model they follow the best path, and
ties are broken by the model's own rule regardless of chunk boundaries: prefer the longest last piece, then the longest
piece before it. The model sums scores in single precision, so when those sums are inexact, rounding may lead it to
choose a different tied path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.frames import (
    Columns,
    map_groups,
    map_slices,
    make_struct_udf,
    with_struct_fields,
)
from gridframe.llm.pieces import PieceModel, Lattice, Span
from gridframe.operators.joins import repartition_by_keys
from gridframe.session import stage

DEFAULT_MODEL = "piece_bpe_32k.model"
# A Unicode noncharacter, so it is out of vocabulary for every model.
_PLACEHOLDER_CHAR = "\uffff"


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from a file on the driver, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a model file, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}."
        )
    return PieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(
    documents: DataFrame,
    model: PieceModel,
    chunk_chars: int = 32_768,
    verify: bool = False,
) -> DataFrame:
    """Encode ``text`` into piece ``ids``. With ``verify``, also add ``round_trip``: whether the ids decode to the text.

    A text of up to ``chunk_chars`` is a single chunk with known entry and exit states. Null or empty text has no ids.
    Duplicate rows are preserved, but each distinct long text is encoded only once. Empty input gives an empty result.
    Output columns overwrite existing columns of the same name.
    """
    if chunk_chars < model.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, of {model.longest} characters."
        )

    def encode_short_texts(texts: pa.Array) -> Columns:
        ids = model.encode_words(model.normalise(texts))
        decoded = pa.array(model.decode(ids), texts.type) if verify else texts
        return {"ids": ids, "round_trip": pc.equal(decoded, texts.fill_null(""))}

    documents = documents.drop("ids")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    encode_udf = make_struct_udf(
        encode_short_texts,
        "ids array<int>, round_trip boolean" if verify else "ids array<int>",
    )
    ids_by_digest = _scan(documents.filter(is_long), model, chunk_chars).select(
        F.struct("digest", "ids").alias("ids")
    )
    long_docs = documents.filter(is_long).join(
        ids_by_digest.hint("merge"), F.sha1("text") == F.col("ids.digest")
    )
    long_docs = long_docs.withColumn("ids", F.col("ids.ids"))
    if verify:
        long_docs = long_docs.withColumn(
            "round_trip", decode("ids", model) == F.col("text")
        )
    return with_struct_fields(
        documents.filter(~is_long), encode_udf("text")
    ).unionByName(long_docs)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of ids to text, returning null if the ids are null or any is outside the model's vocabulary.

    Decoding reverses encoding up to the model's own normalisation, which always treats "▁" as a space.
    """
    return make_struct_udf(
        lambda id_lists: {"text": model.decode(id_lists)}, "text string"
    )(ids)["text"]


class TransferMatrix(NamedTuple):
    """Best-path ``scores`` from each entry state (row) to each exit state (column).

    ``ranks`` breaks ties within a column: the path with the lower rank is preferred.
    """

    scores: np.ndarray
    ranks: np.ndarray

    def then(self, right: TransferMatrix) -> tuple[TransferMatrix, np.ndarray]:
        """Return the max-plus product and the intermediate state per entry and exit. ``right`` breaks ties first."""
        sums = self.scores[:, :, None] + right.scores
        scores = sums.max(axis=1)
        mid_states = np.where(
            sums == scores[:, None], right.ranks, len(right.ranks)
        ).argmin(axis=1)
        ranks = np.take_along_axis(self.ranks, mid_states, axis=1), np.take_along_axis(
            right.ranks, mid_states, axis=0
        )
        return (
            TransferMatrix(scores, np.lexsort(ranks, axis=0).argsort(axis=0)),
            mid_states,
        )


def find_best_states(matrices: list[TransferMatrix]) -> list[int]:
    """Return the best path's state before each matrix and after the last, using a pairwise tree reduction."""
    if len(matrices) == 1:
        scores, ranks = matrices[0]
        exit_state = int(scores.max(axis=0).argmax())
        return [
            int(np.lexsort((ranks[:, exit_state], -scores[:, exit_state]))[0]),
            exit_state,
        ]
    products, mid_state_tables = zip(
        *map(TransferMatrix.then, matrices[0::2], matrices[1::2])
    )
    outer_states = find_best_states([*products, *matrices[2 * len(products) :]])
    states = []
    for mid_states, entry_state, exit_state in zip(
        mid_state_tables, outer_states, outer_states[1:]
    ):
        states += [entry_state, int(mid_states[entry_state, exit_state])]
    return states + outer_states[len(products) :]


def _backtrack(lattice: Lattice, span: Span | None) -> Iterator[Span]:
    """Yield the pieces of the best path from ``span`` back to the entry, or nothing if ``span`` is unreachable."""
    while span in lattice:
        yield span
        span = lattice[span][1]


class _Chunk:
    """A text segment from ``first_cut`` to ``last_cut``, with one maximum piece length of context on each side.

    The text between the first and last break encodes identically in every state, so it is stored separately as
    ``core``. The lattice search runs on ``rim``, in which one out-of-vocabulary placeholder replaces the core.
    """

    def __init__(
        self, model: PieceModel, text: str, first_cut: int, last_cut: int
    ) -> None:
        interior = range(first_cut + 1, last_cut)
        is_break = partial(model.is_break, text)
        start, end = (
            next(filter(is_break, positions), 0)
            for positions in (interior, reversed(interior))
        )
        self.model = model
        self.core = text[start:end]
        self.seam = start if start < end else None
        self.rim = text[:start] + _PLACEHOLDER_CHAR + text[end:] if self.core else text
        self.last_cut = last_cut + len(self.rim) - len(text)
        self.entries, self.exits = model.states(self.rim, first_cut), model.states(
            self.rim, self.last_cut
        )

    def transfer(self) -> dict[str, list]:
        """Return this chunk's :class:`TransferMatrix` fields as lists. Scores omit a constant term for the core."""
        scores, sort_keys = [], []
        for entry_state in self.entries:
            lattice = self.model.best_paths(self.rim, entry_state, self.last_cut)
            scores.append([lattice.get(state, (-np.inf,))[0] for state in self.exits])
            # Big-endian bytes sort in the same order as the integer lists and use far less memory.
            paths = (
                [start for start, _ in _backtrack(lattice, state)]
                for state in self.exits
            )
            sort_keys.append([np.array(path, ">u4").tobytes() for path in paths])
        return {
            "scores": scores,
            "ranks": np.array(sort_keys, object)
            .argsort(axis=0)
            .argsort(axis=0)
            .tolist(),
        }

    def backtrace(
        self, core_ids: pa.Array, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the ids after the entry piece, up to and including the exit piece."""
        lattice = self.model.best_paths(
            self.rim, self.entries[entry_state], self.last_cut
        )
        id_segments = []
        for span, prev_span in pairwise(_backtrack(lattice, self.exits[exit_state])):
            pieces = self.rim[slice(*prev_span)], self.rim[slice(*span)]
            id_segments.append(
                core_ids if span[0] == self.seam else self.model.piece_ids(*pieces)
            )
        return np.concatenate([[], *reversed(id_segments)]).astype(np.int32)


def _scan(long_docs: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """Encode each distinct text with the parallel scan and return its ``ids``, keyed by ``digest``."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for digest, text in zip(
                batch["digest"].to_pylist(), model.normalise(batch["text"])
            ):
                boundaries = np.append(
                    np.arange(0, max(len(text), 1), chunk_chars), len(text)
                )
                starts = np.maximum(boundaries[:-1] - model.longest, 0)
                texts = [
                    text[start : end + model.longest]
                    for start, end in zip(starts, boundaries[1:])
                ]
                local_bounds = {
                    "first_cut": boundaries[:-1] - starts,
                    "last_cut": boundaries[1:] - starts,
                }
                yield {
                    "digest": [digest] * len(texts),
                    "place": np.arange(len(texts)),
                    "text": texts,
                } | local_bounds

    def build_chunks(*columns: pa.Array) -> list[_Chunk]:
        """Build chunks, memoising identical ones (e.g. from a long run of one character) so they are searched once."""
        return list(
            map(
                cache(partial(_Chunk, model)),
                *(column.to_pylist() for column in columns),
            )
        )

    def compute_matrices(*columns: pa.Array) -> Columns:
        return {"matrix": list(map(cache(_Chunk.transfer), build_chunks(*columns)))}

    def resolve_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group = (
            pa.Table.from_batches(batches)
            .sort_by("place")
            .combine_chunks()
            .to_batches()[0]
        )
        states = find_best_states(
            [
                TransferMatrix(*map(np.array, matrix.as_py().values()))
                for matrix in group["matrix"]
            ]
        )
        yield {
            "digest": group["digest"],
            "place": group["place"],
            "route": list(zip(states, states[1:])),
        }

    def backtrace_chunks(*columns: pa.Array) -> Columns:
        chunks = build_chunks(*columns[:3])
        state_pairs = columns[3].to_pylist()
        core_ids = model.encode_words([chunk.core for chunk in chunks])
        return {
            "ids": [
                chunk.backtrace(ids.values, *states)
                for chunk, ids, states in zip(chunks, core_ids, state_pairs)
            ]
        }

    schema = "digest string, place int, text string, first_cut int, last_cut int"
    boundary_cols = ("first_cut", "last_cut")
    chunks = map_slices(
        long_docs.select("text", F.sha1("text").alias("digest")),
        split_into_chunks,
        schema,
    )
    chunks = stage(repartition_by_keys(chunks, "digest", "place").distinct(), "chunks")
    matrix_schema = (
        "matrix struct<scores: array<array<double>>, ranks: array<array<int>>>"
    )
    matrices = with_struct_fields(
        chunks, make_struct_udf(compute_matrices, matrix_schema)("text", *boundary_cols)
    )
    state_pairs = map_groups(
        matrices.drop("text"),
        "digest",
        resolve_states,
        "digest string, place int, route array<int>",
    )
    chunks_with_states = chunks.join(state_pairs, ["digest", "place"])
    encoded = with_struct_fields(
        chunks_with_states,
        make_struct_udf(backtrace_chunks, "ids array<int>")(
            "text", *boundary_cols, "route"
        ),
    )
    return encoded.groupBy("digest").agg(
        F.expr("flatten(sort_array(collect_list(struct(place, ids))).ids) AS ids")
    )
