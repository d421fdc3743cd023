from __future__ import annotations

import os
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from gridframe.llm import jobs
from gridframe.llm.encoding import (
    DEFAULT_MODEL,
    TransferMatrix,
    find_best_states,
    decode,
    encode,
    load_model,
)
from gridframe.llm.pieces import PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model containing `<unk>` followed by the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("decimals", [15, 0], ids=["distinct", "ties"])
def test_find_best_states_matches_brute_force(decimals):
    rng = np.random.default_rng(0)
    for num_matrices in range(1, 8):
        sizes = rng.integers(1, 4, num_matrices + 1)
        matrices = [
            rng.normal(size=shape).round(decimals) for shape in zip(sizes, sizes[1:])
        ]
        paths = sorted(product(*map(range, sizes)), key=lambda path: path[::-1])
        best_path = max(
            paths,
            key=lambda path: sum(
                matrix[a, b] for matrix, a, b in zip(matrices, path, path[1:])
            ),
        )
        assert find_best_states(
            [TransferMatrix(matrix, np.indices(matrix.shape)[0]) for matrix in matrices]
        ) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [16, 61, 32_768])
def test_token_ids_match_sentencepiece_for_any_chunk_size(spark, library, chunk_chars):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a" * 333,
        "=" * 70 + " " * 75 + "x",
        "internationalisation" * 9,
        generate_text(150, 0),
    ] * 2
    fragments = [
        "the",
        "ing",
        "tion",
        " ",
        "  ",
        "\n",
        "é",
        "漢",
        "😀",
        "𓀀",
        "1",
        "▁",
        "<s>",
        "--",
        "a",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(60)]
    model = load_model()
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts), "ids digest place"),
        model,
        chunk_chars,
    )
    result = collect_by_id(encoded_df.withColumn("back", decode("ids", model)))
    for doc_id, text in enumerate(texts):
        assert result[doc_id]["ids"] == library.encode(text or "")
        assert (result[doc_id]["back"], result[doc_id]["digest"]) == (
            (text or "").replace("▁", " "),
            "extra",
        )


def test_unigram_encoding_follows_viterbi_path(spark):
    rng = random.Random(6)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    model_proto = build_unigram_model(
        {piece: -rng.uniform(2, 5) for piece in [*pieces, "▁", "▁a", "▁bc"]}
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("abc ?", [9, 9, 9, 1, 1], k=rng.randrange(120)))
        for _ in range(50)
    ] + [" " * 40]
    result = collect_by_id(
        encode(documents(spark, texts), PieceModel(model_proto), chunk_chars=7)
    )
    for doc_id, text in enumerate(texts):
        ids = result[doc_id]["ids"]
        expected = processor.encode(text)
        # Permutations of the same pieces have equal scores, so ignore order.
        assert sorted(ids) == sorted(expected) and processor.decode(
            ids
        ) == processor.decode(expected)


@pytest.mark.parametrize("chunk_chars", [3, 11])
def test_unigram_tie_breaking_matches_sentencepiece_for_any_chunk_size(
    spark, chunk_chars
):
    rng = random.Random(7)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    # Integer scores produce frequent ties and sum without rounding error. "d" occurs only inside longer pieces.
    model_proto = build_unigram_model(
        {
            piece: -rng.randint(2, 4)
            for piece in [*pieces, "▁", "▁a", "▁bc", "ad", "dbc"]
        }
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("abcd ?", [9, 9, 9, 1, 1, 1], k=rng.randrange(120)))
        for _ in range(80)
    ]
    texts += ["a" * size for size in range(30, 40)]
    result = collect_by_id(
        encode(documents(spark, texts), PieceModel(model_proto), chunk_chars)
    )
    assert [result[doc_id]["ids"] for doc_id in range(len(texts))] == processor.encode(
        texts
    )


def test_decode_matches_sentencepiece_on_non_canonical_ids(spark, library):
    id_sequences = [
        [1, 415, 2],
        [0, 415],
        [229, 415],
        [28705, 28705, 415],
        [35, 415],
        [198, 172],
    ]
    df = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        enumerate([*id_sequences, None, [32_000], [-1], [None], []]),
    )
    result = collect_by_id(df.withColumn("text", decode("ids", load_model())))
    assert [result[n]["text"] for n in sorted(result)] == [
        *library.decode(id_sequences),
        None,
        None,
        None,
        None,
        "",
    ]


def test_job_encodes_and_round_trips_all_documents(spark, medium_dir, library):
    result = collect_by_id(
        jobs.encoded_documents(spark, medium_dir).join(
            jobs.read_corpus(spark, medium_dir), "doc_id"
        )
    )
    assert all(
        row["round_trip"] and row["ids"] == library.encode(row["text"])
        for row in result.values()
    )


def test_handles_large_duplicates_with_null_ids_and_empty_input(spark, library):
    text = generate_text(100_000, "giant") + "x" * 100_000 + "漢字" * 100_000
    model = load_model()
    docs_df = make_df(spark, "doc_id bigint, text string", [(None, text)] * 2)
    assert (
        encode(docs_df, model).toArrow()["ids"].to_pylist()
        == [library.encode(text)] * 2
    )
    assert encode(docs_df.limit(0), model).isEmpty()


def test_rejects_unsupported_model_and_undersized_chunks(spark):
    with pytest.raises(ValueError, match="Unsupported"):
        PieceModel(build_unigram_model({"a▁b": -1.0}))
    with pytest.raises(ValueError, match="longest piece"):
        encode(documents(spark, []), load_model(), chunk_chars=4)
