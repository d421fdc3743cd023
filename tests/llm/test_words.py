from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm import frames
from gridframe.llm.words import Lines, TokenizedBatch
from tests.llm.corpus import collect_by_id, make_df, words_of

TEXTS = st.lists(
    st.none() | st.text("abé😀\x00 \n\t\r", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_and_line_splitting_matches_python_reference(texts):
    words = TokenizedBatch(pa.array(["sliced away", *texts], pa.string())[1:])
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(decoded_words))
        == len(set(words.hashes))
        == len(set(zip(decoded_words, words.hashes)))
    )

    lines = [
        (row, line)
        for row, text in enumerate(texts)
        for line in (text or "").split("\n")
        if words_of(line)
    ]
    assert Lines(words).duplicates().tolist() == [
        line in lines[:index] for index, line in enumerate(lines)
    ]


def test_hashes_depend_on_byte_and_word_order():
    words = TokenizedBatch(
        pa.array(
            ["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb", "a b c a b c b a"]
        )
    )
    assert words.hashes[0] != words.hashes[1]
    assert len(np.unique(words.windows(3)[0])) == 5


def test_slice_batches_bounds_size_and_preserves_all_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 0, 900, 900, 900)] + [None] * 40}
    )
    chunks = list(frames.slice_batches([batch], size=1000))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) <= 1000
        for chunk in chunks
    )
    assert max(map(len, chunks)) < 20


def test_replaces_invalid_utf8_bytes():
    # The bytes are deliberately corrupted for the test.
    batch = pa.record_batch(
        {"text": pa.array([b"a\xffb", b"", None]).view(pa.string())}
    )
    assert next(frames.slice_batches([batch]))["text"].to_pylist() == [
        "a\ufffdb",
        "",
        None,
    ]


def test_deduplicates_by_doc_id_with_and_without_broadcast(spark, monkeypatch):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (2, None, "z"),
        (2, None, "z"),
        (None, "c", "w"),
        (3, "d", None),
    ]
    documents = make_df(spark, "doc_id bigint, text string, row string", rows)
    expected = {1: ("b", "y"), 2: (None, "z"), 3: ("d", None)}
    for broadcast_threshold in (frames.BROADCAST_IDS, 0):
        monkeypatch.setattr(frames, "BROADCAST_IDS", broadcast_threshold)
        assert {
            doc_id: (row["text"], row["row"])
            for doc_id, row in collect_by_id(
                frames.deduplicate_by_doc_id(documents)
            ).items()
        } == expected
