from __future__ import annotations

from itertools import groupby

import pytest

from gridframe.llm import linking, recurrence, substrings
from gridframe.llm.substrings import RepeatSettings, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_df,
    find_similar_pairs,
    component_labels,
    generate_text,
    shingle_set,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup(texts):
    """Return the words left in each text after removing repeated substrings and near-duplicate paragraphs."""
    removed_positions, paragraphs, seen = [set() for _ in texts], [], set()
    for doc_id, text in enumerate(texts):
        words, start = words_of(text, lower=True), 0
        for pos in range(len(words) - 49):
            if (window := tuple(words[pos : pos + 50])) in seen:
                removed_positions[doc_id].update(range(pos, pos + 50))
            seen.add(window)
        for line in (text or "").split("\n"):
            span = range(start, start + len(words_of(line)))
            start = start + len(words_of(line))
            paragraphs += [(doc_id, span, shingle_set(line, 5))] if span else []
    component_ids = component_labels(
        len(paragraphs),
        find_similar_pairs([shingles for _, _, shingles in paragraphs], 80),
    )
    for (doc_id, is_duplicate), run in groupby(
        range(len(paragraphs)), lambda n: (paragraphs[n][0], component_ids[n] != n)
    ):
        positions = [pos for index in run for pos in paragraphs[index][1]]
        removed_positions[doc_id].update(
            positions if is_duplicate and len(positions) >= 50 else ()
        )
    return [
        [word for pos, word in enumerate(words_of(text)) if pos not in removed]
        for text, removed in zip(texts, removed_positions)
    ]


@pytest.mark.parametrize(
    ("block_load", "fan_out", "band"),
    [(linking.BLOCK_LOAD, recurrence.MAX_FAN_OUT, 1000), (3000, 2, 5)],
)
def test_removals_match_brute_force_across_block_fan_out_and_band_limits(
    spark, monkeypatch, block_load, fan_out, band
):
    monkeypatch.setattr(substrings, "CROWDED_BAND", band)
    monkeypatch.setattr(linking, "BLOCK_LOAD", block_load)
    monkeypatch.setattr(recurrence, "MAX_FAN_OUT", fan_out)
    passage = generate_text(70, "passage")
    short_lines = "\n".join(generate_text(9, ("verse", line)) for line in range(7))
    texts = [
        f"{generate_text(30, n)}\n{mutate_text(generate_text(110, 'notice'), n % 6, n)}\n{generate_text(60, -n - 1)}"
        for n in range(70)
    ]
    texts += [
        f"é{generate_text(n, ('a', n))} {' '.join(passage.split()[n:])} {generate_text(80, ('b', n))}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text(20, ('c', n))}\n{short_lines.upper() if n else short_lines}"
        for n in range(3)
    ]
    texts += [
        generate_text(12_000, "long"),
        mutate_text(generate_text(12_000, "long"), 900, 1),
        "again " * 80,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [
        words_of(actual[doc_id]["text"]) for doc_id in range(len(texts))
    ] == brute_force_dedup(texts)
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert row["removed_words"] == len(words_of(text)) - len(words_of(row["text"]))
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_templated_lines_do_not_produce_quadratic_candidate_pairs(spark, monkeypatch):
    def make_footer(n):
        return f"{generate_text(20, 'template')} by user{n % 1999} on day{n % 31} at {n % 1439} hours"

    def link_components_spy(sets, threshold):
        bucket_sizes = sets.selectExpr("explode(keys)").groupBy("col").count()
        pair_counts.append(
            bucket_sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return linking.link_components(sets, threshold)

    pair_counts = []
    notice = generate_text(110, "notice")
    monkeypatch.setattr(substrings, "link_components", link_components_spy)
    texts = [
        *map(make_footer, range(8000)),
        notice,
        notice.replace(notice.split()[55], "changed", 1),
    ]
    modified_df = remove_repeats(documents(spark, texts)).filter("removed_words > 0")
    assert [(row.doc_id, row.text) for row in modified_df.collect()] == [(8001, "")]
    assert pair_counts[0] < 10 * len(texts)


def test_removes_adjacent_near_duplicates_when_combined_length_reaches_minimum(spark):
    lines = [
        generate_text(size, ("line", n))
        for n, size in enumerate([40, 40, 40, 2, 10, 9])
    ]
    a, b, c = (f"{line.rpartition(' ')[0]} changed" for line in lines[:3])
    title, ten_words, nine_words = lines[3:]
    unchanged_texts = [
        "\n".join(lines),
        f"{a}\nsomething new\n{c}",
        f"{b}\n{nine_words}",
    ]
    texts = [
        *unchanged_texts,
        f"x\n{a}\n{b}\n\n{c}\ny",
        f"{c}\n{title}\n{a}",
        f"{a}\n{ten_words}\nz\n{b}",
    ]
    actual = collect_by_id(remove_repeats(documents(spark, texts)))
    deduplicated_texts = [actual[doc_id]["text"] for doc_id in range(len(texts))]
    assert deduplicated_texts == [*unchanged_texts, "x\ny", "", f"z\n{b}"]
    assert [words_of(text) for text in deduplicated_texts] == brute_force_dedup(texts)


def test_preserves_layout_and_extra_columns_and_drops_null_or_duplicate_ids(spark):
    shared = generate_text(50, "shared")
    short = generate_text(49, "short")
    c = generate_text(30, "c")
    e = generate_text(30, "e")
    texts = [
        shared,
        f"a\n{shared}\nb",
        f"{c} {shared} d",
        f"{e} {shared}\nf",
        shared,
        f"g\n{short}",
        f"h\n{short}",
    ]
    df = make_df(
        spark,
        "doc_id bigint, text string",
        [*enumerate(texts), (0, shared), (None, shared)],
    )
    actual = collect_by_id(
        remove_repeats(
            with_conflicting_columns(df, "slots starts removed_words removed_spans")
        )
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        shared,
        "a\nb",
        f"{c} d",
        f"{e}\nf",
        "",
        *texts[5:],
    ]
    assert (actual[2]["removed_words"], actual[2]["slots"], actual[2]["starts"]) == (
        50,
        "extra",
        "extra",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.95, 1.0])
def test_band_count_is_minimal_for_target_recall(threshold):
    settings = RepeatSettings(threshold=threshold)
    band_miss_prob = 1 - threshold**settings.band_rows
    assert (
        band_miss_prob**settings.bands
        <= 1 - settings.recall
        < band_miss_prob ** (settings.bands - 1)
    )
