"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from gridframe.llm import decontamination, jobs, routing, wand
from gridframe.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import to_multiset, collect_multiset

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def runs(text, width):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


@pytest.mark.parametrize("block", [1, 4, 32])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(4)
    scores = rng.random((40, 300)) ** 6 * (
        rng.random((40, 300)) < rng.random((40, 1)) + 0.05
    )
    index = wand.BlockMaxIndex(*np.nonzero(scores), scores[scores > 0])
    for _ in range(60):
        terms, threshold = rng.permutation(40)[: rng.integers(1, 9)], rng.uniform(
            0.1, 1.8
        )
        totals = scores[terms].sum(axis=0)
        expected = {unit: totals[unit] for unit in np.flatnonzero(totals >= threshold)}
        assert dict(index.search(terms, threshold)) == pytest.approx(expected)


def test_job_matches_brute_force(spark, medium_dir):
    item_ngrams = {
        row.item_id: runs(row.question, 5)
        for row in jobs.read_benchmark(spark, medium_dir).collect()
    }
    result = collect_by_id(
        jobs.benchmark_leaks(spark, medium_dir).join(
            jobs.read_corpus(spark, medium_dir), "doc_id"
        )
    )
    for row in result.values():
        doc_ngrams = set(runs(row["text"], 5))
        starts = {
            item_id: [i for i, ngram in enumerate(ngrams) if ngram in doc_ngrams]
            for item_id, ngrams in item_ngrams.items()
        }
        covered = {
            item_id: {
                start + offset for start in starts[item_id] for offset in range(5)
            }
            for item_id in item_ngrams
        }
        assert row["item_ids"] == sorted(
            item_id
            for item_id in item_ngrams
            if 2 * len(covered[item_id]) >= len(item_ngrams[item_id]) + 4
        )
    assert 5 < sum(row["contaminated"] for row in result.values()) < 100


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 3000])
def test_detects_and_verifies_questions_and_answers_at_any_offset(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    question = generate_text(40, "question")
    answer = generate_text(10, "answer")
    essay = generate_text(900, "essay")
    short_question = "Which gas is the lightest?"
    short_answer = "hydrogen gas is"
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, short_question, short_answer),
    ]
    items += [
        (3, essay, None),
        (4, None, None),
        (5, "", "no"),
        (None, None, generate_text(9, "lost")),
    ]
    words = question.split()
    fragmented = " stop ".join(" ".join(words[i : i + 3]) for i in range(38))
    texts = [
        f"{question} {answer}",
        f"“{', '.join(words[:20]).upper()}”",
        answer,
        f"So: {short_question} {short_answer}",
    ]
    texts += [
        f"{generate_text(60_000, 0)} {essay}",
        generate_text(9, "lost"),
        "hydrogen gas is no",
        " ".join(words[:19]),
        fragmented,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(offset, offset)} {question}"
            for offset in range(80, 260, 7)
        ),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, texts), "item_id key"),
        make_df(spark, ITEMS_SCHEMA, items),
    )
    expected = [
        (0, 1, 1, 1),
        (1, 1, 0.5, 0),
        (2, 1, 0, 1),
        (3, 2, 1, 1),
        (4, 3, 1, 0),
        (5, None, 0, 1),
    ]
    expected += [(7, 1, 19 / 40, 0)]
    expected += [
        (doc_id, 1, 1, 0) for doc_id in range(9 + len(EDGE_CASE_TEXTS), len(texts))
    ]
    assert collect_multiset(leaks_df.drop("bm25")) == to_multiset(expected)
    assert set(collect_multiset(leaks_df.filter("doc_id NOT IN (1, 7)"), "bm25")) == {
        (1,)
    }


def test_sharded_index_finds_same_leaks_in_two_corpus_scans(spark, monkeypatch):
    questions = [
        *(generate_text(30, f"item {n}") for n in range(60)),
        "Define entropy.",
    ]
    texts = [
        f"{generate_text(150, n)} {questions[n if n % 3 else 0]}" for n in range(61)
    ] + ["define entropy", "clean", None]
    items_df = make_df(spark, ITEMS_SCHEMA, enumerate(questions))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_df(
        spark,
        "doc_id bigint, text string",
        [*enumerate(texts), (1, texts[1]), (None, texts[2])],
    )
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    monkeypatch.setattr(routing, "TASK_BYTES", 3000)
    result = collect_multiset(
        find_leaks(docs_df.mapInArrow(count_rows, docs_df.schema), items_df)
    )
    expected_leaks = [
        *((n, n if n % 3 else 0) for n in range(61)),
        (61, 60),
        (1, 1),
        (None, 2),
    ]
    assert result == to_multiset(
        (*leak, 1, 1, 0) for leak in expected_leaks
    ) and rows_read.value == 2 * (len(texts) + 2)


def test_routes_only_to_shards_where_a_passage_can_reach_threshold(spark):
    postings = make_df(
        spark,
        "term bigint, shard bigint, score double",
        [(1, 0, 0.6), (2, 0, 0.4), (2, 1, 0.9)],
    )
    terms = [
        (7, 10, 0, 1),
        (7, 10, 0, 2),
        (8, 10, 0, 1),
        (8, 10, 128, 2),
        (9, 10, 0, 3),
    ]
    terms = make_df(
        spark, "row bigint, bytes bigint, passage bigint, term bigint", terms
    )
    assert collect_multiset(routing.find_routes(terms, postings, 1)) == to_multiset(
        [(7, 10, 0)]
    )


def test_flags_long_match_or_half_overlap_regardless_of_item_length(spark):
    question_words = generate_text(59, "short").split()
    essay_words = generate_text(900, "essay").split()
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, " ".join(question_words), None), (2, None, " ".join(essay_words))],
    )

    def fragment(words):
        return " stop ".join(
            " ".join(words[i : i + 10]) for i in range(0, len(words), 10)
        )

    cases = [
        (" ".join(question_words[:29]), 29),
        (" ".join(essay_words[:449]), 449),
        (fragment(essay_words[:40]), 40),
    ]
    cases += [
        (fragment(question_words[:30]), 30),
        (fragment(question_words[:29]), 0),
        (fragment(essay_words[:30]), 0),
    ]
    for start in [*range(45, 65), 887]:
        cases += [
            (" ".join(essay_words[start : start + 13]), 13),
            (" ".join(essay_words[start : start + 12]), 0),
        ]
    texts = [
        f"{generate_text(100 + n, n)} {excerpt} {generate_text(20, -n - 1)}"
        for n, (excerpt, _) in enumerate(cases)
    ]
    result = collect_by_id(find_leaks(documents(spark, texts), items_df))
    leaked_word_counts = {
        n: round(59 * row["question_overlap"] + 900 * row["answer_overlap"])
        for n, row in result.items()
    }
    assert leaked_word_counts == {
        n: expected_count
        for n, (_, expected_count) in enumerate(cases)
        if expected_count
    }
    assert all(row["bm25"] > 0 for row in result.values())


def test_detects_short_and_cjk_items_and_requires_answer_for_short_question(spark):
    items = [
        (1, "Define entropy.", None),
        (2, "世界上最高的山是哪一座？", "珠峰"),
        (3, "What is it?", "a quokka"),
    ]
    texts = [
        "Task 4: define entropy",
        "问题：世界上最高的山是哪一座",
        "so what is it that you want",
        "What is it? A quokka.",
    ]
    texts += ["define the entropy", "世界上最长的河", "a quokka"]
    leaks_df = find_leaks(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items))
    assert collect_multiset(leaks_df) == to_multiset(
        [(0, 1, 1, 1, 0), (1, 2, 1, 1, 0), (3, 3, 1, 1, 1)]
    )


def test_ignores_instruction_shared_by_many_items(spark):
    instruction = generate_text(15, "instruction")
    duplicate_question = generate_text(30, "copied")
    items = [
        (n, f"{instruction} {generate_text(4 + n % 20, n)}", None) for n in range(300)
    ]
    items += [(n, duplicate_question, None) for n in range(300, 330)]
    texts = [
        f"{instruction} {generate_text(30, 'other')}",
        items[0][1],
        generate_text(23, 19),
        " ".join(duplicate_question.split()[:13]),
    ]
    leaks_df = find_leaks(documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items))
    assert collect_multiset(leaks_df, "doc_id", "item_id") == to_multiset(
        [(1, 0), (2, 19), *((3, n) for n in range(300, 330))]
    )


def test_scores_match_normalized_bm25(spark):
    texts = [
        f"{generate_text(6, 0)} {generate_text(6, 0)} {generate_text(8, 1)}",
        f"{generate_text(6, 0)} {generate_text(30, 2)}",
        generate_text(12, 3),
    ]
    term_freqs = [Counter(runs(text, 3)) for text in texts]
    passage = " ".join(texts[0].split()[:15])
    length_norm = 1.2 * (
        0.25
        + 0.75
        * term_freqs[0].total()
        * 3
        / sum(counts.total() for counts in term_freqs)
    )
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    weights = {
        t: math.log(1 + (3.5 - doc_freqs[t]) / (doc_freqs[t] + 0.5))
        * n
        / (n + length_norm)
        for t, n in term_freqs[0].items()
    }
    expected_score = sum(weights[term] for term in set(runs(passage, 3))) / sum(
        weights.values()
    )
    leak = find_leaks(
        documents(spark, [passage]), make_df(spark, ITEMS_SCHEMA, enumerate(texts))
    ).first()
    assert (leak.item_id, leak.bm25) == (0, pytest.approx(expected_score))


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [generate_text(20, 0), generate_text(20, 1), None]),
        "item_id bm25",
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, generate_text(20, 0))])
    assert collect_multiset(
        drop_contaminated(docs_df.union(docs_df), items_df)
    ) == collect_multiset(docs_df.filter("doc_id > 0"))
    assert collect_multiset(
        drop_contaminated(docs_df, items_df.limit(0))
    ) == collect_multiset(docs_df)
    assert drop_contaminated(docs_df.limit(0), items_df).isEmpty()
