from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm import exchange, jobs, perplexity, settling, word_blocks
from gridframe.llm.perplexity import fit_class_model, score_texts
from gridframe.llm.words import TokenizedBatch
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.tables import to_multiset, collect_multiset

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "hears", "likes"],
]


def random_sentence(rng: random.Random) -> str:
    return " ".join(rng.choice(WORD_CLASSES[class_id]) for class_id in (0, 1, 2, 0, 1))


def test_job_matches_reference_sql_and_outperforms_unigram_baseline(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(perplexity, "HEAD_WORDS", 10_000)
    result_df = jobs.document_perplexities(spark, medium_dir)
    scores = result_df.toPandas()
    held_out_ids = [
        doc_id for doc_id in scores.doc_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = run_reference_sql(
        "unigram_scores", medium_dir, held_out_ids=pa.table({"doc_id": held_out_ids})
    )
    assert_same_rows(result_df.select(expected.column_names), expected)
    held_out = scores[scores.held_out]
    assert list(held_out.doc_id) == held_out_ids
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.05


def test_exchange_recovers_word_classes_and_probabilities_sum_to_one(spark):
    rng = random.Random(7)
    texts = [random_sentence(rng) for _ in range(400)] + ["rare words", None]
    model = fit_class_model(documents(spark, texts), word_classes=3)
    class_by_word = dict(zip(model.head, model.classes[:10]))
    groups = {
        frozenset(
            class_by_word[word]
            for word in TokenizedBatch(pa.array(class_words)).hashes.view(np.int64)
        )
        for class_words in WORD_CLASSES
    }
    assert groups == {frozenset([class_id]) for class_id in range(3)}

    # Sum over all vocabulary words, the unknown token and the end-of-text token.
    classes = [*model.classes, 3, 4]
    weights = np.append(model.head_counts, [0, model.texts]) + 1
    assert (10 ** model.log_steps[:, classes] * weights).sum(axis=1) == pytest.approx(1)

    eval_texts = [
        "THE cat sees a dog",
        "dog a sees cat the",
        *EDGE_CASE_TEXTS,
        "the cat sees " * 50_000,
    ]
    result = collect_by_id(
        score_texts(
            with_conflicting_columns(
                documents(spark, eval_texts), "row score tail word"
            ),
            model,
        )
    )
    assert (
        result[0]["base_score"] == pytest.approx(result[1]["base_score"])
        and result[0]["score"] > result[1]["score"] + 5
    )
    assert result[2] | {"doc_id": 3} == result[3] and (
        result[2]["n_tokens"],
        result[2]["n_known"],
    ) == (1, 1)
    assert all(
        np.isfinite(row["score"]) and row["score"] < 0 < row["perplexity"]
        for row in result.values()
    )


def test_move_gain_matches_log_likelihood_change():
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 9, 600)
    classes = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    membership = np.eye(4)[classes[1:]]
    assignments = (np.vstack([target, membership]) for target in np.eye(4))
    likelihoods = [
        exchange.log_likelihood(assignment.T @ bigrams @ assignment)
        for assignment in assignments
    ]
    context_counts = (
        bigrams[0, 1:] @ membership,
        bigrams[1:, 0] @ membership,
        bigrams[0, 0],
    )
    assert (
        np.ptp(
            likelihoods
            - exchange._compute_likelihood_gains(
                membership.T @ bigrams[1:, 1:] @ membership, *context_counts
            )
        )
        < 1e-9
    )


def test_rare_word_order_affects_score_in_head_and_tail_vocabulary(spark, monkeypatch):
    # Generate enough synthetic nouns and verbs that those seen once fall outside the 8,192 most frequent words.
    texts = [f"the noun{n} will verb{n} it" for n in [*range(4200), *range(4300)]]
    eval_df = documents(
        spark, ["the noun4250 will verb4250 it", "the verb4250 will noun4250 it"]
    )
    scores = []
    for head_words in (perplexity.HEAD_WORDS, 2):
        monkeypatch.setattr(perplexity, "HEAD_WORDS", head_words)
        result = collect_by_id(
            score_texts(eval_df, fit_class_model(documents(spark, texts)))
        )
        scores.append([result[0]["score"], result[1]["score"]])
        assert result[0]["score"] > result[1]["score"] + 2
    assert scores[0] == pytest.approx(scores[1])


def test_scores_use_final_class_assignments(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "SEED_WORDS", 5)
    monkeypatch.setattr(perplexity, "HEAD_WORDS", 7)
    rng = random.Random(7)
    texts = [random_sentence(rng) for _ in range(200)] + ["very very rare words", ""]
    model = fit_class_model(documents(spark, texts), word_classes=3)
    vocabulary = collect_by_id(model.vocabulary, "word")
    bigram_counts = np.zeros((5, 5))
    classes, counts = (
        np.array([row[name] for row in vocabulary.values()])
        for name in ("word_class", "count")
    )
    assert classes.max() < 3 and counts.sum() == 1004
    weights = np.append(counts, [0, len(texts)]) + 1
    assert (10 ** model.log_steps[:, [*classes, 3, 4]] * weights).sum(
        axis=1
    ) == pytest.approx(1)

    result = collect_by_id(score_texts(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        rows = [
            vocabulary[word]
            for word in TokenizedBatch(pa.array([text])).hashes.view(np.int64)
        ]
        path = [4, *(row["word_class"] for row in rows), 4]
        np.add.at(bigram_counts, (path[:-1], path[1:]), 1)
        emissions = np.log10(
            [*(row["count"] + 1 for row in rows), len(texts) + 1]
        ).sum()
        assert result[doc_id]["score"] == pytest.approx(
            emissions + model.log_steps[path[:-1], path[1:]].sum()
        )
    assert model.log_steps == pytest.approx(
        perplexity._compute_log_transitions(
            bigram_counts, np.bincount(classes, minlength=5)
        )
    )


def path_log_likelihood(path, num_classes):
    bigram_counts = np.bincount(
        np.roll(path, 1) * num_classes + path, minlength=num_classes * num_classes
    )
    return exchange.log_likelihood(bigram_counts.reshape(num_classes, num_classes))


@pytest.mark.parametrize(
    ("steps", "rare_classes"), [([0], [4] * 21), ([1, 2], [0, 1, 2] * 7)]
)
def test_scheduled_words_move_to_most_likely_class(steps, rare_classes):
    tokens = np.append(np.random.default_rng(5).integers(0, 29, 900), 29).astype(
        np.uint32
    )
    classes = np.array([*range(4), *range(4), *rare_classes, 5])
    moves = {}
    assignment_row = {
        "words": np.arange(29).tobytes(),
        "classes": classes[:-1].astype(np.uint16).tobytes(),
        "bucket": 0,
    }
    rows = [
        assignment_row | {"tokens": None, "block": 0},
        {"tokens": tokens.tobytes(), "block": 0},
    ]
    for step in steps:
        context_counts, totals = settling.count_contacts(
            6, step, word_blocks.TokenBlock([pa.RecordBatch.from_pylist(rows)])
        )
        moves.update(
            zip(
                *settling.find_best_moves(
                    2 * totals["pairs"][0].reshape(6, 6),
                    [pa.record_batch(context_counts)] * 2,
                )
            )
        )

    def find_best_class(word):
        return np.argmax(
            [
                path_log_likelihood(
                    np.where(tokens == word, target, classes[tokens]), 6
                )
                for target in range(4)
            ]
        )

    scheduled_words = range(8 if steps == [0] else 0, 29)
    assert moves == {
        word: find_best_class(word)
        for word in scheduled_words
        if find_best_class(word) != classes[word]
    }


def test_exchange_converges_to_local_optimum_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(perplexity, "SEED_WORDS", 3)
    rng = random.Random(8)
    texts = [random_sentence(rng) for _ in range(200)]
    model = fit_class_model(
        documents(spark, texts).coalesce(1), word_classes=3, tolerance=0, passes=0
    )
    assert model.likelihoods[-1] == model.likelihoods[-3] == max(model.likelihoods)
    tokenized = TokenizedBatch(pa.array(texts))
    tokens = np.insert(tokenized.hashes.view(np.int64), tokenized.offsets[1:], 0)
    class_by_word = {0: 4} | dict(zip(model.head, model.classes))
    path = np.array([class_by_word[token] for token in tokens])
    assert path_log_likelihood(path, 5) / len(path) == pytest.approx(
        model.likelihoods[-1]
    )
    candidate_paths = (
        np.where(tokens == word, target, path)
        for word in model.head
        for target in range(3)
    )
    assert max(
        path_log_likelihood(candidate, 5) for candidate in candidate_paths
    ) == path_log_likelihood(path, 5)

    monkeypatch.setattr(word_blocks, "BUCKET_BYTES", 150)
    repartitioned_model = fit_class_model(
        documents(spark, texts).repartition(7), word_classes=3, tolerance=0, passes=0
    )
    assert collect_multiset(repartitioned_model.vocabulary) == collect_multiset(
        model.vocabulary
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    texts = [f"{first} {second}" for first in "abcd" for second in "abcd"]
    model, reversed_model = (
        fit_class_model(documents(spark, rows), word_classes=2, passes=2)
        for rows in (texts, texts[::-1])
    )
    assert collect_multiset(model.vocabulary) == collect_multiset(
        reversed_model.vocabulary
    ) and np.array_equal(model.log_steps, reversed_model.log_steps)


def test_handles_empty_inputs_and_duplicate_or_null_ids(spark):
    model = fit_class_model(documents(spark, []), passes=1)
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "c")]
    )
    result_df = score_texts(docs_df, model)
    assert collect_multiset(
        result_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == to_multiset([(1, 3, 0, 0)] * 2 + [(None, 2, 0, 0)])
    assert score_texts(docs_df.limit(0), model).isEmpty()
