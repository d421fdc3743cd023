from __future__ import annotations

from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm import jobs, quality_model
from gridframe.llm.crf import UNKNOWN_LABEL, ChainCrf
from gridframe.llm.quality_model import fit_quality, predict, score_quality
from gridframe.llm.quality_rules import (
    PRIOR_LABELLER,
    fit_line_labeller,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 6, 6, 7, 12])
    features = rng.normal(size=(12, 4))

    def brute_force_decode(scores):
        def sequence_score(labels):
            return (
                scores[range(len(labels)), labels].sum()
                + crf.transitions[labels[:-1], labels[1:]].sum()
            )

        return max(map(list, product(range(3), repeat=len(scores))), key=sequence_score)

    expected = [
        label
        for emissions in np.split(features @ crf.weights, offsets[1:-1])
        for label in brute_force_decode(emissions)
    ]
    assert crf.decode(features, offsets).tolist() == expected


def test_training_on_partial_labels_learns_features_and_transitions():
    rng = np.random.default_rng(1)
    offsets = np.arange(0, 4001, 20)
    true_labels = np.cumsum(rng.random(4000) < 0.08) % 2
    features = np.column_stack(
        [np.ones(4000), true_labels - 0.5 + rng.normal(0, 0.6, 4000)]
    )
    partial_labels = np.where(rng.random(4000) < 0.5, true_labels, UNKNOWN_LABEL)
    crf = ChainCrf(np.zeros((2, 2)), np.zeros((2, 2))).fit(
        features, partial_labels, offsets
    )
    unlabelled = partial_labels == UNKNOWN_LABEL
    assert ((features[:, 1] > 0) == true_labels)[unlabelled].mean() < 0.83
    assert (crf.decode(features, offsets) == true_labels)[unlabelled].mean() > 0.88


def test_metrics_match_reference_sql_on_sample_and_edge_case_texts(
    spark, medium_dir, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b a b a",
        "A b c a b c",
        "x\n \n \nx\nx ",
        "<é>|#",
        "go on now " * 9 + generate_text(27, 0),
    ]
    edge_case_df = documents(spark, edge_cases).selectExpr("-1 - doc_id", "text")
    jobs.read_corpus(spark, medium_dir).select("doc_id", "text").union(
        edge_case_df
    ).toPandas().to_parquet(tmp_path / "documents.parquet")
    expected = run_reference_sql("length_and_repetition", str(tmp_path))
    actual = jobs.quality_verdicts(spark, str(tmp_path))
    assert_same_rows(actual.select(expected.column_names), expected)
    assert actual.where("kept AND base_failed").isEmpty()
    labelled = (
        actual.where("NOT base_failed")
        .join(jobs.read_corpus(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (labelled.kept == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.95


def test_metrics_match_python_reference(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row.text for row in jobs.read_corpus(spark, small_dir).collect()),
    ]
    for row in collect_by_id(
        evaluate_quality(documents(spark, texts), PRIOR_LABELLER)
    ).values():
        words = words_of(row["text"])
        lines = list(filter(words_of, (row["text"] or "").split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": sum(map("".join(words).count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
        }
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("trained", [False, True])
def test_flags_boilerplate_lines_and_filters_by_content_share(
    spark, medium_dir, trained
):
    labeller = fit_line_labeller(
        jobs.read_corpus(spark, medium_dir)
        if trained
        else documents(spark, EDGE_CASE_TEXTS[:3])
    )
    assert trained != np.array_equal(labeller.weights, PRIOR_LABELLER.weights)
    menu = "Home | News | Shop | Help | Log in"
    footer = "Copyright 2020. All rights reserved."
    texts = [
        f"{menu}\n\n{generate_text(40, 1)}.\n{generate_text(2, 2)}\n{generate_text(40, 3)}.\n{footer}",
        f"{generate_text(60, 4).replace(' ', ' | ')}\n{generate_text(20, 5)}.",
        generate_text(80, 6).upper(),
        generate_text(80, 7),
        "\n".join(f"{generate_text(12, ('line', n))}." for n in range(8000)),
    ]
    banner = f"We use cookies {generate_text(23, 8)} and accept our terms."
    texts += [
        f"{generate_text(90, 9)}.\n{generate_text(150, 10)} cookies {generate_text(150, 11)}.\n{banner}"
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "kept n_words _fields meta.url"
    )
    actual = collect_by_id(evaluate_quality(df, labeller))
    assert (
        actual[5]["boilerplate_lines"] == [2]
        and actual[5]["_fields"] == actual[5]["meta.url"] == "extra"
    )
    assert actual[0]["boilerplate_lines"] == [0, 4] and actual[0][
        "content_share"
    ] == pytest.approx(82 / 97)
    assert [actual[n]["kept"] for n in range(5)] == [True, False, False, True, True]
    filtered_df = filter_by_quality(df.union(df), labeller)
    assert filtered_df.columns == df.columns and filtered_df.count() == 8
    assert evaluate_quality(df.limit(0), labeller).isEmpty()


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(2)
    parameters = rng.normal(0, 0.4, (30, 5))
    features = rng.permutation(30)[:9]
    values = rng.random(9)
    terms = [(parameters[feature], value) for feature, value in zip(features, values)]
    margin = sum(row[0] * x for row, x in terms)
    margin += sum(a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(terms, 2))
    assert predict(parameters, features, values, np.array([0, 9]))[0] == pytest.approx(
        [1 / (1 + np.exp(-margin))]
    )


def test_batch_scores_match_per_document_pairwise_sums(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(size, size)}.\n{generate_text(3, 0).upper()} 12"
            for size in range(0, 60, 5)
        ),
    ]
    shape = quality_model.WORD_FEATURES + quality_model.OTHER_FEATURES, 4
    parameters = np.random.default_rng(3).normal(0, 0.2, shape)
    actual = collect_by_id(
        score_quality(
            documents(spark, texts), quality_model.QualityModel(parameters, ())
        )
    )
    for doc_id, text in enumerate(texts):
        single_doc_batch = pa.array([text], pa.string()), pa.array(
            [[]], pa.list_(pa.int64())
        )
        terms = [
            parameters[feature] * value
            for feature, value in zip(*quality_model._features(*single_doc_batch)[:2])
        ]
        margin = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        assert actual[doc_id]["score"] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_predicts_quality_labels_of_held_out_documents(spark, medium_dir):
    labels = jobs.read_corpus(spark, medium_dir, "labels")
    held_out = (
        jobs.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85


def test_learns_word_metadata_interaction_across_shards(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "EXAMPLES_PER_SHARD", 1000)
    cases = [
        ("recipe", "food", 1),
        ("recipe", None, 0),
        ("theorem", "food", 0),
        ("theorem", None, 1),
    ]
    df = make_df(
        spark,
        "doc_id bigint, text string, site string, label int",
        ((n, *cases[n % 4]) for n in range(3000)),
    )
    scored_df = score_quality(df, fit_quality(df, df, metadata=["site"]))
    assert scored_df.where("int(score >= 0.5) != label").isEmpty()


def test_scores_edge_case_rows_and_returns_neutral_score_without_labels(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 0)]
    df = with_conflicting_columns(documents(spark, texts), "score tags label")
    labels = make_df(
        spark,
        "doc_id bigint, label int",
        [(0, 0), (0, 0), (1, 0), (7, 1), (2, None), (None, 1), (3, 5)],
    )
    actual = collect_by_id(score_quality(df, fit_quality(df, labels)))
    assert actual[0]["score"] == actual[1]["score"] < 0.5 < actual[7]["score"] <= 1
    untrained_model = fit_quality(df, labels.limit(0))
    assert {row.score for row in score_quality(df, untrained_model).collect()} == {0.5}
    assert score_quality(df.limit(0), untrained_model).isEmpty()
