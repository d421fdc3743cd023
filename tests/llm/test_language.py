from __future__ import annotations

import math
from collections import Counter

import pytest

from gridframe.llm import jobs, language
from gridframe.llm.language import fit_languages, identify_languages
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages; "bb" is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ne ru"),
    ("bb", "str ght sch ung"),
    ("bb", "да не ко ши"),
]


def make_training_df(spark, extra_rows=()):
    rows = [
        (generate_text(60, (syllables, n), syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in range(30)
    ]
    return make_df(spark, "text string, lang string", [*rows, *extra_rows])


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = (
        jobs.document_languages(spark, medium_dir)
        .join(jobs.read_corpus(spark, medium_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() < 0.05


def test_fits_separate_centroids_per_script_and_rejects_unknown_languages(spark):
    model = fit_languages(
        make_training_df(spark, [(None, "cc"), ("123", "dd"), ("words", None)] * 2),
        sample_size=40,
    )
    assert set(model.languages) == {"aa", "bb"}
    texts = [
        *(generate_text(200, "new", syllables) for _, syllables in LANGUAGE_SYLLABLES),
        generate_text(60_000, "long", LANGUAGE_SYLLABLES[0][1]).upper(),
    ]
    texts += ["καλημέρα κόσμε", None, "", "12 + 3 €"]
    result = collect_by_id(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "language cosine lang"),
            model,
        )
    )
    assert [result[n]["language"] for n in range(8)] == [
        "aa",
        "bb",
        "bb",
        "aa",
        "und",
        "und",
        "und",
        "und",
    ]
    # A single centroid halfway between two scripts could not exceed a cosine similarity of 0.71.
    assert min(result[n]["cosine"] for n in range(4)) > 0.8
    assert result[4]["rejected"] and result[4]["nearest_lang"] in ("aa", "bb")
    assert {(result[n]["nearest_lang"], result[n]["cosine"]) for n in (5, 6, 7)} == {
        ("und", 0)
    }
    assert result[0]["lang"] == "extra"


def test_breaks_ties_alphabetically(spark):
    model = fit_languages(
        make_df(
            spark,
            "text string, lang string",
            [("same text", "zz"), ("same text", "aa")] * 3,
        )
    )
    assert (
        identify_languages(documents(spark, ["same text"]), model).first().language
        == "aa"
    )


def test_handles_empty_training_data_and_empty_input(spark):
    model = fit_languages(make_training_df(spark).limit(0))
    assert (
        identify_languages(documents(spark, ["text"]), model).first().language == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_model_exceeding_max_centroids(spark):
    with pytest.raises(ValueError, match="exceed"):
        fit_languages(make_training_df(spark), max_centroids=7)


def test_cosine_similarity_matches_reference_tf_idf(spark):
    def count_ngrams(text):
        padded = f" {text}    ".encode()
        starts = [i for i in range(len(padded) - 3) if padded[i : i + 2] != b"  "]
        packed_ngrams = (
            int.from_bytes(padded[i : i + size], "little")
            for i in starts
            for size in (2, 3, 4)
        )
        return Counter(
            ngram * 2654435761 % 2**32 >> 32 - language.FEATURE_HASH_BITS
            for ngram in packed_ngrams
        )

    def normalize(weights):
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_freqs[ngram]))
            for ngram in count_ngrams(text)
        }
        return normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rows = make_training_df(spark).collect()
    vector_sums = {"aa": Counter(), "bb": Counter()}
    doc_freqs = Counter(ngram for row in rows for ngram in count_ngrams(row.text))
    for row in rows:
        vector_sums[row.lang].update(vectorize(row.text))
    centroids = {lang: normalize(total) for lang, total in vector_sums.items()}
    texts = [
        f"{generate_text(n, n, LANGUAGE_SYLLABLES[0][1])} {generate_text(9 - n, n, LANGUAGE_SYLLABLES[1 + n % 2][1])}"
        for n in range(1, 9)
    ]
    result = collect_by_id(
        identify_languages(
            documents(spark, texts), fit_languages(make_training_df(spark), centroids=1)
        )
    )
    for doc_id, vector in enumerate(map(vectorize, texts)):
        cosine, lang = max(
            (sum(vector[g] * centroid.get(g, 0) for g in vector), lang)
            for lang, centroid in centroids.items()
        )
        assert (result[doc_id]["nearest_lang"], result[doc_id]["cosine"]) == (
            lang,
            pytest.approx(cosine, abs=1e-5),
        )
