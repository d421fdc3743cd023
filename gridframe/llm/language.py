"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector over hashed byte n-grams of its lowercased words. Each
language has several centroids, fitted with spherical k-means, to cover multiple scripts or styles. The centroid with
the highest cosine similarity determines the language. The prediction is rejected if the text lies outside the radius
estimated from that language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    from_list_array,
    counts_to_segment_ids,
    segment_sums,
    value_counts,
    to_list_array,
)
from gridframe.llm.frames import (
    Columns,
    hash_to_unit_interval,
    map_groups,
    map_slices,
    oversampling_fraction,
    make_struct_udf,
    with_struct_fields,
)
from gridframe.llm.words import encode_utf8

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
FEATURE_HASH_BITS = 15
# Widens the radius, since texts much longer or shorter than the training sample lie slightly farther from centroids.
COSINE_SLACK = 0.8

_NUM_FEATURES = 1 << FEATURE_HASH_BITS
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
# Knuth's constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``idf`` weights and ``centroids`` (one per column), each with a language and maximum cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray


def fit_languages(
    documents: DataFrame,
    centroids: int = 4,
    sample_size: int = 1000,
    coverage: float = 0.99,
    max_centroids: int = 1024,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted on at most
    ``sample_size`` distinct texts, and its radius is derived from the ``coverage`` quantile of their distances. The
    model is sent to every task and takes 128 kB per centroid, so exceeding ``max_centroids`` in total raises
    ``ValueError``. Increase the limit to support more languages.
    """
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("text", "lang")
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_centroids + 1)
        .collect()
    )
    if len(lang_counts) * centroids > max_centroids:
        raise ValueError(
            f"{len(lang_counts)} languages of {centroids} centroids exceed the limit of {max_centroids}."
        )
    idf = _compute_idf(labelled)

    def vectorize(batch: pa.RecordBatch) -> Columns:
        features, weights, offsets = _compute_tfidf_vectors(batch["text"], idf)
        columns = {
            "features": to_list_array(features, offsets),
            "weights": to_list_array(weights, offsets),
        }
        return columns | {"lang": batch["lang"], "draw": batch["draw"]}

    def fit_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches).sort_by("draw")[:sample_size]
        means, cosines = _spherical_k_means(
            from_list_array(table["features"])[0],
            *from_list_array(table["weights"]),
            centroids,
        )
        radius = 1 - COSINE_SLACK * np.quantile(cosines, 1 - coverage, method="lower")
        yield {
            "lang": [table["lang"][0].as_py()] * len(means),
            "mean": list(means),
            "radius": [radius] * len(means),
        }

    fraction_entries = (
        F.lit(value)
        for lang, num_texts in lang_counts
        for value in (lang, oversampling_fraction(sample_size, num_texts))
    )
    sample_fraction = F.create_map(*fraction_entries).cast("map<string, double>")[
        F.col("lang")
    ]
    sample = (
        labelled.withColumn("draw", hash_to_unit_interval("text"))
        .filter(F.col("draw") <= sample_fraction)
        .distinct()
    )
    schema = "features array<int>, weights array<float>, lang string, draw double"
    vectors = map_slices(sample, partial(map, vectorize), schema)
    fitted = map_groups(
        vectors, "lang", fit_centroids, "lang string, mean array<float>, radius float"
    ).toArrow()
    fitted = fitted.sort_by("lang")
    means = from_list_array(fitted["mean"])[0].reshape(-1, _NUM_FEATURES)
    return LanguageModel(
        idf, means.T.copy(), fitted["lang"].to_numpy(), fitted["radius"].to_numpy()
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its ``cosine`` similarity, ``rejected`` and ``language`` ("und" if rejected) to each row.

    Null texts, texts without letters, and all texts if the model is empty are rejected with nearest language "und"
    and cosine 0. Ties are broken alphabetically by language. The added columns replace columns of the same name.
    Texts are scored independently and never truncated. Duplicate rows are preserved, and empty input yields an
    empty result.
    """

    def predict(texts: pa.Array, has_letter: pa.Array) -> Columns:
        similarities = _cosine_similarities(
            *_compute_tfidf_vectors(texts, model.idf), model.centroids
        )
        similarities = np.column_stack([similarities, np.zeros(len(texts), np.float32)])
        nearest_idx = np.where(
            has_letter.fill_null(False), similarities.argmax(axis=1), -1
        )
        cosines = similarities[np.arange(len(texts)), nearest_idx]
        nearest_langs = np.append(model.languages, UNDETERMINED)[nearest_idx]
        rejected = 1 - cosines > np.append(model.radii, 0)[nearest_idx] + 1e-6
        predictions = np.where(rejected, UNDETERMINED, nearest_langs)
        return {
            "nearest_lang": nearest_langs,
            "cosine": cosines.clip(0, 1),
            "rejected": rejected,
            "language": predictions,
        }

    predict_udf = make_struct_udf(
        predict, "nearest_lang string, cosine double, rejected boolean, language string"
    )
    return with_struct_fields(
        documents, predict_udf("text", F.col("text").rlike(r"\p{L}"))
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, their counts and the per-text offsets."""
    max_order = max(ORDERS)
    data, text_offsets = encode_utf8(
        pc.utf8_lower(texts), before=" ", after=" " * max_order
    )
    four_grams = np.ndarray(
        len(data),
        "<u4",
        data.tobytes().translate(_LETTERS_ONLY_TABLE) + bytes(3),
        strides=1,
    )
    # Keep only n-grams with a letter in their first two bytes. This also stops them from crossing text boundaries.
    is_valid = four_grams & 0xFFFF != 0x2020
    is_valid[text_offsets[1:] - 1] = False
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_HASH_BITS,
        np.diff(text_offsets),
    )[is_valid]
    four_grams = four_grams[is_valid]
    flat_indices = [
        row_bits
        | (four_grams & ((1 << 8 * order) - 1)) * _HASH_MULTIPLIER
        >> (32 - FEATURE_HASH_BITS)
        for order in ORDERS
    ]
    flat_indices, counts = value_counts(np.concatenate(flat_indices))
    offsets = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_HASH_BITS
    )
    return (flat_indices % _NUM_FEATURES).view(np.int32), counts, offsets


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, offsets = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return (
        features,
        weights
        / np.repeat(np.sqrt(segment_sums(weights**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _cosine_similarities(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    return np.stack(
        [weights[span] @ centroids.take(features[span], axis=0) for span in spans]
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies. An extra trailing feature holds the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs += np.append(
                np.bincount(_count_ngrams(batch["text"])[0], minlength=_NUM_FEATURES),
                len(batch),
            )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_slices(
        labelled.select("text"), count_doc_freqs, "feature int, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), _NUM_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _spherical_k_means(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` unit-length centroids and each vector's cosine similarity to its nearest one."""
    row_ids = counts_to_segment_ids(np.diff(offsets))
    labels = np.arange(len(offsets) - 1) % num_clusters
    prev_score = -np.inf
    while True:
        sums = np.bincount(
            labels[row_ids] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        ).reshape(num_clusters, -1)
        sums = sums[np.unique(labels)]
        means = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
        similarities = _cosine_similarities(features, weights, offsets, means.T.copy())
        labels = similarities.argmax(axis=1)
        cosines = similarities.max(axis=1)
        if cosines.mean() <= prev_score + 1e-4:
            return means, cosines
        prev_score = cosines.mean()
