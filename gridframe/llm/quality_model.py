"""A quality classifier using a factorisation machine (Rendle, 2010) over word, structural and metadata features.

Each feature has a weight and a low-dimensional factor vector, and pairwise interactions are the dot products of those
vectors. The sum over all pairs equals half the difference between the squared sum and the sum of squares, so scoring
a text is linear in its number of features.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
    hash_sample,
    map_groups,
    make_struct_udf,
    with_struct_fields,
)
from gridframe.llm.words import Lines, TokenizedBatch, ascii_mask, mix_hash
from gridframe.session import release_staged, stage_and_count

WORD_FEATURES, OTHER_FEATURES = 1 << 14, 1 << 14
EXAMPLES_PER_SHARD = 2500
BATCH_SIZE = 32
LEARNING_RATE = 0.05
L2_PENALTY = 0.001


@dataclass(frozen=True)
class QualityModel:
    """Fitted ``parameters`` (one row per feature: weight, then factors) and the ``metadata`` SQL expressions."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_size: int = 20_000,
    num_factors: int = 8,
    epochs: int = 4,
) -> QualityModel:
    """Train on at most ``sample_size`` rows of ``labels`` (``doc_id``, ``label``), ignoring labels other than 0 and 1.

    ``metadata`` lists SQL expressions over the documents, each used as a categorical feature with null as its own
    category. Each epoch runs AdaGrad on the shards of the sample in parallel and averages their parameters. A document
    with both labels yields one example per label. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "label").filter("label IN (0, 1)")
    sampled_labels = F.broadcast(hash_sample(valid_labels, sample_size))
    labelled_df = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("tags")
    ).join(sampled_labels, "doc_id")
    vectorise = make_struct_udf(
        _extract_feature_lists, "features array<int>, values array<float>"
    )
    examples = labelled_df.select(
        "label",
        F.xxhash64("text", "doc_id").alias("draw"),
        vectorise("text", "tags").alias("x"),
    )
    examples, num_examples = stage_and_count(
        examples.select("label", "draw", "x.*"), "examples"
    )

    parameters = np.zeros((WORD_FEATURES + OTHER_FEATURES, 1 + num_factors), np.float32)
    if num_examples:
        parameters[:, 1:] = np.random.default_rng(0).normal(
            0, 0.01, (len(parameters), num_factors)
        )
        sharded_df = examples.withColumn(
            "shard",
            F.pmod(
                "draw", F.lit(-(-min(num_examples, sample_size) // EXAMPLES_PER_SHARD))
            ),
        )
        for _ in range(epochs):
            trained_df = map_groups(
                sharded_df,
                "shard",
                partial(_train_shard, parameters),
                "parameters array<float>",
            )
            shard_parameters = from_list_array(trained_df.toArrow()["parameters"])[
                0
            ].reshape(-1, *parameters.shape)
            parameters = shard_parameters.mean(axis=0, dtype=np.float64).astype(
                np.float32
            )
    release_staged(examples)
    return QualityModel(parameters, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

    Null text is treated as empty, and texts are never truncated. Rows are scored independently, so duplicates are
    retained and get the same score. Empty input produces empty output.
    """

    def score(texts: pa.Array, tags: pa.Array) -> Columns:
        return {"score": predict(model.parameters, *_features(texts, tags))[0]}

    return with_struct_fields(
        documents,
        make_struct_udf(score, "score double")("text", _hash_metadata(model.metadata)),
    )


def predict(
    parameters: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probability and the weighted sum of factor vectors for each sparse vector."""
    terms = parameters.take(features, axis=0) * values[:, None]
    sums = segment_sums(terms, offsets)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets
    )
    logits = sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares)
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2), sums[:, 1:]


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    ).cast("array<bigint>")


def _compute_structural_features(
    words: TokenizedBatch, distinct_word_counts: np.ndarray
) -> np.ndarray:
    """Bin each text's statistics into small integers, using a log scale for sizes and a square-root scale for ratios."""
    lines = Lines(words)
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(np.diff(lines.offsets), 1)
    total_word_length = np.maximum(
        segment_sums(words.ends - words.starts, words.offsets), 1
    )
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "".join(sorted(set(string.punctuation) - set(".,"))),
    )
    ratios = [
        segment_sums(ascii_mask(words.data, chars), words.text_offsets)
        / total_word_length
        for chars in char_classes
    ]
    ratios += [
        distinct_word_counts / word_count,
        segment_sums(words.repeated(3), words.offsets) / word_count,
    ]
    ratios += [segment_sums(lines.duplicates(), lines.offsets) / line_count]
    sizes = [
        words.counts,
        word_count / line_count,
        (total_word_length / word_count) ** 2,
        np.zeros(len(word_count)),
    ]
    return np.column_stack(
        [*(8 * np.sqrt(ratios)), *(2 * np.log2(np.add(sizes, 1)))]
    ).astype(np.int64)


def _features(
    texts: pa.Array, tags: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse vectors of L2-normalised hashed word features plus one-hot structural bins and metadata tags."""
    words = TokenizedBatch(texts)
    num_features = WORD_FEATURES + OTHER_FEATURES
    flat_indices, counts = value_counts(
        counts_to_segment_ids(words.counts) * num_features
        + (words.hashes % WORD_FEATURES).view(np.int64)
    )
    rows = flat_indices // num_features
    bins = _compute_structural_features(words, np.bincount(rows, minlength=len(texts)))
    categories = np.column_stack(
        [
            bins * 64 + np.arange(bins.shape[1]),
            from_list_array(tags)[0].reshape(len(texts), -1),
        ]
    )
    category_indices = (
        np.arange(len(texts))[:, None] * num_features
        + WORD_FEATURES
        + (mix_hash(categories) % OTHER_FEATURES).view(np.int64)
    )
    values = np.append(
        np.sqrt(counts / words.counts[rows]), np.ones(category_indices.size)
    ).astype(np.float32)
    flat_indices = np.append(flat_indices, category_indices)
    order = np.argsort(flat_indices, kind="stable")
    return (
        flat_indices[order] % num_features,
        values[order],
        np.searchsorted(flat_indices[order], np.arange(len(texts) + 1) * num_features),
    )


def _extract_feature_lists(texts: pa.Array, tags: pa.Array) -> Columns:
    features, values, offsets = _features(texts, tags)
    return {
        "features": to_list_array(features, offsets),
        "values": to_list_array(values, offsets),
    }


def _train_shard(
    start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run one AdaGrad epoch on the logistic loss. Small shards are cycled to match a full shard's step count."""
    examples = pa.Table.from_batches(batches).sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    parameters = start.copy()
    squared_grad_sums = np.full_like(start, 0.01)
    batch_starts = range(0, len(examples), BATCH_SIZE)
    for batch_start in islice(
        cycle(batch_starts), max(len(batch_starts), EXAMPLES_PER_SHARD // BATCH_SIZE)
    ):
        batch = examples.slice(batch_start, BATCH_SIZE)
        (features, offsets), values = (
            from_list_array(batch["features"]),
            from_list_array(batch["values"])[0],
        )
        probabilities, factor_sums = predict(parameters, features, values, offsets)
        rows = counts_to_segment_ids(np.diff(offsets))
        weight_grads = (
            (probabilities - batch["label"].to_numpy())[rows] * values / BATCH_SIZE
        )
        grad_columns = [
            weight_grads,
            *(
                weight_grads
                * (factor_sums[rows] - parameters[features, 1:] * values[:, None]).T
            ),
        ]
        active_features, inverse = np.unique(features, return_inverse=True)
        gradient = (
            np.column_stack([np.bincount(inverse, column) for column in grad_columns])
            + L2_PENALTY * parameters[active_features]
        )
        squared_grad_sums[active_features] += gradient**2
        parameters[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        )
    yield {"parameters": [parameters.ravel()]}
