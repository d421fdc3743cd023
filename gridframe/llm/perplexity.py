"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

A text is tokenised into words (ASCII lower-cased) followed by an end token, whose class is also the start context.
Exchange clustering reassigns words to classes until the likelihood converges. Out-of-vocabulary (OOV) words are treated
as one extra word with count 0, distributed across the classes in proportion to their number of words.
Emissions use add-one smoothing and transitions use Witten-Bell smoothing, so the next-token probabilities after any
word sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    lookup_indices,
    segment_sums,
    to_list_array,
    unpack_binary,
)
from gridframe.llm.exchange import (
    NUM_FIXED_CLASSES,
    BIGRAM_COUNTS_SCHEMA,
    count_bigrams,
    run_exchange_clustering,
)
from gridframe.llm.frames import Columns, freeing_shuffles, map_slices
from gridframe.llm.settling import refine_clustering
from gridframe.llm.word_blocks import (
    BLOCK_VOCAB_SCHEMA,
    TokenBlock,
    IndexedCorpus,
    index_corpus,
    reclassified,
    hash_words,
)
from gridframe.session import scratch_scope, stage

HEAD_WORDS = 1 << 18
SEED_WORDS = 8192
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. ``vocabulary`` holds the ``count`` and ``word_class`` of every ``word`` hash.

    All other fields are bounded in size. The most frequent words are also kept in memory as ``head``, ``head_counts``
    and ``classes``. ``log_steps[a, b]`` is the log10 probability of class b following class a, minus the log10 of b's
    emission denominator. Its last two classes represent OOV words and the end token. ``likelihoods`` is the convergence
    history of the clustering, in nats per token up to an additive constant.
    """

    vocabulary: DataFrame
    head: np.ndarray
    head_counts: np.ndarray
    classes: np.ndarray
    log_steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    likelihoods: list[float]


def fit_class_model(
    documents: DataFrame,
    word_classes: int = 32,
    tolerance: float = 0.01,
    passes: int = 8,
) -> ClassModel:
    """Count the unigrams and bigrams in the ``text`` column, treating null as empty, and cluster all words.

    Exchange clustering runs until a full pass over the vocabulary lowers training perplexity by at most the fraction
    ``tolerance``. It is initialised by clustering the ``SEED_WORDS`` most frequent words in a few cheap ``passes``.
    Frequency ties are broken by word hash and class ties by lowest class id, so the result is independent of row
    order. Duplicate rows are counted each time, texts are never truncated, and other columns are ignored.
    Empty input produces a model with an empty vocabulary.
    """
    if not tolerance >= 0:
        raise ValueError("The tolerance must not be negative.")
    size = word_classes + NUM_FIXED_CLASSES
    outer_context = copy_context()
    with scratch_scope(), freeing_shuffles(documents.sparkSession):
        corpus, counts = index_corpus(documents)
        seed_words = _get_most_frequent_words(counts, SEED_WORDS)["word"].to_numpy()
        corpus, pairs, likelihoods = refine_clustering(
            _seed_word_classes(corpus, seed_words, word_classes, passes),
            size,
            tolerance,
        )
        vocabulary = outer_context.run(
            stage,
            counts.join(corpus.word_classes().hint("shuffle_hash"), "word"),
            "vocabulary",
        )

    top_words = _get_most_frequent_words(vocabulary, HEAD_WORDS)
    head_arrays = [
        top_words[name].to_numpy() for name in ("word", "count", "word_class")
    ]
    class_sizes = np.zeros(size, np.int64)
    for word_class, num_words in vocabulary.groupBy("word_class").count().collect():
        class_sizes[word_class] = num_words
    num_texts = int(pairs[:, -1].sum())
    totals = num_texts, int(pairs.sum()), int(class_sizes.sum()) + (num_texts > 0)
    return ClassModel(
        vocabulary,
        *head_arrays,
        _compute_log_transitions(pairs, class_sizes),
        *totals,
        likelihoods,
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score`` for each row.

    ``score`` is the log10 probability of the text, and ``base_score`` is the same under an add-one unigram model. A
    null text is scored as just the end token. Rows are scored independently, even if they share an id, and other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    log_transitions = model.log_steps
    num_texts = model.texts
    size = len(model.log_steps)

    def add_transition_scores(batch: pa.RecordBatch) -> Columns:
        left, right = _extract_class_bigrams(batch, size)
        transition_scores = segment_sums(
            log_transitions[left, right],
            counts_to_offsets(batch["n_words"].to_numpy() + 1),
        )
        return {
            name: batch[name] for name in ("doc_id", "n_words", "known", "logs")
        } | {"steps": transition_scores}

    word_stats_df = _lookup_words(
        documents, model.vocabulary, model.head, model.head_counts, model.classes, size
    )
    schema = "doc_id bigint, n_words bigint, known bigint, logs double, steps double"
    log_counts_expr = f"logs + log10({num_texts + 1})"
    return map_slices(
        word_stats_df, partial(map, add_transition_scores), schema
    ).selectExpr(
        "doc_id",
        "n_words + 1 AS n_tokens",
        f"known + {int(num_texts > 0)} AS n_known",
        f"{log_counts_expr} + steps AS score",
        "pow(10, -score / n_tokens) AS perplexity",
        f"{log_counts_expr} - n_tokens * log10({model.tokens + model.distinct_tokens + 1}) AS base_score",
    )


def _get_most_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    return words.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _seed_word_classes(
    corpus: IndexedCorpus, seed_words: np.ndarray, word_classes: int, passes: int
) -> IndexedCorpus:
    """Assign initial classes to ``seed_words``, given in descending count order. All other words share one class."""
    # Sort by hash to spread frequent and rare words evenly across shards.
    ranks = np.argsort(seed_words)
    words = seed_words[ranks]

    def count_block_bigrams(block: TokenBlock) -> Iterator[Columns]:
        seed_indices = lookup_indices(words, block.words).astype(np.int64)
        symbols = np.append(
            np.where(seed_indices < 0, len(words), seed_indices), len(words) + 1
        )[block.tokens]
        bigram_counts = count_bigrams(
            np.roll(symbols, 1), symbols, len(words) + NUM_FIXED_CLASSES
        )
        yield {
            **bigram_counts,
            "block": np.full(len(bigram_counts["shard"]), block.number),
        }

    partial_counts = corpus.map_blocks(
        count_block_bigrams, f"{BIGRAM_COUNTS_SCHEMA}, block bigint"
    )
    classes = run_exchange_clustering(
        partial_counts,
        np.append(ranks % word_classes, word_classes + np.arange(NUM_FIXED_CLASSES)),
        passes,
    )
    classify = partial(
        reclassified, words, classes[:-NUM_FIXED_CLASSES], others=word_classes
    )
    return replace(
        corpus,
        parcels=stage(
            map_slices(corpus.parcels, partial(map, classify), BLOCK_VOCAB_SCHEMA),
            "parcels",
        ),
    )


def _lookup_words(
    documents: DataFrame,
    vocabulary: DataFrame,
    head_words: np.ndarray,
    counts: np.ndarray,
    classes: np.ndarray,
    size: int,
) -> DataFrame:
    """Return each text's in-vocabulary word count (``known``), sum of log counts (``logs``) and word classes.

    Frequent words are looked up map-side. The rest, none of which can be a hot key, are joined to the vocabulary and
    returned in ``tail_classes``, each encoded as ``position * size + class``.
    """
    log_counts = np.log10(np.append(counts, 0) + 1)
    classes = np.append(classes, size - NUM_FIXED_CLASSES).astype(
        np.min_scalar_type(size)
    )

    def lookup_head_words(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = hash_words(batch["text"])
        head_indices = lookup_indices(head_words, hashes)
        token_classes = classes[head_indices]
        tail_positions = np.flatnonzero(head_indices < 0)
        tail_sizes = segment_sums(head_indices < 0, offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "head_known": np.diff(offsets) - tail_sizes,
            "head_logs": segment_sums(log_counts[head_indices], offsets),
            "head_classes": [
                token_classes[start:end].tobytes()
                for start, end in zip(offsets[:-1], offsets[1:])
            ],
            "word": to_list_array(
                hashes[tail_positions], counts_to_offsets(tail_sizes)
            ),
            "place": to_list_array(
                tail_positions - np.repeat(offsets[:-1], tail_sizes),
                counts_to_offsets(tail_sizes),
            ),
        }

    schema = (
        "doc_id bigint, n_words bigint, head_known bigint, head_logs double, head_classes binary, "
        "word array<bigint>, place array<bigint>"
    )
    head_df = map_slices(
        documents.select("text", "doc_id"),
        partial(map, lookup_head_words),
        schema,
        _SLICE_BYTES,
    )
    head_df = stage(
        head_df.withColumn("row", F.monotonically_increasing_id()), "head-scores"
    )
    tail_df = (
        head_df.select("row", F.inline(F.arrays_zip("word", "place")))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS tail_known"),
            F.expr("sum(log10(count + 1)) AS tail_logs"),
            F.expr(f"collect_list(place * {size} + word_class) AS tail_classes"),
        )
    )
    total_exprs = (
        "head_known + nvl(tail_known, 0) AS known",
        "head_logs + nvl(tail_logs, 0) AS logs",
    )
    return head_df.join(tail_df, "row", "left").selectExpr(
        "head_classes", "tail_classes", "doc_id", "n_words", *total_exprs
    )


def _extract_class_bigrams(
    batch: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current class for each token in a batch of :func:`_lookup_words` output."""
    classes = unpack_binary(batch["head_classes"], np.min_scalar_type(size)).astype(
        np.int64
    )
    offsets, (encoded_tail, tail_offsets) = counts_to_offsets(
        batch["n_words"].to_numpy()
    ), from_list_array(batch["tail_classes"])
    classes[np.repeat(offsets[:-1], np.diff(tail_offsets)) + encoded_tail // size] = (
        encoded_tail % size
    )
    return _extract_bigrams(classes, offsets, size - 1)


def _extract_bigrams(
    symbols: np.ndarray, offsets: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current symbol for each token, using ``end`` at text boundaries."""
    return np.insert(symbols, offsets[:-1], end), np.insert(symbols, offsets[1:], end)


def _compute_log_transitions(pairs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute ``ClassModel.log_steps`` from the class bigram counts and the number of words in each class."""
    unclustered_one_hot, end_one_hot = np.eye(len(pairs))[-NUM_FIXED_CLASSES:]
    oov_weights = (
        class_sizes / class_sizes.sum() if class_sizes.any() else unclustered_one_hot
    )
    class_sizes = class_sizes + oov_weights + end_one_hot
    transitions = _witten_bell_transitions(pairs, class_sizes > 0) / np.maximum(
        pairs.sum(axis=0) + class_sizes, 1
    )
    transitions[:, -NUM_FIXED_CLASSES] = transitions @ oov_weights
    transitions[-NUM_FIXED_CLASSES] = oov_weights @ transitions
    return np.log10(transitions)


def _witten_bell_transitions(pairs: np.ndarray, is_nonempty: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: classes with more distinct successors give more weight to the unigram backoff."""
    unigram_counts = pairs.sum(axis=0) + is_nonempty
    num_successors = np.maximum((pairs > 0).sum(axis=1, keepdims=True), 1)
    smoothed = (pairs + num_successors * unigram_counts / unigram_counts.sum()) / (
        pairs.sum(axis=1, keepdims=True) + num_successors
    )
    return np.where(is_nonempty, smoothed, 1)
