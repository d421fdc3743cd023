"""Build a prefix trie over conversations and compute the tokens saved by processing each shared prefix only once.

Each conversation is represented as a *path* of turn digests, so the text is never shuffled. Paths are sorted and split
into shards of bounded size, regardless of how many share a prefix or are duplicates. Each task encodes its shard's trie
as balanced parentheses and derives subtree aggregates from ranks and prefix sums. Only nodes on a shard's two *spines*
(the prefixes of its first and last paths) can also appear in another shard. Those are merged; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    to_list_array,
    unpack_binary,
)
from gridframe.llm.frames import SLICE_BYTES, Columns, map_slices
from gridframe.llm.parentheses import BalancedParenthesesTree
from gridframe.session import stage

DIGEST_BYTES = 16
SPINE_SALT_BUCKETS = 256
DIGESTS_PER_BATCH = 10_000

_ADDITIVE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_BIGINT_COLUMNS = (
    "shard",
    "node",
    "parent",
    "conv_id",
    "depth",
    "parent_conv_id",
    "tokens",
    *_ADDITIVE_COLUMNS,
)
_SHARD_NODES_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _BIGINT_COLUMNS),
        "ends array<bigint>",
        "prefix binary",
    ]
)


class PrefixTrie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``depth`` and the minimum ``conv_id`` of the conversations with that prefix.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (conversations with the prefix),
    ``n_children``, ``n_leaves`` (leaves in the subtree), ``saved_tokens`` (``tokens * (n_convs - 1)`` summed over the
    subtree) and ``tokens`` (the token count of the prefix's last turn). ``ends`` lists the conversations that end at a
    node as ``conv_ids``. It has one row per node and shard, each holding a sorted, non-overlapping range of ids.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_bytes: int = SLICE_BYTES,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` is a turn's token count and must depend only on its role and text; it defaults to the number of code
    points. Every ``conv_id`` in ``conversations`` is also included; those with no turns belong only to the root.

    A null ``turn`` sorts first. Ties on the turn number are broken by digest, so identical conversations always get the
    same path, and duplicate rows count as repeated turns. A null role or text is treated as empty, and rows with a null
    id are dropped. Texts of any length are compared in full, using SHA-256 truncated to 128 bits. A conversation's
    digests must fit in a single row. Empty input produces no nodes, not even a root. Other columns are ignored.
    """
    sort_keys = "path", "conv_id"
    paths = _build_digest_paths(
        turns, conversations, F.length("text") if tokens is None else tokens
    )
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_paths = sorted_paths.withColumn("place", F.monotonically_increasing_id())
    shard_nodes = stage(
        map_slices(
            sorted_paths,
            partial(map, _build_shard_nodes),
            _SHARD_NODES_SCHEMA,
            shard_bytes,
        ),
        "trie-shards",
    )
    local_nodes = shard_nodes.filter("prefix IS NULL")
    spines = stage(
        _compute_spine_partials(shard_nodes.filter("prefix IS NOT NULL")), "spines"
    )

    sum_aggs = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    owner_aggs = F.max("shard").alias("shard"), F.max_by("parent", "shard").alias(
        "parent"
    )
    merged_spines = spines.groupBy("conv_id", "depth", "tokens").agg(
        *sum_aggs, *owner_aggs
    )
    # Join each child to its own shard's copy of the parent so that the root does not become a hot key.
    parents = spines.selectExpr("shard", "node AS parent", "conv_id AS merged_parent")
    nodes = (
        local_nodes.unionByName(merged_spines, allowMissingColumns=True)
        .join(parents, ["shard", "parent"], "left")
        .selectExpr(
            "conv_id",
            "depth",
            "coalesce(merged_parent, parent_conv_id) AS parent_conv_id",
            *_ADDITIVE_COLUMNS,
            "tokens",
        )
    )
    ends = (
        local_nodes.unionByName(spines)
        .filter("size(ends) > 0")
        .selectExpr("conv_id", "depth", "ends AS conv_ids")
    )
    return PrefixTrie(nodes, ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

    Chunks of ids are serialised in parallel. SHA-256 cannot be parallelised, so each node's chunks are then streamed
    through it in order and never need to be in memory all at once.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_rows in groupby(rows, key=lambda row: row[1:]):
            digest = hashlib.sha256(next(node_rows)[0])
            for id_chunk, *_ in node_rows:
                digest.update(b"," + id_chunk)
            yield *node_key, digest.hexdigest()

    def iter_digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digest_rows = iter_digests(batches)
        while rows := list(islice(digest_rows, DIGESTS_PER_BATCH)):
            yield dict(zip(("conv_id", "depth", "ends_sha256"), map(list, zip(*rows))))

    key_cols = ["conv_id", "depth"]
    id_chunks = trie.ends.selectExpr(
        "binary(array_join(conv_ids, ',')) AS listed", *key_cols, "conv_ids[0] AS first"
    )
    sorted_chunks = (
        id_chunks.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "first")
        .drop("first")
    )
    digests = map_slices(
        sorted_chunks,
        iter_digest_batches,
        "conv_id bigint, depth bigint, ends_sha256 string",
    )
    return trie.nodes.join(digests, key_cols, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_digest_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's ``path`` (its turn digests concatenated in order) and per-turn ``tokens``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
            1,
            2 * DIGEST_BYTES,
        )
    )
    step = F.struct(
        "turn",
        digest.alias("digest"),
        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    path_expr = (
        "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path"
    )
    return (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr(path_expr, "bigint(conv_id) AS conv_id", "steps.tokens AS tokens")
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length, in turns, of the longest common prefix (LCP) of each path and the previous one."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        digests[concat_ranges(offsets[:-2], lcp)]
        != digests[concat_ranges(offsets[1:-1], lcp)]
    ).any(axis=1)
    np.minimum.at(
        lcp, counts_to_segment_ids(lcp)[is_mismatch], concat_ranges(0, lcp)[is_mismatch]
    )
    return np.append(0, lcp)


def _prefix_digests(path: bytes) -> list[bytes]:
    """Return a digest of every prefix of a path, from the empty prefix to the full path."""
    hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
    digests = [hasher.digest()]
    for start in range(0, len(path), DIGEST_BYTES):
        hasher.update(path[start : start + DIGEST_BYTES])
        digests.append(hasher.digest())
    return digests


def _build_shard_nodes(shard: pa.RecordBatch) -> Columns:
    """Build the local trie of one shard of sorted paths, in preorder. Only spine nodes have a non-null ``prefix``."""
    conv_ids, (tokens, offsets) = shard["conv_id"].to_numpy(), from_list_array(
        shard["tokens"]
    )
    lengths = np.diff(offsets)
    lcp = _common_prefix_lengths(
        unpack_binary(shard["path"], np.uint64).reshape(-1, 2), offsets
    )
    # A path opens a parenthesis per turn not shared with the previous path and closes one per turn not shared with the next.
    open_counts = lengths - lcp
    close_counts = lengths - np.append(lcp[1:], 0)
    run_lengths = np.concatenate(
        [[1, 0], np.column_stack([open_counts, close_counts]).ravel(), [0, 1]]
    )
    is_open = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    tree = BalancedParenthesesTree(is_open)
    open_positions = np.flatnonzero(is_open)

    close_positions = tree.find_close(open_positions)
    depths = tree.depth(open_positions)
    subtree_ends = tree.rank(close_positions)
    parents = tree.rank(tree.enclose(open_positions[1:]))
    terminal_offsets = counts_to_offsets(
        np.bincount(np.cumsum(open_counts), minlength=len(open_positions))
    )
    conv_starts = terminal_offsets[:-1]
    conv_ends = terminal_offsets[subtree_ends]
    node_tokens = np.append(0, tokens[concat_ranges(offsets[:-1] + lcp, open_counts)])
    cumulative_savings = counts_to_offsets((conv_ends - conv_starts - 1) * node_tokens)
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([conv_starts, conv_ends]).ravel()
    )[::2]

    prefixes = np.full(len(open_positions), None)
    prefixes[conv_starts == 0] = np.array(
        _prefix_digests(shard["path"][0].as_py()), object
    )
    prefixes[conv_ends == len(conv_ids)] = np.array(
        _prefix_digests(shard["path"][-1].as_py()), object
    )
    return {
        "shard": np.full(len(open_positions), shard["place"][0].as_py()),
        "node": np.arange(len(open_positions)),
        "parent": np.append(-1, parents),
        "conv_id": min_conv_ids,
        "depth": depths,
        "parent_conv_id": pa.array(
            np.append(0, min_conv_ids[parents]), mask=depths == 0
        ),
        "tokens": node_tokens,
        "n_convs": conv_ends - conv_starts,
        "n_children": np.bincount(parents, minlength=len(open_positions)),
        "n_leaves": tree.leaf_rank(close_positions) - tree.leaf_rank(open_positions),
        "saved_tokens": cumulative_savings[subtree_ends] - cumulative_savings[:-1],
        "ends": to_list_array(conv_ids, terminal_offsets),
        "prefix": prefixes,
    }


def _compute_spine_partials(spines: DataFrame) -> DataFrame:
    """Return the spine nodes with their final ``conv_id`` and partial aggregates that can be summed across shards.

    A node is owned by the last shard that contains it. Its copies in earlier shards are *replicas*: all of a replica's
    conversations count towards the savings, and it counts as neither a child nor a leaf. A shard's replicas form a
    single chain from the root, so the correction to each subtree is a running sum up that chain.
    """
    salted = spines.withColumn(
        "salt", F.pmod(F.hash("shard"), F.lit(SPINE_SALT_BUCKETS))
    )
    prefix_owners = salted.groupBy("prefix").agg(
        F.min("conv_id").alias("smallest"),
        F.max("shard").alias("owner"),
        F.collect_set("salt").alias("salts"),
    )
    joined = salted.join(
        prefix_owners.withColumn("salt", F.explode("salts")).drop("salts"),
        ["prefix", "salt"],
    )
    bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("depth"))
    is_replica = F.col("shard") < F.col("owner")

    def sum_over_replicas(value: Column) -> Column:
        return F.when(
            is_replica, F.sum(F.when(is_replica, value)).over(bottom_up_window)
        ).otherwise(0)

    adjusted_columns = {
        "conv_id": F.col("smallest"),
        "n_children": F.col("n_children")
        - (sum_over_replicas(F.lit(1)) > 1).cast("int"),
        "n_leaves": F.col("n_leaves")
        - sum_over_replicas((F.col("n_children") == 0).cast("int")),
        "saved_tokens": F.col("saved_tokens") + sum_over_replicas(F.col("tokens")),
    }
    return joined.withColumns(adjusted_columns).select(*spines.columns)
