from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridframe.llm.parentheses import BalancedParenthesesTree
from gridframe.llm.trie import build_prefix_trie, with_end_digests
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.tables import to_multiset, collect_multiset

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


@pytest.mark.parametrize(
    ("size", "descent"),
    [(1, 0), (4, 1), (5, 0), (300, 1), (2000, 0.5), (2000, 0.6), (999, 0.2)],
)
def test_balanced_parentheses_tree_matches_stack_reference(size, descent):
    rng = random.Random(size)
    bits = [True]
    stack = [0]
    close_positions = {}
    parents = {}
    while stack:
        is_open = len(parents) + 1 < size and (
            len(stack) == 1 or rng.random() < descent
        )
        if is_open:
            parents[len(bits)] = stack[-1]
            stack.append(len(bits))
        else:
            close_positions[stack.pop()] = len(bits)
        bits.append(is_open)
    tree = BalancedParenthesesTree(np.array(bits))
    nodes = np.flatnonzero(bits)
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in nodes]
    assert tree.enclose(nodes[1:]).tolist() == list(parents.values())
    assert tree.rank(nodes).tolist() == list(range(size))
    assert tree.leaf_rank(nodes).tolist() == [
        0,
        *np.cumsum([close_positions[node] == node + 1 for node in nodes[:-1]]),
    ]


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        n_leaves = sum(other not in parents for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
        )
        yield *stats, n_leaves, saved_tokens, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


@pytest.mark.parametrize("shard_bytes", [1, 700, 1 << 20])
def test_trie_matches_reference_for_any_shard_size(spark, shard_bytes):
    # Synthetic turns. The last two differ only in the boundary between role and text.
    rng = random.Random(2)
    sample_turns = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "é😀"),
        ("a", ":b"),
        ("a:", "b"),
    ]
    ids = rng.sample(range(-500, 1500), 400)
    conversations = {
        conv_id: rng.choices(sample_turns, [9, 3, 1, 1, 1], k=rng.randint(0, 6))
        for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[:140], sample_turns[:3])
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows),
        make_df(spark, "conv_id bigint", zip(ids)),
        shard_bytes=shard_bytes,
    )
    assert collect_multiset(
        with_end_digests(trie), *STAT_COLUMNS, "ends_sha256"
    ) == to_multiset(reference_trie(conversations))
    id_chunks = [row.conv_ids for row in trie.ends.collect()]
    assert (
        sorted(sum(id_chunks, [])) == sorted(ids)
        and max(map(len, id_chunks)) <= shard_bytes // 64 + 1
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    # Synthetic turns.
    long_text = "y" * 200_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "", None),
        (3, 1, "user", f"{long_text}z"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (4, 0, "user", "aa"),
        (4, 0, "user", "bb"),
        (5, 7, "user", "bb"),
        (5, 7, "user", "aa"),
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "step path tokens depth meta.url"
    )
    assert collect_multiset(
        build_prefix_trie(turns).nodes, *STAT_COLUMNS
    ) == to_multiset(
        [
            (1, 0, None, 5, 2, 3, 200_004),
            (1, 1, 1, 3, 2, 2, 200_000),
            (1, 2, 1, 2, 1, 1, 200_000),
        ]
        + [
            (2, 3, 1, 1, 0, 1, 0),
            (3, 2, 1, 1, 0, 1, 0),
            (4, 1, 1, 2, 1, 1, 4),
            (4, 2, 4, 2, 0, 1, 2),
        ]
    )
    assert with_end_digests(build_prefix_trie(turns.limit(0))).isEmpty()


def test_deep_conversations_with_custom_token_count(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        ((conv_id, n, "user", str(n)) for conv_id in range(3) for n in range(5000)),
    )
    nodes = build_prefix_trie(turns, tokens=F.lit(10), shard_bytes=1).nodes
    assert collect_multiset(
        nodes.filter("depth > 0"), "depth", "n_convs", "n_leaves", "saved_tokens"
    ) == to_multiset((depth, 3, 1, 20 * (5001 - depth)) for depth in range(1, 5001))
