"""Convert reply trees to formatted conversations with a loss mask, using only DataFrame operations.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Message text is escaped by inserting one backslash
into every ``<|``, including pairs already separated by backslashes. The escaping is reversible, prevents the text
from containing a control token, and leaves everything else unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.session import stage, stage_and_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Decoding strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
_UTF32_BYTES, _UTF32_MARK = 4, codecs.BOM_UTF32_BE


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no control tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows to trees where each row replies to the previous one.

    All rows are preserved. Null turns sort last, and ties are broken by role, then text. Empty input gives an empty
    result.
    """
    sort_cols = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    numbered = turns.withColumn(
        "message_id",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols)),
    )
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as conversations, one row per path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``tree_id``, ``leaf_id``, ``rank``, ``score`` (the path mean; ties go to the lower leaf id),
    ``text`` and ``loss_spans``: the zero-based start and length, in code points, of each ``trained_role`` message.

    A null role or text is treated as empty, a null or NaN score as 0, and a null ``tree_id`` as a separate tree. A
    message with a null or missing parent is a root. Messages with a null id or a cycle among their ancestors are
    excluded. Rows are deduplicated by id, keeping the highest score. Only selected paths are collected into one row.
    """
    fields = "nanvl(nvl(double(score), 0D), 0D) AS score, parent_id, nvl(role, '') AS role, nvl(text, '') AS text"
    valid_messages = messages.filter("message_id IS NOT NULL")
    nodes = valid_messages.groupBy(
        F.expr("named_struct('tree_id', tree_id, 'id', message_id) AS node")
    )
    nodes = stage(
        nodes.agg(F.expr(f"max(struct({fields})) AS best")).select("node", "best.*"),
        "messages",
    )
    jump_tables = _build_jump_tables(nodes)
    turns = _expand_paths(_select_top_leaves(jump_tables, branches), jump_tables).join(
        nodes.select("node", "role", "text"), "node"
    )
    return _render_conversations(turns, trained_role)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern)), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator.

    Spans are sliced from a fixed-width UTF-32 copy. In UTF-8, each lookup would scan from the start of the string,
    which takes quadratic time overall.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, _UTF32_BYTES * span.start + 1, _UTF32_BYTES * span.length
        )
        return unescape(F.decode(F.concat(F.lit(_UTF32_MARK), span_bytes), "UTF-32"))

    # Wrap the encoded text in a single-element array so it is evaluated once rather than once per span.
    encoded = F.array(F.encode(text, "UTF-32"))
    return F.transform(
        encoded,
        lambda utf32: F.array_join(
            F.transform(spans, lambda span: extract_span(utf32, span)), ""
        ),
    )[0]


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables: table k has each node's 2^k-th ancestor and the ``depth`` and score ``total`` below it.

    Each table is a self-join of the previous one, so the number of joins is logarithmic in the thread length.
    In the last table the jumps extend through the roots, so ``up`` is null.
    """
    parents = nodes.selectExpr("node AS up")
    jumps = nodes.join(
        parents,
        F.expr("up = named_struct('tree_id', node.tree_id, 'id', parent_id)"),
        "left",
    )
    jumps = jumps.selectExpr("node", "up", "1L AS depth", "score AS total")
    tables = []
    prev_unresolved = None
    while True:
        table, num_unresolved = stage_and_count(jumps, "jumps", "up IS NOT NULL")
        tables.append(table)
        if num_unresolved in (0, prev_unresolved):
            return tables
        ancestors = table.selectExpr(
            "node AS up", "up AS beyond", "depth AS more_depth", "total AS more_total"
        )
        doubled = table.join(ancestors, "up").selectExpr(
            "node", "beyond", "depth + more_depth", "total + more_total"
        )
        jumps = table.filter("up IS NULL").union(doubled)
        prev_unresolved = num_unresolved


def _select_top_leaves(jump_tables: list[DataFrame], branches: int) -> DataFrame:
    parents = jump_tables[0].selectExpr("up AS node").distinct()
    leaves = jump_tables[-1].filter("up IS NULL").join(parents, "node", "left_anti")
    rank = F.row_number().over(
        Window.partitionBy("leaf.tree_id").orderBy(F.desc("score"), "leaf.id")
    )
    ranked = leaves.selectExpr("node AS leaf", "total / depth AS score").withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= branches)


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per path ``node``, with its ``height`` above the leaf, taking longest jumps first."""
    paths = leaves.selectExpr("*", "leaf AS node", "0L AS height")
    for level in reversed(range(len(jump_tables) - 1)):
        stack_expr = (
            f"stack(2, node, height, up, height + {1 << level}) AS (node, height)"
        )
        paths = (
            paths.join(jump_tables[level], "node")
            .selectExpr(*leaves.columns, stack_expr)
            .filter("node IS NOT NULL")
        )
    return paths


def _render_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turns = turns.withColumns(
        {"turn": F.concat(header, body, F.lit(TURN_END)), "length": F.length(body)}
    )
    end_offset = F.sum(F.length("turn")).over(
        Window.partitionBy("leaf").orderBy(F.desc("height"))
    )
    span = F.struct(
        (F.col("end") - len(TURN_END) - F.col("length")).cast("int").alias("start"),
        "length",
    )
    conversations = (
        turns.withColumn("end", end_offset)
        .groupBy("leaf", "rank", "score")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(end, turn))).turn, '') AS text"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )
    return conversations.selectExpr(
        "leaf.tree_id", "leaf.id AS leaf_id", "rank", "score", "text", "loss_spans"
    )
