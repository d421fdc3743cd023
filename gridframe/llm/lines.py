"""Line deduplication using only DataFrame operations: a line that occurs in many documents is kept in just one.

Lines are counted and matched by 128-bit hash. Each full text is shuffled once, to join it with the positions to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.frames import unique_column_name
from gridframe.session import stage, stage_and_count, staging

# A line is a hot key if it accounts for more than 1 / HOT_LINES of all lines, so fewer than HOT_LINES can be hot.
HOT_LINES = 100_000

_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["high", "low"]


def remove_common_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from ``text``, adding the original ``n_lines`` and the zero-based ``dropped_lines``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters.
    A normalized line is common if it has at least ``min_length`` code points and occurs in at least ``min_documents``
    distinct ``doc_id`` values. Only the document with the largest of these IDs keeps it, with all its occurrences.

    A null or empty text counts as one empty line and is unchanged. Rows with the same ID count as one document but
    are cleaned individually. Rows with a null ID are neither counted nor modified. Processing time is linear in text
    length, and empty input yields an empty result. The two added columns replace columns of the same name; all other
    columns are preserved.
    """
    removal_col = unique_column_name(documents, "_cut")
    lines_col = unique_column_name(documents, "_lines")
    removals = _dropped_positions(documents, min_documents, min_length).select(
        F.struct("*").alias(removal_col)
    )
    join_condition = (F.col("doc_id") == F.col(removal_col)["doc_id"]) & (
        F.xxhash64("text") == F.col(removal_col)["version"]
    )
    dropped_positions = F.col(removal_col)["positions"]
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": F.when(dropped_positions.isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "dropped_lines": F.coalesce(dropped_positions, F.array()),
    }
    # Use a shuffle hash join so that the texts are streamed rather than sorted.
    joined = documents.join(removals.hint("shuffle_hash"), join_condition, "left")
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(removal_col, lines_col)
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash each line that meets ``min_length``, keeping its ``position``, ``doc_id`` and ``version`` (text hash)."""
    line = F.col("line")
    # Fast path for ASCII lines: lower() gives the same result as translate() and is many times faster.
    lowercased = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("version"), "text")
        .select(
            "doc_id", "version", F.posexplode(_split_lines()).alias("position", "line")
        )
        .withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("key", lowercased)
        .selectExpr(
            "xxhash64(0, key) AS high",
            "xxhash64(1, key) AS low",
            "doc_id",
            "version",
            "position",
        )
    )


@staging
def _dropped_positions(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected ``doc_id`` and text ``version``.

    Counts are partially aggregated before each shuffle. Hot lines are then matched with a broadcast join, so they
    cannot skew the shuffle join used for the remaining lines.
    """
    lines, total_lines = stage_and_count(_hash_lines(documents, min_length), "lines")
    line_stats = lines.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("holders"),
        F.max("doc_id").alias("keeper"),
        F.count("*").alias("copies"),
    )
    common_lines = stage(
        line_stats.filter(F.col("holders") >= min_documents), "common-lines"
    )
    hot_lines = F.broadcast(
        common_lines.filter(F.col("copies") > total_lines / HOT_LINES)
    )
    matched = lines.join(hot_lines, _HASH_COLUMNS).unionByName(
        lines.join(hot_lines, _HASH_COLUMNS, "left_anti").join(
            common_lines, _HASH_COLUMNS
        )
    )
    positions = F.sort_array(F.collect_set("position")).alias("positions")
    return (
        matched.filter("doc_id != keeper").groupBy("doc_id", "version").agg(positions)
    )
