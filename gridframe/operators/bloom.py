"""Bloom filters for pruning rows at scan time when the key set is too large to broadcast.

This is a blocked Bloom filter: each key's hash selects one 64-bit word and a few bits within it. The filter is stored
as a table of its non-zero words, so it has at most one row per key and never more than ``2 ** WORD_BITS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two million words give a false positive rate of about 1% at ten million keys, and less with fewer keys.
WORD_BITS = 21
BITS_PER_KEY = 5

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))" for i in range(BITS_PER_KEY)
)


def _with_probe_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    probe_cols = {
        "_word": F.shiftrightunsigned("_hash", 64 - WORD_BITS),
        "_mask": F.expr(_BIT_MASK_SQL),
    }
    return df.withColumn("_hash", F.xxhash64(*keys)).withColumns(probe_cols)


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a Bloom filter over ``keys``, or one filter per group if ``group_cols`` is given."""
    return (
        _with_probe_columns(df, keys)
        .groupBy(*group_cols, "_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )


def filter_might_contain(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Keep the rows whose ``keys`` are in a single filter, plus a few false positives. Requires no shuffle."""
    probed = _with_probe_columns(df, keys).join(
        F.broadcast(bloom_filter.select("_word", "_bits")), "_word"
    )
    return probed.filter("_bits & _mask = _mask").select(*df.columns)


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Keep the rows whose ``keys`` are definitely not in the filter; the complement of :func:`filter_might_contain`."""
    probed = _with_probe_columns(df, keys).join(
        F.broadcast(bloom_filter.select("_word", "_bits")), "_word", "left"
    )
    return probed.filter("coalesce(_bits, 0L) & _mask != _mask").select(*df.columns)
