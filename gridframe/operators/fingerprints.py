"""Content fingerprints for change detection, independent of row order, file layout and partitioning."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.operators.sets import union_sources

# Hashes are summed in chunks of this many bits to avoid overflow.
_CHUNK_BITS = 16


def hash_rows(df: DataFrame, part: Column | str) -> DataFrame:
    """Return a hash of all columns for each row, labelled with the ``part`` it belongs to."""
    # Spark's hash skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = chain.from_iterable(
        (F.isnull(name), F.col(name)) for name in sorted(df.columns)
    )
    return df.select(F.lit(part).alias("part"), F.xxhash64(*hash_inputs).alias("hash"))


def fingerprints(*hashed_dfs: DataFrame) -> dict[str, str]:
    """Return a fingerprint per part, made of its row count and the sum of its :func:`hash_rows` hashes.

    Runs in a single pass, with each task emitting one row per part. The result is collected to the driver, so the
    number of parts must be small. Empty parts have no fingerprint.
    """
    shifts = range(0, 64, _CHUNK_BITS)
    chunk_sums = (
        F.sum(F.shiftrightunsigned("hash", shift) % (1 << _CHUNK_BITS))
        for shift in shifts
    )
    totals = (
        union_sources(*hashed_dfs)
        .groupBy("part")
        .agg(F.count("*"), *chunk_sums)
        .collect()
    )
    return {
        part: f"{row_count}-{sum(map(int.__lshift__, sums, shifts)):x}"
        for part, row_count, *sums in totals
    }
