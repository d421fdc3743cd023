"""Salted lookup joins that handle key skew without relying on adaptive query execution.

A heavy-hitter sketch counts the most frequent keys in one pass and in bounded memory. Each hot key gets a number of
salts proportional to its row count. Its rows are assigned one salt each, and its lookup rows are replicated per salt.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.joins import get_shuffle_partitions

MAX_HOT_KEYS = 1024
SKETCH_COUNTERS = 16 * MAX_HOT_KEYS
# Salt buckets hash to arbitrary tasks, so they must be much smaller than the average partition to balance the load.
SALTS_PER_TASK = 16


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``lookup`` is within the auto-broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def compute_hot_key_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt counts by key hash, most frequent first, for keys exceeding half the average partition size."""
    sketch = F.expr(
        f"approx_top_k(xxhash64({', '.join(keys)}), {MAX_HOT_KEYS}, {SKETCH_COUNTERS})"
    )
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    avg_partition_rows = total_rows / get_shuffle_partitions(df)
    return {
        key: ceil(SALTS_PER_TASK * count / avg_partition_rows)
        for key, count in top_keys
        if count > avg_partition_rows / 2
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys to spread their rows across tasks.

    Hot keys are detected eagerly, from ``skew_sample`` if provided: a cheaper DataFrame with a similar key
    distribution, such as a sample or the upstream scan. Detection is skipped for a broadcast join, which has no shuffle.
    """
    hot_key_salts = (
        {}
        if _is_broadcastable(lookup)
        else compute_hot_key_salts(df if skew_sample is None else skew_sample, keys)
    )
    if not hot_key_salts:
        return df.join(lookup, list(keys))
    hash_sql = f"xxhash64({', '.join(keys)})"
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_key_salts)
    salt_map_sql = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot_key_salts.items()
    )
    num_salts = F.expr(
        f"IF({hash_sql} IN ({hot_hashes_sql}), map({salt_map_sql})[{hash_sql}], 1)"
    )
    # Derive the salt from the row's values, so that a retried task sends each row to the same partition.
    salted = df.withColumn(
        "_salt",
        F.when(num_salts > 1, F.pmod(F.hash(*df.columns), num_salts)).otherwise(0),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")
