"""Union, deduplication and upsert operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.joins import join_null_safe


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, which avoids starting a Python worker."""
    literal = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping ``columns`` from the row with the lowest ``order_by``.

    ``order_by`` must be unique within a key. Uses an aggregate rather than a ranking window, so that partial
    aggregation reduces any number of duplicates to one row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *(F.expr(f"min_by(`{name}`, {order_by}) AS `{name}`") for name in columns)
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows of each matching key. Key comparison is null-safe.

    Adds an ``outcome`` column recording whether each key was ``kept``, ``updated`` or ``inserted``.
    """
    unchanged = join_null_safe(
        target, updates.select(*keys).distinct(), keys, "left_anti"
    )
    existing_keys = (
        target.select(*keys).distinct().withColumn("outcome", F.lit("updated"))
    )
    upserted = join_null_safe(updates, existing_keys, keys, "left").fillna(
        {"outcome": "inserted"}
    )
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(upserted)
