"""Isolate rows with potentially duplicate keys, so that the remaining rows can skip the deduplication shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.operators.bloom import (
    build_bloom_filter,
    filter_definitely_absent,
    filter_might_contain,
)
from gridframe.session import stage


def split_duplicate_candidates(
    df: DataFrame, group_keys: Sequence[Column | str], slot: Column | int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (guaranteed unique rows, duplicate candidates). Rows that share a key stay together.

    A key consists of ``group_keys`` (e.g. series and day) and a ``slot`` from 0 to 63 (e.g. the hour). A first pass
    shuffles a row count and a slot bitmap per group to find groups with more rows than distinct slots. Groups are
    identified by hash; a collision only adds false positives to the candidates. ``df`` is scanned three times.
    """
    hashed = df.withColumn("_run", F.xxhash64(*group_keys))
    duplicate_groups = (
        hashed.select("_run", F.lit(slot).alias("slot"))
        .groupBy("_run")
        .agg(
            F.expr(
                "count(*) > bit_count(bit_or(shiftleft(1L, coalesce(slot, 0)))) AS repeats"
            )
        )
        .filter("repeats")
    )
    bloom = stage(build_bloom_filter(duplicate_groups, ["_run"]), "repeats")
    return filter_definitely_absent(hashed, ["_run"], bloom).drop(
        "_run"
    ), filter_might_contain(hashed, ["_run"], bloom).drop("_run")
