"""Distributed running totals and row numbers that avoid sorting a whole group in one task.

Rows are split into blocks by ranges of the sort key, and each block is summed independently. A prefix sum over
the block totals (one row per block) then gives the offset to add to each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.operators.joins import get_shuffle_partitions
from gridframe.session import stage

MAX_BLOCKS = 1024
# Number of low bits in ``monotonically_increasing_id`` that hold the row offset within a partition.
ROW_OFFSET_BITS = 33


def sort_globally(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows so that ``monotonically_increasing_id`` follows ``order_cols``."""
    ranged = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else df.repartitionByRange(*order_cols)
    )
    return ranged.sortWithinPartitions(*order_cols)


def quantile_blocks(df: DataFrame, order_col: str) -> Column:
    """Return a zero-based block ID that splits ``df`` by approximate quantiles of the numeric ``order_col``."""
    num_blocks = max(2, min(get_shuffle_partitions(df), MAX_BLOCKS))
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    bounds = sorted(set(df.approxQuantile(order_col, probabilities, 0.1 / num_blocks)))

    def bisect_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({order_col} <= double('{bounds[mid]!r}'), {bisect_sql(low, mid)}, {bisect_sql(mid + 1, high)})"

    return F.expr(bisect_sql(0, len(bounds)))


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block: Column,
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group as ``output_col``, and the group total as ``<output_col>_total``.

    ``order_col`` must be unique within a group, and ``block`` must be non-decreasing in that order. The last
    cumulative value equals the total exactly, because both are summed in the same order.
    """
    in_block = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A non-nullable block ID keeps the plan identical for both uses of this DataFrame, so Spark computes it once.
    local = df.withColumn("_block", F.coalesce(block, F.lit(0))).withColumn(
        output_col, F.sum(value).over(in_block)
    )
    across_blocks = Window.partitionBy(*group_cols).orderBy("_block")
    prefix_sum = F.sum(output_col).over(
        across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(output_col).over(
        across_blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = (
        local.groupBy(*group_cols, "_block")
        .agg(F.max_by(output_col, order_col).alias(output_col))
        .select(
            *group_cols,
            "_block",
            prefix_sum.alias("_offset"),
            total.alias(f"{output_col}_total"),
        )
    )
    joined = local.join(offsets.hint("shuffle_hash"), [*group_cols, "_block"])
    return joined.withColumn(
        output_col, F.expr(f"coalesce(_offset, 0) + {output_col}")
    ).drop("_block", "_offset")


def add_row_numbers(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add global row numbers starting at 1, ordered by the unique numeric column ``order_col``.

    ``df`` is scanned three times, so it should be staged. At most ``MAX_BLOCKS`` block sizes are collected.
    """
    with_blocks = df.withColumn("_block", quantile_blocks(df, order_col))
    block_sizes = dict(with_blocks.groupBy("_block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    row_number = F.expr(
        f"{offset_expr} + row_number() OVER (PARTITION BY _block ORDER BY {order_col})"
    )
    return with_blocks.withColumn(output_col, row_number).drop("_block")


def add_row_numbers_by_block(
    df: DataFrame, block_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add global row numbers starting at 1, ordered by ``block_cols`` then ``order_col``. Block sizes must be bounded.

    Each number is the row's rank within its block plus a prefix sum of the block sizes. ``df`` is scanned twice.
    """
    block_sizes = sort_globally(
        df.groupBy(*block_cols).agg(F.count("*").alias("_size")), block_cols
    )
    indexed = stage(
        block_sizes.withColumn("_place", F.monotonically_increasing_id()), "block-sizes"
    )
    totals = running_total(
        indexed,
        [],
        "_place",
        F.shiftright("_place", ROW_OFFSET_BITS),
        "_size",
        "_through",
    )
    rank = F.row_number().over(Window.partitionBy(*block_cols).orderBy(order_col))
    with_offsets = df.join(
        totals.selectExpr(*block_cols, "_through - _size AS _before"), list(block_cols)
    )
    return with_offsets.withColumn(output_col, F.col("_before") + rank).drop("_before")
