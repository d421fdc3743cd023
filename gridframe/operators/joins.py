"""Join patterns not built into Spark, expressed as equi-joins so that they work with or without a broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SALTS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count that gives about ``rows_per_task`` rows each, no lower than the session's setting.

    This triggers a count, so ``df`` should be staged. Adaptive query execution (AQE) sizes partitions by compressed
    bytes, which is a poor estimate of the memory that sorts and aggregations need.
    """
    return max(get_shuffle_partitions(df), ceil(df.count() / rows_per_task))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all shuffle partitions before a step that multiplies the row count.

    AQE coalesces partitions by input size and would otherwise run a large expansion in only a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Enable AQE skew join handling for a lookup that was just aggregated by its join key.

    AQE only splits a skewed partition if both sides are shuffled for the join. This lookup is already
    partitioned by the join key, so the rebalance hint discards that partitioning to force the shuffle.
    """
    return lookup.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fan_out(
    locations: DataFrame,
    options: DataFrame,
    salt_cols: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each location (a region or route) to every catalogue option that matches it on the ``on`` columns.

    The join key has very low cardinality, which would concentrate the result in a few tasks. To avoid this,
    locations are salted with a hash of ``salt_cols`` and the options are replicated once per salt.
    """
    num_salts = min(4 * get_shuffle_partitions(locations), MAX_SALTS)
    salted = repartition_by_keys(
        locations.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(num_salts))),
        *on,
        "_salt",
    )
    replicated = options.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated.hint("shuffle_hash"), [*on, "_salt"]).drop("_salt")


def hierarchical_fallback(
    df: DataFrame, value_col: str, tiers: Sequence[Sequence[DataFrame]]
) -> DataFrame:
    """Add ``value_col`` from the first tier that yields a non-null, non-zero value.

    A tier is a list of lookups and takes the first non-null value among them. Each lookup must contain
    ``value_col`` and be unique on its other columns, which are used as the join keys.
    """
    tier_exprs, temp_cols = [], []
    for tier in tiers:
        aliases = [
            f"_lookup_{len(temp_cols) + position}" for position in range(len(tier))
        ]
        for alias, lookup in zip(aliases, tier):
            join_keys = [column for column in lookup.columns if column != value_col]
            df = df.join(lookup.withColumnRenamed(value_col, alias), join_keys, "left")
        temp_cols += aliases
        tier_exprs.append(f"nullif(coalesce({', '.join(aliases)}), 0)")
    return df.withColumn(value_col, F.expr(f"coalesce({', '.join(tier_exprs)})")).drop(
        *temp_cols
    )


def nearest_key_join(
    codes: DataFrame,
    lookup: DataFrame,
    group_cols: Sequence[str],
    key: str,
    tie_break: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the lookup row with the nearest numeric ``key``. Ties go to the lowest ``tie_break``.

    Intended for code lists. Both sides are unioned and sorted within each group, so each code is compared with
    only its two neighbouring lookup rows.
    """
    candidates = lookup.groupBy(*group_cols, key).agg(
        F.min(F.struct(tie_break, key, value_col)).alias("_known")
    )
    combined = candidates.unionByName(
        codes.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    neighbours = []
    for direction in (F.asc(key), F.desc(key)):
        window = Window.partitionBy(*group_cols).orderBy(
            direction, F.asc_nulls_first("_asked")
        )
        neighbours.append(
            F.last("_known", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        )
    nearest = f"array_min(transform(array_compact(_around), n -> struct(abs(n.{key} - {key}) AS gap, n AS found)))"
    return (
        combined.withColumn("_around", F.array(*neighbours))
        .filter("_asked")
        .select(
            *codes.columns,
            F.expr(
                f"IF({key} IS NULL, NULL, {nearest}.found.{value_col}) AS {value_col}"
            ),
        )
    )
