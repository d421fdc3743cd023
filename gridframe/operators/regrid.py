"""Regrid regional values from one geography to another using crosswalk weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import is_finite
from gridframe.operators.daily import hourly_array_sql
from gridframe.operators.sets import first_per_key
from gridframe.operators.skew import salted_join

WEIGHTS = ("population", "area", "potential", "capacity")


def filter_level_pairs(
    crosswalk: DataFrame, *level_pairs: tuple[str, str]
) -> DataFrame:
    """Filter the crosswalk to the given (source level, target level) pairs."""
    condition = F.lit(False)
    for source, target in level_pairs:
        condition |= (F.col("source_level") == source) & (
            F.col("target_level") == target
        )
    return crosswalk.filter(condition)


def crosswalk_links(crosswalk: DataFrame, *level_pairs: tuple[str, str]) -> DataFrame:
    """Return the weights for each ``source_code`` and ``target_code``, keeping the first row of duplicate pairs."""
    return first_per_key(
        filter_level_pairs(crosswalk, *level_pairs),
        ["source_code", "target_code"],
        "row_id",
        WEIGHTS,
    )


def source_counts(links: DataFrame) -> DataFrame:
    """Count the ``sources`` linked to each ``target_code``, including those without data."""
    return links.groupBy("target_code").agg(F.expr("int(count(*)) AS sources"))


def join_link_weights(
    values: DataFrame,
    links: DataFrame,
    weight_expr: str,
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Join values to their crosswalk links on ``region_code``, keeping rows with a finite ``link_weight``.

    ``weight_expr`` is a SQL expression over the columns of both DataFrames. Skewed regions are salted;
    they are detected from ``skew_sample`` if provided (see :func:`skew.salted_join`).
    """
    joined = salted_join(
        values,
        links.withColumnRenamed("source_code", "region_code"),
        ["region_code"],
        skew_sample,
    )
    return joined.withColumn("link_weight", F.expr(weight_expr)).filter(
        is_finite("link_weight")
    )


def regrid(
    values: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    weight_expr: str,
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Compute the weighted sum of ``amount`` over source regions, grouped by ``keys`` and ``target_code``.

    Null and non-finite terms are skipped, and the weights are never renormalised.
    """
    weighted = join_link_weights(
        values.filter(is_finite("amount")), links, weight_expr, skew_sample
    )
    return weighted.groupBy(*keys, "target_code").agg(
        F.expr("sum(link_weight * amount) AS amount")
    )


def regrid_days(
    daily_df: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    weight_expr: str,
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`regrid`, for daily rows of hourly arrays. ``source_counts`` counts the non-null terms per hour."""
    return (
        join_link_weights(daily_df, links, weight_expr, skew_sample)
        .groupBy(*keys, "target_code", "ts")
        .agg(
            F.expr(hourly_array_sql("sum(link_weight * amounts[{hour}])")).alias(
                "amounts"
            ),
            F.expr(hourly_array_sql("int(count(amounts[{hour}]))")).alias(
                "source_counts"
            ),
        )
    )
