"""Crosswalk checks. Regridding never renormalises, so unbalanced shares cause values to be lost or double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.numbers import finite_or_zero
from gridframe.operators.sets import first_per_key
from gridframe.sources.tables import read_tables

SHARE_COLUMNS = ("population", "area")
TOLERANCE = 0.005


def find_unbalanced_sources(
    crosswalk: DataFrame, geo_regions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find source regions whose population or area shares for a target level do not sum to 1.

    Includes regions missing from the crosswalk. Level pairs without any shares are skipped.
    """
    level_keys = ["source_level", "target_level"]
    source_keys = ["source_level", "target_level", "source_code"]
    totals = (
        first_per_key(crosswalk, [*source_keys, "target_code"], "row_id", SHARE_COLUMNS)
        .groupBy(*source_keys)
        .agg(
            F.expr("count(*) AS targets"),
            *(F.sum(finite_or_zero(share)).alias(share) for share in SHARE_COLUMNS),
        )
    )
    pairs_with_shares = (
        crosswalk.dropna(how="all", subset=SHARE_COLUMNS).select(*level_keys).distinct()
    )
    regions = geo_regions.selectExpr(
        "geo_level AS source_level", "region_code AS source_code"
    ).distinct()
    return (
        regions.join(pairs_with_shares, "source_level")
        .join(totals, source_keys, "left")
        .fillna(0)
        .filter(
            " OR ".join(f"abs({share} - 1) > {tolerance}D" for share in SHARE_COLUMNS)
        )
    )


def check_crosswalk_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`find_unbalanced_sources` on the tables in ``input_dir``."""
    return find_unbalanced_sources(
        *read_tables(spark, input_dir, "crosswalk", "geo_regions")
    )
