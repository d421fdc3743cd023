"""Summary statistics for hourly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.numbers import is_finite
from gridframe.operators.daily import (
    HOUR_COUNT_SQL,
    array_sum_sql,
    to_daily_rows,
    hourly_array_sql,
)
from gridframe.sources.tables import read_table

LULL_THRESHOLD = 0.1
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# These settings give a quantile rank error of at most 0.1% and a distinct-count standard error of 0.6%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 15


def compute_yields_and_lulls(
    hourly_series: DataFrame, threshold: float = LULL_THRESHOLD
) -> DataFrame:
    """Compute full-load hours and the longest run of hours below ``threshold``, per wind or solar site and year.

    A missing hour ends a run, and ties go to the earliest run. Each year's daily rows (at most 366) are encoded as
    a bit string with a ``1`` for each hour below the threshold; splitting it on zeros yields the runs.
    """
    site_year_keys = ["series", "region_code", "weather_year"]
    is_low_sql = f"IF(amounts[{{hour}}] < {threshold}D, '1', '0')"
    day_flags_sql = f"array_join({hourly_array_sql(is_low_sql)}, '')"
    gap_days_sql = "day.number - coalesce(get(days, i - 1).number, 0) - 1"
    year_flags_sql = f"array_join(transform(days, (day, i) -> concat(repeat('0', 24 * ({gap_days_sql})), day.flags)), '')"
    yearly_df = (
        to_daily_rows(
            hourly_series.filter("dataset = 'vre'"), ["series", "region_code"]
        )
        .groupBy(
            "series",
            "region_code",
            F.expr("ts - (dayofyear(ts) - 1) * INTERVAL 1 DAY AS new_year"),
        )
        .agg(
            F.expr(f"sum({HOUR_COUNT_SQL}) AS hours"),
            F.expr(f"sum({array_sum_sql('amounts')}) AS total"),
            F.expr(
                f"sort_array(collect_list(struct(dayofyear(ts) AS number, {day_flags_sql} AS flags))) AS days"
            ),
        )
        .selectExpr("*", "year(new_year) AS weather_year", f"{year_flags_sql} AS flags")
        .selectExpr("*", "array_max(split(flags, '0+')) AS lull")
    )
    lull_start_sql = (
        "IF(lull = '', NULL, new_year + (instr(flags, lull) - 1) * INTERVAL 1 HOUR)"
    )
    return yearly_df.groupBy(*site_year_keys).agg(
        F.expr("sum(hours) AS hour_count"),
        F.expr("sum(total) AS full_load_hours"),
        F.expr("sum(total) / sum(hours) AS mean_availability"),
        F.expr("bigint(max(length(lull))) AS longest_lull"),
        F.expr(
            f"min(struct(-length(lull), {lull_start_sql} AS start)).start AS lull_start"
        ),
    )


def compute_duration_curves(
    hourly_series: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per series, using a bounded-size, mergeable quantile sketch to avoid a sort."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    series_keys = ["dataset", "series", "region_code"]
    return (
        hourly_series.filter(is_finite("amount"))
        .groupBy(*series_keys)
        .agg(F.expr("count(*) AS reading_count"), quantiles.alias("amounts"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "amounts")).alias(
                "pct", "amount"
            ),
        )
        .select(*series_keys, "pct", "reading_count", "amount")
    )


def summarise_series_coverage(hourly_series: DataFrame) -> DataFrame:
    """Return exact reading counts and approximate distinct region and region-hour counts per series and file year."""

    def approx_distinct(value_sql: str) -> Column:
        return F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({value_sql}, {SKETCH_BITS}))"
        )

    return hourly_series.groupBy("dataset", "series", "file_year").agg(
        F.expr("count(*) AS reading_count"),
        approx_distinct("xxhash64(region_code)").alias("region_estimate"),
        approx_distinct("IF(ts IS NULL, NULL, xxhash64(region_code, ts))").alias(
            "point_estimate"
        ),
    )


def renewable_yield_and_lulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`compute_yields_and_lulls` on the tables in ``input_dir``."""
    return compute_yields_and_lulls(read_table(spark, input_dir, "hourly_series"))


def duration_curve_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`compute_duration_curves` on the tables in ``input_dir``."""
    return compute_duration_curves(read_table(spark, input_dir, "hourly_series"))


def hourly_inventory_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`summarise_series_coverage` on the tables in ``input_dir``."""
    return summarise_series_coverage(read_table(spark, input_dir, "hourly_series"))
