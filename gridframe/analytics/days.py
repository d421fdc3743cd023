"""Representative-day clustering and missing-hour imputation for daily demand curves."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import medoids
from gridframe.analytics.holdout import publish_estimates
from gridframe.functions.numbers import round_half_even
from gridframe.functions.times import is_whole_hour
from gridframe.operators.daily import (
    HOUR_COUNT_SQL,
    array_sum_sql,
    to_daily_rows,
    hourly_array_sql,
    explode_to_hourly,
)
from gridframe.operators.joins import repartition_by_keys
from gridframe.sectors.demand import load_readings
from gridframe.session import stage
from gridframe.sources.snapshots import publishing
from gridframe.sources.tables import read_table

cloudpickle.register_pickle_by_value(medoids)

MIN_READINGS_TO_FILL = 12
HOLDOUT_MODULUS = 10
# Prior weight, in days, used to shrink each region's daily profile towards the pooled profile of all regions.
POOLED_SHAPE_DAYS = 1


def build_daily_demand(hourly_series: DataFrame, with_ids: bool = False) -> DataFrame:
    """Aggregate on-the-hour load readings into one row per region and day."""
    return to_daily_rows(
        load_readings(hourly_series).filter(is_whole_hour()), ["region_code"], with_ids
    )


def cluster_days(hourly_series: DataFrame, groups: int = 8) -> DataFrame:
    """Cluster each region's complete days, returning each day's ``curve``, ``representative_day`` and cluster size.

    Readings are first aggregated to one row per calendar day, so a task loads only about 70 kB per region and year.
    """
    complete_days = build_daily_demand(hourly_series).filter(f"{HOUR_COUNT_SQL} = 24")
    curves = complete_days.selectExpr(
        "region_code", "CAST(ts AS date) AS demand_day", "amounts AS curve"
    )
    schema = "region_code string, demand_day date, curve array<double>, representative_day date, group_days int"
    by_region = repartition_by_keys(curves, "region_code").groupBy("region_code")
    return by_region.applyInArrow(lambda days: medoids.group_days(days, groups), schema)


def _array_mean_sql(array_sql: str) -> str:
    return f"try_divide({array_sum_sql(array_sql)}, size(array_compact({array_sql})))"


def _build_training_days(hourly_series: DataFrame) -> DataFrame:
    """Build daily rows with the non-holdout readings (``known``), their mean (``level``) and relative ``deviations``."""
    known_sql = f"zip_with(amounts, reading_ids, (amount, id) -> IF(pmod(id, {HOLDOUT_MODULUS}) = 0, NULL, amount))"
    deviations_sql = "transform(known, amount -> IF(fillable, try_divide(amount - level, scale), NULL))"
    return (
        build_daily_demand(hourly_series, with_ids=True)
        .selectExpr(
            "*",
            f"{known_sql} AS known",
            f"{HOUR_COUNT_SQL} >= {MIN_READINGS_TO_FILL} AS fillable",
        )
        .drop("reading_ids")
        .selectExpr(
            "*",
            f"{_array_mean_sql('known')} AS level",
            f"{_array_mean_sql('transform(known, amount -> abs(amount))')} AS scale",
        )
        .selectExpr("*", f"{deviations_sql} AS deviations")
    )


def _fit_regional_profiles(training_days: DataFrame) -> DataFrame:
    """Compute each region's smoothed mean deviation per hour (``shape``) and its mean load (``baseline``)."""
    pooled_profile = training_days.agg(
        F.expr(hourly_array_sql("coalesce(avg(deviations[{hour}]), 0D)"))
    ).scalar()
    smoothed_sql = f"(coalesce(total, 0D) + {POOLED_SHAPE_DAYS} * pooled[hour]) / (counts[hour] + {POOLED_SHAPE_DAYS})"
    return (
        training_days.groupBy("region_code")
        .agg(
            F.expr(hourly_array_sql("sum(deviations[{hour}])")).alias("totals"),
            F.expr(hourly_array_sql("count(deviations[{hour}])")).alias("counts"),
            F.expr(
                f"try_divide(sum({array_sum_sql('known')}), sum(size(array_compact(known)))) AS baseline"
            ),
        )
        .withColumn("pooled", pooled_profile)
        .selectExpr(
            "region_code",
            "baseline",
            f"transform(totals, (total, hour) -> {smoothed_sql}) AS shape",
        )
    )


def impute_hourly_demand(hourly_series: DataFrame) -> DataFrame:
    """Impute the missing hours of days that are at least half complete, and predict holdout hours for evaluation.

    Each estimate is the daily mean adjusted by the region's mean relative deviation for that hour. Holdout readings
    are excluded from both and returned as ``actual``, alongside the regional mean as ``baseline``.
    """
    training_days = stage(_build_training_days(hourly_series), "days")
    # The daily mean covers only the known hours, so centre the profile on those same hours.
    profile_offset_sql = _array_mean_sql(
        "zip_with(known, shape, (amount, usual) -> IF(amount IS NULL, NULL, usual))"
    )
    estimate_sql = "coalesce(level + scale * (usual - shape_of_known), baseline + abs(baseline) * usual, 0D)"
    estimates = (
        training_days.filter("fillable")
        .join(_fit_regional_profiles(training_days), "region_code", "left")
        .selectExpr(
            "* EXCEPT (amounts)",
            "amounts AS delivered",
            f"{profile_offset_sql} AS shape_of_known",
        )
        .selectExpr(
            "*",
            f"zip_with(known, shape, (amount, usual) -> IF(amount IS NULL, {estimate_sql}, NULL)) AS amounts",
        )
    )
    return explode_to_hourly(estimates).select(
        "region_code",
        "ts",
        F.expr("IF(delivered[hour] IS NULL, 'gap', 'test') AS usage"),
        round_half_even("amount", 4).alias("predicted"),
        F.expr("delivered[hour] AS actual"),
        "baseline",
    )


def representative_days(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, groups: int = 8
) -> DataFrame:
    """Publish each region's representative days with their hourly curves and weights; return the cluster assignments."""
    with publishing(
        spark, output_dir, "representative_days", groups=groups
    ) as snapshot:
        assignments = snapshot.write(
            "days", cluster_days(read_table(spark, input_dir, "hourly_series"), groups)
        )
        medoid_days = assignments.filter("demand_day = representative_day")
        weighted_days = medoid_days.selectExpr(
            "region_code", "demand_day", "curve", "group_days AS weight"
        )
        snapshot.write("representatives", weighted_days)
    return assignments.drop("curve")


def demand_gap_fill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`impute_hourly_demand`, publish the estimates and holdout error, and return the estimates."""
    return publish_estimates(
        impute_hourly_demand(read_table(spark, input_dir, "hourly_series")),
        output_dir,
        "demand_gaps",
    )
