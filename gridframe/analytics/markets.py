"""Aggregation and disaggregation of raw hourly series to other geographic levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.horizon import WEATHER_YEARS
from gridframe.model.inputs import select_onshore_regions
from gridframe.operators.daily import (
    to_daily_rows,
    hourly_array_sql,
    explode_to_hourly,
    with_previous_day,
)
from gridframe.operators.regrid import (
    crosswalk_links,
    regrid_days,
    source_counts,
    join_link_weights,
)
from gridframe.sectors.demand import flow_days, load_readings
from gridframe.sectors.renewables import (
    EXISTING_SOLAR,
    EXISTING_SOLAR_SERIES,
    series_of,
)
from gridframe.sources.sheets import pivot_sheet
from gridframe.sources.tables import read_tables

EXISTING_WIND = "wind-on-existing"
# Differences below this tolerance (MW) are floating-point summation error and are treated as zero.
NEGLIGIBLE_MW = 1e-7


def market_demand(
    hourly_series: DataFrame,
    crosswalk: DataFrame,
    markets: DataFrame,
    weather_years: Sequence[int] = WEATHER_YEARS,
) -> DataFrame:
    """Return hourly demand per market in GW (negative by model convention) with the number of reporting zones."""
    links = crosswalk_links(crosswalk, ("zone", "market")).join(
        markets.toDF("target_code"), "target_code", "left_semi"
    )
    daily_df = regrid_days(
        flow_days(hourly_series, weather_years),
        links,
        [],
        "population",
        load_readings(hourly_series),
    )
    return explode_to_hourly(
        daily_df.join(source_counts(links), "target_code")
    ).selectExpr(
        "target_code AS market",
        "ts",
        "1e-3 * amount AS demand_gw",
        "source_counts[hour] AS zones_reporting",
        "sources AS zones_expected",
    )


def compute_market_availability(
    hourly_series: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Aggregate wind and solar availability to markets and sea basins, weighted by capacity (existing) or potential (new)."""
    readings = hourly_series.filter("dataset = 'vre'")
    daily_df = to_daily_rows(readings, ["series", "region_code"])
    links = crosswalk_links(crosswalk, ("zone", "market"), ("sea_zone", "sea_basin"))
    regridded = regrid_days(
        daily_df,
        links,
        ["series"],
        "IF(contains(series, 'existing'), capacity, potential)",
        readings,
    )
    return explode_to_hourly(regridded).selectExpr(
        "series", "target_code", "ts", "amount", "source_counts[hour] AS source_count"
    )


def disaggregate_to_subregions(
    hourly_series: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Allocate demand to NUTS2 regions by population and copy normalised heat profiles to them unchanged."""
    series_keys = ["dataset", "series"]
    readings = hourly_series.filter("dataset IN ('demand', 'heat')")
    daily_df = to_daily_rows(readings, [*series_keys, "region_code"])
    links = crosswalk_links(crosswalk, ("zone", "nuts2"))
    regridded = regrid_days(
        daily_df, links, series_keys, "IF(dataset = 'heat', 1D, population)", readings
    )
    return explode_to_hourly(regridded).select(
        *series_keys, "target_code", "ts", "amount"
    )


def _difference_sql(left: str, right: str) -> str:
    return f"IF(abs({left} - {right}) < {NEGLIGIBLE_MW}, 0D, {left} - {right})"


def _residual_load_sql(hour: str) -> str:
    return _difference_sql(f"demand[{hour}]", f"output[{hour}]")


def compute_market_residual_load(
    hourly_series: DataFrame, regional_cells: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute each market's residual load (demand minus existing onshore wind and solar output) and its hourly ramp."""
    site_keys = ["series", "region_code"]
    installed_capacity = (
        pivot_sheet(regional_cells, "vre_existing", ["gw_2030"])
        .filter(F.col("item").isin(EXISTING_WIND, EXISTING_SOLAR))
        .select(series_of("item").alias("series"), "region_code", "gw_2030")
    )
    readings = hourly_series.filter("dataset IN ('demand', 'vre')").filter(
        F.col("series").isin("load", EXISTING_WIND, EXISTING_SOLAR_SERIES)
    )
    daily_df = (
        to_daily_rows(readings, site_keys)
        .join(installed_capacity, site_keys, "left")
        .withColumn("is_load", F.expr("series = 'load'"))
    )
    links = crosswalk_links(crosswalk, ("zone", "market"))
    balances = (
        join_link_weights(
            daily_df, links, "IF(is_load, population, area * gw_2030 * 1000)", readings
        )
        .groupBy(F.expr("target_code AS market"), "ts")
        .agg(
            F.expr(
                hourly_array_sql(
                    "sum(IF(is_load, link_weight * amounts[{hour}], NULL))"
                )
            ).alias("demand"),
            F.expr(
                hourly_array_sql("sum(IF(is_load, 0D, link_weight * amounts[{hour}]))")
            ).alias("output"),
        )
    )
    with_lag = with_previous_day(
        balances, ["market"], _residual_load_sql("23"), "last_night"
    )
    previous_residual_sql = (
        f"IF(hour = 0, last_night, {_residual_load_sql('hour - 1')})"
    )
    return explode_to_hourly(
        with_lag.withColumn("amounts", F.col("demand"))
    ).selectExpr(
        "market",
        "ts",
        "amount AS demand_mw",
        "output[hour] AS renewable_mw",
        f"{_residual_load_sql('hour')} AS residual_mw",
        f"{_difference_sql('residual_mw', previous_residual_sql)} AS ramp_mw",
    )


def market_demand_gw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`market_demand` on the tables in ``input_dir`` for the configured countries' markets."""
    markets = select_onshore_regions(
        *read_tables(spark, input_dir, "geo_regions", "model_config"), "market"
    )
    return market_demand(
        *read_tables(spark, input_dir, "hourly_series", "crosswalk"), markets
    )


def regrid_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`compute_market_availability` on the tables in ``input_dir``."""
    return compute_market_availability(
        *read_tables(spark, input_dir, "hourly_series", "crosswalk")
    )


def split_to_subregions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`disaggregate_to_subregions` on the tables in ``input_dir``."""
    return disaggregate_to_subregions(
        *read_tables(spark, input_dir, "hourly_series", "crosswalk")
    )


def residual_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`compute_market_residual_load` on the tables in ``input_dir``."""
    return compute_market_residual_load(
        *read_tables(spark, input_dir, "hourly_series", "regional_cells", "crosswalk")
    )
