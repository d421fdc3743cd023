"""Align hourly time series to the model calendar.

The calendar gives every weather year 8,760 hours and has no 29 February.
"""

from __future__ import annotations

from calendar import isleap
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.numbers import is_finite
from gridframe.horizon import HOURS_PER_WEEK, HOURS_PER_YEAR
from gridframe.operators.joins import repartition_by_keys
from gridframe.operators.ordering import running_total

FULL_WEEK_HOURS = 52 * HOURS_PER_WEEK
HOURS_BEFORE_LEAP_DAY = (31 + 28) * 24
# A calendar of this many years has under a million rows; longer ones use a shuffle join.
MAX_BROADCAST_YEARS = 100


def _time_range_sql(start: date, end: date) -> str:
    return f"(ts >= TIMESTAMP_NTZ '{start}' AND ts < TIMESTAMP_NTZ '{end}')"


def in_weather_years(years: Sequence[int]) -> Column:
    """Return a predicate that is true when ``ts`` falls in the first 365 days of any of ``years``."""
    starts = [date(year, 1, 1) for year in years]
    return F.expr(
        " OR ".join(
            _time_range_sql(start, start + timedelta(days=365)) for start in starts
        )
    )


def align_weather_years(series: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to ``years`` and map timestamps to the model calendar, without a shuffle.

    In leap years, 31 December is dropped and dates from 29 February onwards are shifted one day later,
    so the weather series stays continuous.
    """
    shift_condition = " OR ".join(
        _time_range_sql(date(year, 2, 29), date(year, 12, 31))
        for year in years
        if isleap(year)
    )
    filtered = series.filter(in_weather_years(years))
    return (
        filtered.withColumn(
            "ts", F.expr(f"IF({shift_condition}, ts + INTERVAL 1 DAY, ts)")
        )
        if shift_condition
        else filtered
    )


def hourly_calendar(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Build the model calendar, with one row per hour: ``weather_year``, 1-based ``position`` and ``ts``.

    ``hour_no`` and ``week_no`` index into a profile that starts on a Monday, matching weekday and hour.
    The profile is treated as a 52-week cycle, and day 365 repeats the day one week earlier.
    """
    years = sorted(set(years))
    year_structs_sql = ", ".join(
        f"({year}, TIMESTAMP_NTZ '{year}-01-01', {24 * isleap(year)})" for year in years
    )
    cycle_hour_sql = f"IF(id < {FULL_WEEK_HOURS}, id, id - {HOURS_PER_WEEK})"
    calendar = (
        spark.range(HOURS_PER_YEAR, numPartitions=1)
        .selectExpr(
            "id",
            f"inline(array({year_structs_sql})) AS (weather_year, new_year, leap_hours)",
        )
        .selectExpr(
            "weather_year",
            "id + 1 AS position",
            f"new_year + (id + IF(id < {HOURS_BEFORE_LEAP_DAY}, 0, leap_hours)) * INTERVAL 1 HOUR AS ts",
            f"int(pmod({cycle_hour_sql} + 24 * weekday(new_year), {FULL_WEEK_HOURS})) AS hour_no",
        )
        .selectExpr("*", f"int(hour_no DIV {HOURS_PER_WEEK}) + 1 AS week_no")
    )
    return F.broadcast(calendar) if len(years) <= MAX_BROADCAST_YEARS else calendar


def align_by_position(
    readings: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Assign timestamps to the first 8,760 lines of each yearly file by position, ignoring the file's own timestamps.

    Duplicate lines keep the lowest ``reading_id``. A line without a finite amount occupies its hour but yields no row.
    Lines are shuffled and counted in chunks of 16 line numbers, and chunks in blocks of 16,384, which
    caps the window size at that many rows regardless of file length.
    """
    file_keys = [*keys, "weather_year"]
    slot_exprs = (
        f"min_by(coalesce(amount, double('nan')), IF(line_no & 15 = {n}, reading_id, NULL))"
        for n in range(16)
    )
    chunks = (
        readings.filter(F.col("file_year").isin(*years))
        .groupBy(
            *keys,
            F.expr("file_year AS weather_year"),
            F.expr("shiftright(line_no, 4) AS run"),
        )
        .agg(F.expr(f"array({', '.join(slot_exprs)}) AS slots"))
    )
    with_offsets = running_total(
        chunks,
        file_keys,
        "run",
        F.shiftright("run", 14),
        F.expr("size(array_compact(slots))"),
        "end",
    )
    return (
        with_offsets.selectExpr(
            *file_keys,
            "end",
            "posexplode(reverse(array_compact(slots))) AS (from_end, amount)",
        )
        .filter(is_finite("amount"))
        .withColumn("position", F.expr("end - from_end"))
        .join(
            hourly_calendar(readings.sparkSession, years), ["weather_year", "position"]
        )
        .select(*keys, "ts", "amount")
    )


def rotate_to_weekday(profile: DataFrame, years: Sequence[int]) -> DataFrame:
    """Map a profile that starts on a Monday onto each weather year by weekday, replacing ``hour_no`` with ``ts``."""
    return profile.join(
        hourly_calendar(profile.sparkSession, years).select("hour_no", "ts"), "hour_no"
    ).drop("hour_no")


def weekly_to_hourly(
    rates: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Upsample by repeating each week's hourly rate in every weather year, replacing ``week_no`` with ``ts``.

    ``keys`` identify a series. Each series is kept in one partition so that it compresses well when written.
    """
    calendar = hourly_calendar(rates.sparkSession, years).select("week_no", "ts")
    return repartition_by_keys(rates, *keys).join(calendar, "week_no").drop("week_no")


def compute_peaks(
    series: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Return the maximum of ``value_col`` for each key, as ``peak``."""
    return series.groupBy(*keys).agg(F.max(value_col).alias("peak"))


def normalise_by_peak(
    series: DataFrame, peak_by_key: DataFrame, value_col: str
) -> DataFrame:
    """Divide ``value_col`` by its key's peak from :func:`compute_peaks`; a peak of 0 yields null."""
    keys = [column for column in peak_by_key.columns if column != "peak"]
    return (
        series.join(peak_by_key, keys, "left")
        .withColumn(value_col, F.try_divide(value_col, "peak"))
        .drop("peak")
    )
