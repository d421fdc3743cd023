"""Hourly time series packed into *daily rows*: ``ts`` is the start of a day and ``amounts`` holds its 24 hourly values.

Deduplicating readings is an aggregation that barely reduces the row count. Grouping by day instead of by hour
does the same work with 1/24 of the rows in every downstream hash table, shuffle and join.
Readings that are not on the hour are preserved in separate daily rows, whose ``ts`` keeps the sub-hour offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import is_finite

# Number of non-null hourly amounts in a daily row.
HOUR_COUNT_SQL = "size(array_compact(amounts))"
_HOUR_READING_ID_SQL = "IF(hour = {hour}, reading_id, NULL)"


def hourly_array_sql(template: str) -> str:
    """Return SQL for an array of ``template`` with ``{hour}`` set to 0-23. The template may be an aggregate."""
    return f"array({', '.join(template.format(hour=hour) for hour in range(24))})"


def array_sum_sql(array_expr: str) -> str:
    """Return SQL that sums an array, treating null elements as zero."""
    return f"aggregate({array_expr}, 0D, (total, value) -> total + coalesce(value, 0D))"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings with a non-null timestamp and a finite amount."""
    return readings.filter("ts IS NOT NULL").filter(is_finite("amount"))


def to_daily_rows(
    readings: DataFrame, keys: Sequence[str], with_ids: bool = False
) -> DataFrame:
    """Pack valid readings into daily rows, deduplicating each key and timestamp by lowest ``reading_id``.

    ``with_ids`` adds a ``reading_ids`` array with the IDs of the retained readings.
    """
    id_aggs = (
        [F.expr(f"{hourly_array_sql(f'min({_HOUR_READING_ID_SQL})')} AS reading_ids")]
        if with_ids
        else []
    )
    return aggregate_readings_by_day(filter_valid_readings(readings), keys, *id_aggs)


def aggregate_readings_by_day(
    readings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pack readings into daily rows with ``extra_aggs``. A null ``ts`` yields one row per key with all-null amounts."""
    return (
        readings.withColumn("hour", F.hour("ts"))
        .groupBy(*keys, F.expr("ts - hour * INTERVAL 1 HOUR AS ts"))
        .agg(
            F.expr(
                f"{hourly_array_sql(f'min_by(amount, {_HOUR_READING_ID_SQL})')} AS amounts"
            ),
            *extra_aggs,
        )
    )


def aggregate_points_by_day(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack valid stored points into daily rows. Points with the same ``keys`` and ``ts`` must be exact duplicates."""
    return (
        filter_valid_readings(points)
        .withColumn("hour", F.hour("ts"))
        .groupBy(*keys, F.expr("ts - hour * INTERVAL 1 HOUR AS ts"))
        .agg(
            F.expr(
                f"{hourly_array_sql('max(IF(hour = {hour}, amount, NULL))')} AS amounts"
            )
        )
    )


def explode_to_hourly(daily_df: DataFrame) -> DataFrame:
    """Explode daily rows into one row per non-null ``amount``. ``hour`` can index the row's other hourly arrays."""
    return (
        daily_df.selectExpr(
            "* EXCEPT (amounts)", "posexplode_outer(amounts) AS (hour, amount)"
        )
        .filter("amount IS NOT NULL")
        .withColumn("ts", F.expr("ts + hour * INTERVAL 1 HOUR"))
    )


def with_previous_day(
    daily_df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous day's ``value_expr``, or null if that day is missing.

    Each value is also emitted under the next day's timestamp and paired up by an aggregation. Unlike a ``lag``
    window, this avoids sorting a whole series in one task.
    """
    measures = [column for column in daily_df.columns if column not in (*keys, "ts")]
    current = f"ts, struct({', '.join(measures)}), NULL"
    shifted = f"ts + INTERVAL 1 DAY, NULL, {value_expr}"
    return (
        daily_df.selectExpr(
            *keys, f"stack(2, {current}, {shifted}) AS (ts, own, {output_col})"
        )
        .groupBy("ts", *keys)
        .agg(
            F.expr("any_value(own, true) AS own"),
            F.expr(f"any_value({output_col}, true) AS {output_col}"),
        )
        .filter("own IS NOT NULL")
        .select(*keys, "ts", "own.*", output_col)
    )
