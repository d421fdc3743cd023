"""Stream hourly readings into a deduplicated hourly table and daily demand aggregates per market."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.numbers import finite_or_null
from gridframe.functions.times import to_utc
from gridframe.operators.daily import (
    HOUR_COUNT_SQL,
    array_sum_sql,
    to_daily_rows,
    hourly_array_sql,
    filter_valid_readings,
)
from gridframe.operators.regrid import crosswalk_links, regrid_days
from gridframe.operators.repeats import split_duplicate_candidates
from gridframe.operators.sets import first_per_key
from gridframe.sectors.demand import load_readings
from gridframe.session import run_concurrently, create_scratch_dir, stage
from gridframe.sources.snapshots import Snapshot, find_latest_snapshot
from gridframe.sources.tables import read_table
from gridframe.streaming.batches import (
    BATCH_BYTES,
    process_available_batches,
    read_table_stream,
)
from gridframe.streaming.merged import MergedTable

_HOUR_KEY = ["dataset", "series", "region_code", "ts"]


def _combine_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOUR_KEY).agg(
        F.expr("min(reading_id) AS reading_id"),
        F.expr("min_by(amount, reading_id) AS amount"),
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("max(last_received) AS last_received"),
    )


def _split_duplicate_hours(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_duplicate_candidates(
        rows, [*_HOUR_KEY[:-1], F.expr("ts - hour(ts) * INTERVAL 1 HOUR")], F.hour("ts")
    )


def _combine_zone_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region_code", "ts").agg(
        F.expr(hourly_array_sql("min_by(amounts[{hour}], reading_ids[{hour}])")).alias(
            "amounts"
        ),
        F.expr(hourly_array_sql("min(reading_ids[{hour}])")).alias("reading_ids"),
    )


def _get_latest_market_days(rows: DataFrame) -> DataFrame:
    value_columns = ["energy_mwh", "peak_mw", "hour_count", "batch_id"]
    return first_per_key(rows, ["market", "demand_day"], "-batch_id", value_columns)


HOURS = MergedTable(
    "hours",
    "dataset string, series string, region_code string, ts timestamp_ntz, reading_id bigint, amount double, "
    "deliveries bigint, last_received timestamp_ntz",
    _combine_hours,
    split=_split_duplicate_hours,
)
ZONE_DAYS = MergedTable(
    "zone_days",
    "region_code string, ts timestamp_ntz, amounts array<double>, reading_ids array<bigint>",
    _combine_zone_days,
    filed_by="region_code",
)
MARKET_DAYS = MergedTable(
    "market_days",
    "market string, demand_day date, energy_mwh double, peak_mw double, hour_count int, batch_id bigint",
    _get_latest_market_days,
)


def merge_readings(
    batch: DataFrame, snapshot: Snapshot, previous: Snapshot | None
) -> None:
    """Merge a batch into the hourly UTC table, and quarantine readings without a timestamp or a finite amount."""
    valid_readings = (
        filter_valid_readings(batch)
        .withColumn("ts", to_utc())
        .selectExpr(
            *_HOUR_KEY,
            "reading_id",
            "amount",
            "1L AS deliveries",
            "received_at AS last_received",
        )
    )
    invalid_readings = batch.filter(
        F.col("ts").isNull() | finite_or_null("amount").isNull()
    )
    run_concurrently(
        snapshot.spark,
        partial(HOURS.merge, valid_readings, snapshot, previous),
        partial(snapshot.write, "quarantine", invalid_readings),
    )


def aggregate_daily_demand(zone_days: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate daily zone rows into energy, peak load and hour count per market and day."""
    loads = regrid_days(zone_days, links, [], "population")
    return loads.groupBy(
        F.expr("target_code AS market"), F.expr("CAST(ts AS date) AS demand_day")
    ).agg(
        F.expr(f"sum({array_sum_sql('amounts')}) AS energy_mwh"),
        F.expr("max(array_max(amounts)) AS peak_mw"),
        F.expr(f"int(sum({HOUR_COUNT_SQL})) AS hour_count"),
    )


def update_market_days(
    links: DataFrame, batch: DataFrame, snapshot: Snapshot, previous: Snapshot | None
) -> None:
    """Merge a batch of load readings into the daily zone table and recompute the affected market days.

    A late reading can replace a stored one and lower the peak, so days are recomputed rather than incremented.
    Only the stored files that cover the affected markets' zones on those days are read.
    """
    spark = snapshot.spark
    day_sql = "CAST(ts AS date) AS demand_day"
    incoming = stage(to_daily_rows(batch, ["region_code"], with_ids=True), "arrived")
    zone_to_market = links.selectExpr(
        "source_code AS region_code", "target_code AS market"
    )
    market_days = (
        incoming.join(zone_to_market, "region_code")
        .selectExpr("market", day_sql)
        .distinct()
    )
    affected_keys = stage(market_days.join(zone_to_market, "market"), "touched")
    stored = ZONE_DAYS.near(
        previous, affected_keys.selectExpr("region_code", "demand_day AS day")
    ).selectExpr("*", day_sql)
    existing = stored.join(affected_keys, ["region_code", "demand_day"], "left_semi")
    daily_demand = (
        aggregate_daily_demand(
            ZONE_DAYS.combine(incoming.unionByName(existing.drop("demand_day"))), links
        )
        .join(affected_keys, ["market", "demand_day"], "left_semi")
        .withColumn("batch_id", F.lit(snapshot.facts["batch_id"]))
    )
    run_concurrently(
        spark,
        partial(ZONE_DAYS.merge, incoming, snapshot, previous),
        partial(MARKET_DAYS.merge, daily_demand, snapshot, previous),
    )


def stream_hourly_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the readings added since the last run and return the full hourly table."""
    output_dir = output_dir or create_scratch_dir(spark, "output")
    name = "hourly_readings"
    readings = read_table_stream(
        spark, input_dir, "hourly_series", f"{output_dir}/{name}", batch_bytes
    )
    process_available_batches(readings, merge_readings, output_dir, name)
    return HOURS.read(spark, find_latest_snapshot(spark, output_dir, name))


def stream_market_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily energy and peak demand per market from the new readings and return the full table."""
    output_dir, name = (
        output_dir or create_scratch_dir(spark, "output"),
        "market_demand",
    )
    readings, links = run_concurrently(
        spark,
        lambda: read_table_stream(
            spark,
            input_dir,
            "hourly_series",
            f"{output_dir}/{name}",
            batch_bytes,
            load_readings,
        ),
        lambda: stage(
            crosswalk_links(
                read_table(spark, input_dir, "crosswalk"), ("zone", "market")
            ),
            "links",
        ),
    )
    process_available_batches(
        readings, partial(update_market_days, links), output_dir, name
    )
    return MARKET_DAYS.read(spark, find_latest_snapshot(spark, output_dir, name)).drop(
        "batch_id"
    )
