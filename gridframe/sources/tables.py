"""Schemas and readers for the input tables.

Tables are read from the loader output published under ``<input_dir>/loaded``, falling back to the file or directory
``<input_dir>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridframe.operators.fingerprints import fingerprints, hash_rows
from gridframe.operators.joins import get_shuffle_partitions
from gridframe.operators.sets import create_literal_df
from gridframe.session import resolve_hadoop_path, run_concurrently
from gridframe.sources.snapshots import find_latest_snapshot, list_dir, publishing

SCHEMAS = {
    "hourly_series": """reading_id bigint, dataset string, series string, region_code string, file_year int,
        line_no int, ts timestamp_ntz, utc_offset_min int, amount double, received_at timestamp_ntz""",
    "ev_profiles": """region_code string, vehicle string, plan_year int, hour_no int, fixed_charge double,
        charge_power double, battery double, trip_demand double, eff_in double, eff_out double, connected double""",
    "plants": """plant_id bigint, plant_name string, fuel string, technology string, plant_set string,
        country string, capacity_mw double, efficiency double, year_in double, year_out double,
        lat double, lon double""",
    "geo_regions": """feature_id bigint, geo_level string, region_code string, country string, region_name string,
        bidding_zone string, geojson string""",
    "crosswalk": """row_id bigint, source_level string, target_level string, source_code string, target_code string,
        population double, area double, potential double, capacity double""",
    "network_lines": """line_id bigint, network string, from_code string, to_code string, line_type string,
        by_road boolean, capacity double, potential double, unit_capex double, length_km double, lifetime double,
        op_cost double, add_2030 double, add_2040 double, capex_2030 double, capex_2040 double""",
    "regional_cells": """cell_id bigint, sheet string, region_code string, item string, key_a string,
        scenario string, data_year int, week_no int, unit_name string, heading string, amount double""",
    "catalogue_cells": """cell_id bigint, sheet string, item string, key_a string, key_b string, data_year int,
        heading string, amount double, text_value string""",
    "biomass_release": """type_code int, nuts3 string, nuts2 string, nuts1 string, nuts0 string, quantity double,
        category int, subcategory int, scenario string, unit_name string, ncv double, bidding_zone string,
        main_category string, cost double""",
    "sector_store": """dataset string, entity_class string, elements string, param string, alternative string,
        plan_period string, ts timestamp_ntz, amount double, text_value string""",
    "model_config": """kind string, item string, enabled boolean, investment_method string, node_type string,
        cross_border boolean, dataset string, source_class string, source_param string, if_text string,
        target_class string, target_param string, positions string, factor double, weight string,
        const_amount double, const_text string""",
    "source_files": "file_path string, modified_at timestamp_ntz, payload binary",
    "sea_landings": "row_id bigint, basin_code string, zone_code string",
    "zone_sizes": "row_id bigint, zone_code string, country string, area double, potential double, capacity double",
    "power_fuels": "row_id bigint, technology string, commodity string, plant_set string",
}
# These tables are read as empty if they are missing from the input directory.
OPTIONAL_TABLES = ("sea_landings", "zone_sizes", "power_fuels")
LOADED_DIR = "loaded"


def table_path(input_dir: str, name: str) -> str:
    """Return the fallback path for an input table that no loader has published."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def _resolve_table_paths(spark: SparkSession, input_dir: str, name: str) -> list[str]:
    """Return the table's paths. There can be several, as loaders for different sheets each publish part of it."""
    loaders = list_dir(spark, f"{input_dir}/{LOADED_DIR}")
    table = f"{name}.parquet"
    snapshots = filter(
        None,
        (
            find_latest_snapshot(spark, input_dir, f"{LOADED_DIR}/{loader}")
            for loader in loaders
        ),
    )
    return [
        snapshot.folder(table) for snapshot in snapshots if table in snapshot.schemas
    ] or [table_path(input_dir, name)]


def has_table(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether the table exists in the input directory."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, _resolve_table_paths(spark, input_dir, name)[0]
    )
    return fs.exists(hadoop_path)


def get_table_fingerprints(
    spark: SparkSession, input_dir: str, *names: str
) -> dict[str, str]:
    """Return a fingerprint per table path, based on file names, sizes and modification times. No data file is opened.

    A directory's modification time does not reflect files replaced inside it, so Spark lists and fingerprints them.
    """
    file_fingerprints, listing_dfs = {}, []
    for path in (
        path for name in names for path in _resolve_table_paths(spark, input_dir, name)
    ):
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        qualified_path = fs.makeQualified(hadoop_path).toString()
        if fs.isDirectory(hadoop_path):
            files_df = spark.read.load(
                path, format="binaryFile", recursiveFileLookup=True
            ).drop("content")
            listing_dfs.append(
                hash_rows(
                    files_df.coalesce(get_shuffle_partitions(files_df)), qualified_path
                )
            )
        elif fs.exists(hadoop_path):
            status = fs.getFileStatus(hadoop_path)
            file_fingerprints[qualified_path] = (
                f"{status.getLen()}-{status.getModificationTime()}"
            )
    return (
        file_fingerprints | fingerprints(*listing_dfs)
        if listing_dfs
        else file_fingerprints
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    if name in OPTIONAL_TABLES and not has_table(spark, input_dir, name):
        return create_literal_df(spark, SCHEMAS[name], [])
    return spark.read.schema(SCHEMAS[name]).parquet(
        *_resolve_table_paths(spark, input_dir, name)
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the order given."""
    return [read_table(spark, input_dir, name) for name in names]


def publish_loaded(
    output_dir: str | None,
    loader: str,
    tables: Mapping[str, DataFrame],
    reports: Mapping[str, DataFrame],
) -> list[DataFrame]:
    """Conform input tables to their declared schemas, publish them with their reports, and read the tables back."""
    spark = next(iter(tables.values())).sparkSession
    conformed_dfs = {
        f"{name}.parquet": df.to(StructType.fromDDL(SCHEMAS[name]))
        for name, df in tables.items()
    }
    with publishing(spark, output_dir, f"{LOADED_DIR}/{loader}") as snapshot:
        write_tables = partial(snapshot.write_together, **conformed_dfs)
        write_reports = partial(snapshot.report_together, **reports)
        return run_concurrently(spark, write_tables, write_reports)[0]
