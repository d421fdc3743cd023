"""Loaders for raw record files: the plant register, network line lists and hourly vehicle profiles.

A job's ``files`` argument is a file or directory path, either absolute or relative to the input directory. Strings are
never trimmed. Empty strings become null, as do empty, unparseable or non-finite numbers. Skipped input is recorded in
reports published alongside the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.horizon import HOURS_PER_YEAR
from gridframe.operators.ordering import sort_globally, add_row_numbers_by_block
from gridframe.operators.repeats import split_duplicate_candidates
from gridframe.operators.sets import create_literal_df, union_sources
from gridframe.session import run_concurrently, create_scratch_dir, scratch_scope, stage
from gridframe.sources.fields import Field, unreadable_values
from gridframe.sources.files import require_path, files_at, find_path
from gridframe.sources.records import BLOCK_KEY, scan_records
from gridframe.sources.snapshots import require_latest_snapshot
from gridframe.sources.tables import LOADED_DIR, publish_loaded
from gridframe.sources.tabs import scan_tabs

# Source column mappings for the plant register, each network's line list and the vehicle profiles.
PLANT_FIELDS = (
    Field("plant_id", "bigint", "id", required=True),
    Field("plant_name", "string", "Name"),
    Field("fuel", "string", "Fueltype"),
    Field("technology", "string", "Technology"),
    Field("plant_set", "string", "Set"),
    Field("country", "string", "Country"),
    Field("capacity_mw", heading="Capacity"),
    Field("efficiency", heading="Efficiency"),
    Field("year_in", heading="DateIn"),
    Field("year_out", heading="DateOut"),
    Field("lat"),
    Field("lon"),
)
_ENDPOINT_FIELDS = (
    Field("from_code", "string", required=True),
    Field("to_code", "string", required=True),
)
LINE_FIELDS = {
    "power": (
        Field("from_code", "string", "From_node", required=True),
        Field("to_code", "string", "To_node", required=True),
        Field("line_type", "string", "Type"),
        Field("capacity", heading="Capacity (MW)"),
        Field("potential", heading="Potentials (MW)"),
        Field("unit_capex", heading="CAPEX (M€/MW/Km)"),
        Field("length_km", heading="Length (Km)"),
        Field("lifetime", heading="Lifetime"),
    ),
    "CH4": (*_ENDPOINT_FIELDS, Field("capacity"), Field("op_cost")),
    "H2": (
        *_ENDPOINT_FIELDS,
        *map(
            Field,
            ("capacity", "op_cost", "add_2030", "add_2040", "capex_2030", "capex_2040"),
        ),
    ),
    "cargo": (*_ENDPOINT_FIELDS, Field("length_km"), Field("by_road", "boolean")),
}
PROFILE_FIELDS = (
    Field("hour_no", "int", 1),
    Field("fixed_charge", heading="Reference charge drawn from network (kWh)"),
    Field("charge_power", heading="Charging Power to Vehicles (kW)"),
    Field("battery", heading="Connected Battery capacity (kWh)"),
    Field("trip_demand", heading="Demand for next leg (kWh) (to vehicle)"),
    Field("eff_in", heading="Effective charging efficiency"),
    Field("eff_out", heading="Effective discharge efficiency"),
    Field("connected", heading="Connected vehicles (%)"),
)
LINE_FILES = {
    "power": "lines/power",
    "CH4": "lines/gas",
    "H2": "lines/gas",
    "cargo": "lines/cargo",
}
# Tab names for the networks read from workbooks. All other networks are read from CSV files.
LINE_TABS = {"CH4": "CH4_Network", "H2": "H2_Network"}

_PROFILE_FILE_PATTERN = r"(?:^|/)([^_/]*)_([^_/]*)_(-?\d{1,9})_profile\.csv\z"
_PROFILE_KEY = ["region_code", "vehicle", "plan_year"]


def load_plant_register(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: str = "plants",
) -> DataFrame:
    """Load plant register CSV files of any size and publish them as the ``plants`` table, preserving file order.

    Returns the rows, including duplicates, with a 1-based ``record_no`` that runs across the files in path order.
    Records that are malformed or have no ID are written to ``quarantine`` with their file path and line number.
    """
    scan = scan_records(
        spark, [require_path(spark, input_dir, files)], PLANT_FIELDS
    ).with_all("plant_id")
    plants_df = scan.records
    reports = {
        "quarantine": scan.malformed,
        "absent_columns": scan.absent_columns,
        "unreadable_values": unreadable_values(plants_df),
    }
    publish_loaded(
        output_dir,
        "plants",
        {"plants": sort_globally(plants_df, ["file_path", "line_no"])},
        reports,
    )
    numbered_df = add_row_numbers_by_block(plants_df, BLOCK_KEY, "line_no", "record_no")
    return numbered_df.select("record_no", *(field.name for field in PLANT_FIELDS))


def _find_skipped_files(missing_columns_df: DataFrame) -> DataFrame:
    return missing_columns_df.filter("required").selectExpr(
        "file_path", "concat('no column ', heading) AS reason"
    )


def _read_csv_network_lines(
    spark: SparkSession, path: str, network: str
) -> dict[str, DataFrame]:
    """Read a network's CSV files and return its ``lines`` and data quality reports."""
    scan = scan_records(spark, [path], LINE_FIELDS[network])
    return {
        "lines": scan.records.filter("NOT is_empty").withColumn(
            "network", F.lit(network)
        ),
        "unreadable_files": _find_skipped_files(scan.absent_columns),
        "malformed_lines": scan.malformed,
        "absent_columns": scan.absent_columns,
    }


def _read_workbook_network_lines(
    spark: SparkSession, path: str, networks: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the ``lines`` and data quality reports for networks that share workbooks, unzipping each file once."""
    scan = scan_tabs(
        spark,
        [path],
        {LINE_TABS[network]: LINE_FIELDS[network] for network in networks},
    )
    network = F.coalesce(
        *(F.when(F.col("sheet") == LINE_TABS[name], name) for name in networks)
    )
    return {
        "lines": scan.records.withColumns(
            {"network": network, "block": F.col("tab_no")}
        ).drop("others"),
        "unreadable_files": scan.unreadable_files.union(
            _find_skipped_files(scan.absent_columns)
        ),
        "absent_columns": scan.absent_columns,
    }


@scratch_scope()
def load_network_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_files: Mapping[str, str] = LINE_FILES,
) -> DataFrame:
    """Load the line lists of the networks in ``line_files``, then publish and return the ``network_lines`` table.

    Every non-empty row is kept, without unit conversion. ``line_id`` is consecutive from 1, ordered by network (power,
    methane, hydrogen, cargo) and then by source order. A network with missing files is reported and produces no rows.
    """
    paths = {
        network: find_path(spark, input_dir, files)
        for network, files in line_files.items()
    }
    found_paths = {network: path for network, path in paths.items() if path}
    if not found_paths:
        raise FileNotFoundError(
            f"{input_dir} has none of {sorted(set(line_files.values()))}"
        )
    workbook_networks = {
        path: [name for name in LINE_TABS if found_paths.get(name) == path]
        for path in found_paths.values()
    }
    scans = run_concurrently(
        spark,
        *(
            partial(_read_csv_network_lines, spark, path, network)
            for network, path in found_paths.items()
            if network not in LINE_TABS
        ),
        *(
            partial(_read_workbook_network_lines, spark, path, networks)
            for path, networks in workbook_networks.items()
            if networks
        ),
    )
    missing_files = (
        {"file_path": line_files[name], "reason": f"no {name} files"}
        for name in paths
        if name not in found_paths
    )
    scans.append(
        {
            "unreadable_files": create_literal_df(
                spark, "file_path string, reason string", missing_files
            )
        }
    )
    merged_dfs = {
        name: union_sources(*(scan[name] for scan in scans if name in scan))
        for name in set().union(*scans)
    }

    network_rank = F.array_position(F.lit(list(LINE_FIELDS)), F.col("network"))
    lines_df = stage(merged_dfs.pop("lines").withColumn("rank", network_rank), "lines")
    numbered_df = add_row_numbers_by_block(
        lines_df, ["rank", *BLOCK_KEY], "line_no", "line_id"
    )
    reports = merged_dfs | {"unreadable_values": unreadable_values(lines_df)}
    return publish_loaded(
        output_dir, "network_lines", {"network_lines": numbered_df}, reports
    )[0]


@scratch_scope()
def load_ev_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: str = "transport",
) -> DataFrame:
    """Publish ``<region>_<vehicle>_<year>_profile.csv`` files as the ``ev_profiles`` table, ignoring other files.

    The first column is the hour; measure columns may appear in any order. Duplicate hours are resolved by keeping the
    first record, and missing hours are never filled. Returns the table with a ``complete`` flag indicating whether the
    profile covers every hour of the year.
    """
    path = require_path(spark, input_dir, files)
    scan = scan_records(spark, [path], PROFILE_FIELDS, _PROFILE_FILE_PATTERN).with_all(
        "hour_no"
    )
    region, vehicle, year = (
        F.regexp_extract("file_path", _PROFILE_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    measures = F.struct(*(field.name for field in PROFILE_FIELDS[1:]))
    key_columns = {
        "region_code": region,
        "vehicle": vehicle,
        "plan_year": year.cast("int"),
    }
    file_keys_df = stage(
        scan.records.select("file_path").distinct().withColumns(key_columns), "names"
    )
    keyed_df = scan.records.join(file_keys_df, "file_path")
    unique_df, candidates_df = split_duplicate_candidates(
        keyed_df, [*_PROFILE_KEY, F.shiftright("hour_no", 5)], F.expr("hour_no & 31")
    )
    deduped_df = candidates_df.groupBy(*_PROFILE_KEY, "hour_no").agg(
        F.min_by(measures, F.struct("file_path", "line_no")).alias("first"),
        (F.min(measures) != F.max(measures)).alias("disputed"),
    )
    deduped_df = stage(
        deduped_df.select(*_PROFILE_KEY, "hour_no", "first.*", "disputed"), "hours"
    )
    hourly_df = union_sources(deduped_df, unique_df).select(*deduped_df.columns)
    profile_files_df = files_at(spark, [path], "*[Pp]rofile*").select("file_path")
    reports = {
        "misnamed_files": profile_files_df.filter(
            ~F.col("file_path").rlike(_PROFILE_FILE_PATTERN)
        ),
        "malformed_lines": scan.malformed,
        "incomplete_years": _find_missing_hours(hourly_df).filter("absent_hours > 0"),
        "disputed_hours": deduped_df.filter("disputed").select(
            *_PROFILE_KEY, "hour_no"
        ),
        "absent_columns": scan.absent_columns,
        "unreadable_values": unreadable_values(scan.records),
    }
    output_dir = output_dir or create_scratch_dir(spark, "output")
    profiles_df = publish_loaded(
        output_dir, "ev_profiles", {"ev_profiles": hourly_df}, reports
    )[0]
    incomplete_df = require_latest_snapshot(
        spark, output_dir, f"{LOADED_DIR}/ev_profiles"
    ).read("incomplete_years")
    return profiles_df.join(incomplete_df, _PROFILE_KEY, "left").selectExpr(
        *profiles_df.columns, "absent_hours IS NULL AS complete"
    )


def _find_missing_hours(profiles_df: DataFrame) -> DataFrame:
    missing_hours_sql = f"{HOURS_PER_YEAR} - count_if(hour_no >= 0 AND hour_no < {HOURS_PER_YEAR}) AS absent_hours"
    return profiles_df.groupBy(*_PROFILE_KEY).agg(F.expr(missing_hours_sql))
