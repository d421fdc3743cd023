"""Load the crosswalk, model configuration and other lookup tables from CSV files whose headers match their schemas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.operators.ordering import add_row_numbers_by_block
from gridframe.operators.sets import first_per_key, union_sources
from gridframe.session import run_concurrently, scratch_scope
from gridframe.sources.fields import Field, unreadable_values
from gridframe.sources.files import find_path
from gridframe.sources.records import BLOCK_KEY, scan_records
from gridframe.sources.tables import SCHEMAS, publish_loaded

# Required (non-null) columns of each lookup table.
LOOKUPS = {
    "crosswalk": ("source_level", "target_level", "source_code", "target_code"),
    "sea_landings": ("basin_code", "zone_code"),
    "zone_sizes": ("zone_code", "country"),
    "power_fuels": ("technology", "plant_set"),
    "model_config": ("kind", "item", "enabled"),
}


def lookup_fields(table: str) -> list[Field]:
    """Return the fields expected in a table's source files: every schema column except ``row_id``."""
    columns = (
        column
        for column in StructType.fromDDL(SCHEMAS[table])
        if column.name != "row_id"
    )
    return [
        Field(c.name, c.dataType.simpleString(), required=c.name in LOOKUPS[table])
        for c in columns
    ]


def _load_lookup(
    spark: SparkSession, table: str, path: str, output_dir: str | None
) -> DataFrame:
    fields = lookup_fields(table)
    scan = scan_records(spark, [path], fields).with_all(*LOOKUPS[table])
    rows = add_row_numbers_by_block(scan.records, BLOCK_KEY, "line_no", "row_id")
    if table == "model_config":
        rows = first_per_key(
            rows, ["kind", "item"], "row_id", [field.name for field in fields[2:]]
        )
    reports = {
        "quarantine": scan.malformed,
        "absent_columns": scan.absent_columns,
        "unreadable_values": unreadable_values(scan.records),
    }
    return publish_loaded(output_dir, table, {table: rows}, reports)[0].select(
        F.lit(table).alias("target"), "*"
    )


@scratch_scope()
def load_lookup_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: str = "lookups",
) -> DataFrame:
    """Publish each table in ``LOOKUPS`` that has a ``<table>.csv`` file or directory under ``files``.

    ``row_id`` is 1-based and follows read order, so the first line still takes precedence among duplicates.
    ``model_config`` is deduplicated on ``kind`` and ``item``, keeping the first row. Returns the union by column name
    of all loaded tables, with each row's table name in ``target``.
    """
    paths = {
        table: find_path(spark, input_dir, f"{files}/{table}.csv") for table in LOOKUPS
    }
    if not any(paths.values()):
        raise FileNotFoundError(
            f"{files} has no CSV file named after one of {list(LOOKUPS)}"
        )
    load_tasks = (
        partial(_load_lookup, spark, table, path, output_dir)
        for table, path in paths.items()
        if path
    )
    return union_sources(*run_concurrently(spark, *load_tasks))
