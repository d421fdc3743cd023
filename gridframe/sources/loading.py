"""Load raw files into the input tables read by the sector imports.

IDs follow read order: by file, then top to bottom within a file, so the first file's value takes precedence among
duplicates. A loader's output directory can be used as an input directory, as can that of each published table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.functions.names import country_of
from gridframe.operators.ordering import sort_globally, add_row_numbers
from gridframe.operators.sets import union_sources
from gridframe.sectors.plant_register import plant_regions
from gridframe.session import run_concurrently, scratch_scope, stage, stage_concurrently
from gridframe.sources.delimited import (
    find_malformed_matrix_lines,
    read_matrix_lines,
    scan_file_set,
    unpivot_matrix,
)
from gridframe.sources.files import read_files
from gridframe.sources.polygons import read_features
from gridframe.sources.snapshots import publishing
from gridframe.sources.tables import SCHEMAS, read_table
from gridframe.sources.workbooks import (
    Layout,
    cells_to_table,
    left_out,
    published_cells,
)

# A series belongs to the first dataset whose pattern matches its name.
DATASET_PATTERNS = {
    "demand": "^load$",
    "inflow": "^inflow$",
    "ror": "^ror$",
    "heat": "^(non)?res-",
    "cop": "^(air|ground)-",
    "vre": "^(wind|solar)-",
}
WORKBOOK_LAYOUTS = (
    Layout("^(dm|rs_cost)_", header_row=1),
    Layout("_(GJ|t)$", header_row=6),
)
# Matches the start of a sheet's total and subtotal rows.
FOOTER_PATTERN = r"(?i)^\s*(sum|(sub|grand )?total)\b"

_MATRIX_FILE_PATTERN = r"^matrix/(.+)_wy(\d{4})(_[^/]*)?\.csv\z"


def _conform_to_schema(sorted_rows: DataFrame, table_name: str) -> DataFrame:
    """Conform rows sorted by ``sort_globally`` to an input table's schema, assigning increasing IDs in that order."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return sorted_rows.withColumn(schema.names[0], F.monotonically_increasing_id()).to(
        schema
    )


def parse_matrix_file_names(files: DataFrame) -> DataFrame:
    """Extract metadata from ``matrix/<series>_wy<year>[_<anything>].csv``; ``dataset`` is null for other names."""
    series, year = (
        F.regexp_extract("file_path", _MATRIX_FILE_PATTERN, group) for group in (1, 2)
    )
    dataset = F.coalesce(
        *(
            F.when(series.rlike(pattern), name)
            for name, pattern in DATASET_PATTERNS.items()
        )
    )
    return files.filter("startswith(file_path, 'matrix/')").select(
        "file_path",
        dataset.alias("dataset"),
        series.alias("series"),
        year.try_cast("int").alias("file_year"),
        F.col("modified_at").alias("received_at"),
    )


@scratch_scope()
def load_hourly_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the time-by-region files as the table ``hourly_series``; report misnamed files and malformed lines."""
    files = read_files(spark, input_dir)
    lines, file_metadata = stage_concurrently(
        lines=read_matrix_lines(spark, input_dir), labels=parse_matrix_file_names(files)
    )
    enriched_lines = lines.filter("is_complete").join(
        file_metadata.filter("dataset IS NOT NULL"), "file_path"
    )
    sorted_lines = sort_globally(enriched_lines, ["file_path", "line_no"])
    readings = unpivot_matrix(
        sorted_lines, [*file_metadata.columns, "line_no", "ts"], "region_code"
    )
    with publishing(spark, output_dir, "loaded/hourly_series") as snapshot:
        hourly_series, *_ = run_concurrently(
            spark,
            lambda: snapshot.write(
                "hourly_series.parquet", _conform_to_schema(readings, "hourly_series")
            ),
            lambda: snapshot.report(
                "misnamed_files",
                file_metadata.filter("dataset IS NULL").select("file_path"),
            ),
            lambda: snapshot.report(
                "malformed_lines", find_malformed_matrix_lines(lines)
            ),
        )
    return hourly_series


@scratch_scope()
def load_regional_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[Layout] = WORKBOOK_LAYOUTS,
) -> DataFrame:
    """Publish the biomass workbooks and the weekly fuel files as the table ``regional_cells``.

    Each sheet is read in full. Footer rows, other rows without data and sheets with no matching layout are reported.
    """
    scan_tasks = (
        partial(scan, spark, input_dir, output_dir)
        for scan in (published_cells, scan_file_set)
    )
    workbook_cells, weekly_cells = run_concurrently(spark, *scan_tasks)
    biomass = stage(
        cells_to_table(workbook_cells, layouts).filter(
            ~F.col("region_code").rlike(FOOTER_PATTERN)
        ),
        "workbooks",
    )
    fuel = weekly_cells.withColumnsRenamed(
        {"vehicle": "item", "plan_year": "data_year", "fuel": "heading"}
    )
    cells = union_sources(biomass, fuel.withColumn("sheet", F.lit("fuel_weekly")))
    sort_keys = [
        "file_path",
        "sheet",
        "row_no",
        "col_no",
        "region_code",
        "item",
        "data_year",
        "week_no",
        "heading",
    ]
    with publishing(spark, output_dir, "loaded/regional_cells") as snapshot:
        snapshot.report("left_out", left_out(workbook_cells, biomass, layouts))
        return snapshot.write(
            "regional_cells.parquet",
            _conform_to_schema(sort_globally(cells, sort_keys), "regional_cells"),
        )


def _features_to_regions(features: DataFrame) -> DataFrame:
    """Map features to region columns. Only (multi)polygons get a ``geojson``, with just their type and coordinates."""
    shape = F.col("shape")
    coordinates = F.coalesce(shape["coordinates"], F.lit("null"))
    geojson = F.format_string(
        '{"type":"%s","coordinates":%s}', shape["type"], coordinates
    )
    return features.withColumn(
        "shape", F.from_json("geometry", "type string, coordinates string")
    ).select(
        "file_path",
        "feature_no",
        F.col("properties.level").alias("geo_level"),
        F.col("properties.id").alias("region_code"),
        country_of("properties.id").alias("country"),
        F.col("properties.name").alias("region_name"),
        "properties.bidding_zone",
        F.when(shape["type"].isin("Polygon", "MultiPolygon"), geojson).alias("geojson"),
    )


@scratch_scope()
def _publish_regions(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    features, unparseable_files = read_features(spark, input_dir)
    sorted_regions = sort_globally(
        stage(_features_to_regions(features), "features"), ["file_path", "feature_no"]
    )
    regions = stage(
        sorted_regions.withColumn("place", F.monotonically_increasing_id()), "regions"
    )
    has_key = F.expr("geo_level IS NOT NULL AND region_code IS NOT NULL")
    geo_regions = add_row_numbers(regions.filter(has_key), "place", "feature_id").to(
        StructType.fromDDL(SCHEMAS["geo_regions"])
    )
    report_columns = ["file_path", "feature_no", "geo_level", "region_code"]
    with publishing(spark, output_dir, "loaded/geo_regions") as snapshot:
        snapshot.report_together(
            unparseable_files=unparseable_files,
            features_left_out=regions.filter(~has_key).select(report_columns),
            features_without_shape=regions.filter(has_key)
            .filter("geojson IS NULL")
            .select(report_columns),
        )
        return snapshot.write("geo_regions.parquet", geo_regions)


def load_geo_regions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the features of ``shapes/*.geojson`` that have an ID and a level as the table ``geo_regions``.

    Returns the regions with the number of plants assigned to each, as a check that the shapes match the plant register.
    """
    regions = _publish_regions(spark, input_dir, output_dir)
    region_key = ["geo_level", "region_code"]
    plant_counts = (
        plant_regions(read_table(spark, input_dir, "plants"), regions)
        .groupBy(region_key)
        .count()
    )
    geometry_type_sql = "get_json_object(geojson, '$.type') AS geometry_type"
    return regions.join(plant_counts, region_key, "left").selectExpr(
        "feature_id",
        *region_key,
        "country",
        geometry_type_sql,
        "geojson",
        "coalesce(count, 0) AS plant_count",
    )
