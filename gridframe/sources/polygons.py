"""Read region boundaries from GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.documents import (
    with_pushdown_barrier,
    parse_polygon_coordinates,
)
from gridframe.session import run_concurrently, scratch_scope
from gridframe.sources.files import filter_files, parse_json_members, read_files
from gridframe.sources.snapshots import publishing


def read_features(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the features of ``shapes/*.geojson``, numbered per file by ``feature_no``, and the unparseable files."""
    members, unparseable_files = parse_json_members(
        filter_files(read_files(spark, input_dir), "shapes", "geojson"), "features"
    )
    schema = "properties struct<id: string, level: string, name: string, bidding_zone: string>, geometry string"
    fields_sql = f"inline(array(from_json(member, '{schema}')))"
    return (
        members.selectExpr("file_path", "member_no AS feature_no", fields_sql),
        unparseable_files,
    )


def region_polygons(features: DataFrame, level: str) -> DataFrame:
    """Return the polygon features at ``level``, with their coordinates as nested arrays in ``polygons``."""
    polygons = with_pushdown_barrier(parse_polygon_coordinates("geometry")).alias(
        "polygons"
    )
    return (
        features.filter(F.col("properties.level") == level)
        .select(
            "file_path", "feature_no", F.expr("properties.id AS region_code"), polygons
        )
        .filter("polygons IS NOT NULL")
    )


def describe_polygons(polygons: DataFrame) -> DataFrame:
    """Compute each feature's polygon, hole and point counts and its bounding box."""
    axes = {
        "lon": "transform(points, point -> get(point, 0))",
        "lat": "transform(points, point -> get(point, 1))",
    }
    return polygons.selectExpr("*", "flatten(flatten(polygons)) AS points").selectExpr(
        "file_path",
        "feature_no",
        "region_code",
        "size(polygons) AS polygon_count",
        "aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS hole_count",
        "size(points) AS point_count",
        *(
            f"array_{bound}({values}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis, values in axes.items()
        ),
    )


@scratch_scope()
def scan_polygons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    level: str = "zone",
) -> DataFrame:
    """Publish one level of ``shapes/*.geojson`` as a typed table, report unparseable files and return a summary."""
    features, unparseable_files = read_features(spark, input_dir)
    with publishing(spark, output_dir, "polygons", level=level) as snapshot:
        polygons, _ = run_concurrently(
            spark,
            lambda: snapshot.write("polygons", region_polygons(features, level)),
            lambda: snapshot.report("unparseable_files", unparseable_files),
        )
    return describe_polygons(polygons)
