"""Column expressions for text, JSON and GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_POLYGON_SCHEMA = "array<array<array<double>>>"


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes filters through projections by inlining their expressions, but not through a generator.
    """
    return F.explode(F.array(expression))


def decode_utf8(payload: str = "payload") -> Column:
    """Decode bytes as UTF-8 and strip any byte-order mark. Invalid bytes become U+FFFD instead of failing the job."""
    without_bom = (
        f"IF(substr({payload}, 1, 3) = X'EFBBBF', substr({payload}, 4), {payload})"
    )
    return F.expr(f"make_valid_utf8(CAST({without_bom} AS string))")


def parse_json_array(text: Column, field: str) -> Column:
    """Return the elements of the top-level array ``field`` of a JSON document, each as a JSON string.

    The result is null unless the whole text is one valid document. Spark's parser stops at the end of the first object,
    so the text is wrapped in an envelope whose last field is only parsed if there is no trailing content.
    """
    envelope = F.concat(F.lit('{"document":'), text, F.lit(',"closed":true}'))
    schema = f"document struct<{field}: array<string>>, closed boolean, corrupt string"
    parsed = F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    return F.get(
        F.filter(parsed, lambda record: record.closed & record.corrupt.isNull()), 0
    )["document"][field]


def json_string(text: Column | str) -> Column:
    """Serialise text as a quoted and escaped JSON string; null becomes JSON ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def parse_polygon_coordinates(geometry: str) -> Column:
    """Parse a GeoJSON geometry into nested arrays: polygons > rings > points > (lon, lat).

    A Polygon is treated as a MultiPolygon with one member. Other types and malformed geometries return null.
    """
    return F.expr(f"""CASE get_json_object({geometry}, '$.type')
            WHEN 'Polygon'
                THEN from_json(concat('[', get_json_object({geometry}, '$.coordinates'), ']'), 'array<{_POLYGON_SCHEMA}>')
            WHEN 'MultiPolygon'
                THEN from_json(get_json_object({geometry}, '$.coordinates'), 'array<{_POLYGON_SCHEMA}>')
        END""")
