"""Serialize and parse the JSON exchange format, where each value is a scalar, map, time series or array.

A document has the form ``{"parameter_values": [[entity_class, elements, param, value, alternative], ...]}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.documents import json_string, decode_utf8
from gridframe.functions.names import elements
from gridframe.functions.numbers import finite_or_null
from gridframe.functions.times import iso_label
from gridframe.sources.files import filter_files, parse_json_members, read_files
from gridframe.sources.snapshots import publishing
from gridframe.store.rows import VALUE_KEY, read_store

ENTRIES_FIELD = "parameter_values"
# A noncharacter, which Unicode reserves for internal uses such as sentinels.
_NUMBER_MARKER = "\ufdd0"


def pack(store: DataFrame) -> DataFrame:
    """Return one row per value, serialized as JSON in the ``packed`` column.

    A value becomes a map sorted by index if any of its points has an index, and a scalar otherwise.
    """
    index = F.coalesce("period", iso_label())
    content = F.coalesce(
        finite_or_null("amount").cast("string"), json_string("text_value")
    )
    point = F.struct(index.alias("index"), "ts", content.alias("content"))
    values = (
        store.filter("param IS NOT NULL")
        .groupBy("dataset", *VALUE_KEY)
        .agg(F.sort_array(F.collect_set(point)).alias("points"))
        .selectExpr("*", "filter(points, point -> point.index IS NOT NULL) AS indexed")
    )
    map_entries = F.transform(
        "indexed", lambda x: F.concat(json_string(x["index"]), F.lit(":"), x["content"])
    )
    map_json = F.concat(
        F.lit('{"type":"map","data":{'), F.array_join(map_entries, ","), F.lit("}}")
    )
    is_map = "size(indexed) > 0"
    return values.select(
        "dataset",
        *VALUE_KEY,
        F.expr(f"IF({is_map}, 'map', 'scalar') AS value_type"),
        F.expr("bigint(greatest(size(indexed), 1)) AS point_count"),
        F.expr(f"IF({is_map}, array_join(indexed.index, ','), NULL) AS point_indexes"),
        F.when(F.expr(is_map), map_json)
        .otherwise(F.expr("points[0].content"))
        .alias("packed"),
    )


def to_json_documents(packed: DataFrame) -> DataFrame:
    """Wrap each packed value in its own single-line JSON ``document``, readable by :func:`unpack`."""
    entity_class, param, alternative = map(
        json_string, ("entity_class", "param", "alternative")
    )
    entry = F.concat_ws(
        ",", entity_class, F.to_json(elements()), param, "packed", alternative
    )
    return packed.select(
        "dataset",
        F.concat(F.lit(f'{{"{ENTRIES_FIELD}":[['), entry, F.lit("]]}")).alias(
            "document"
        ),
    )


def _quote_json_numbers(json_text: Column) -> Column:
    """Convert each JSON number to a string prefixed with ``_NUMBER_MARKER``, so parsers cannot reformat or round it."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    pattern = rf'\G((?:[^"\d-]++|{string_pattern})*+)({number_pattern})(?!\s*:)'
    return F.regexp_replace(json_text, pattern, f'$1"{_NUMBER_MARKER}$2"')


def _parse_entries(members: DataFrame) -> DataFrame:
    """Parse each entry into its key columns, the ``data`` of an object value, and the ``content`` of a single value.

    Each entry is parsed twice: as strings to preserve key order, and as a variant to preserve types.
    The variant is null if a map has duplicate keys, in which case the value must be an object.
    """
    parsed = members.selectExpr(
        "*",
        "from_json(member, 'array<string>') AS parts",
        "try_parse_json(member) AS typed",
    )
    is_list = (
        "typed IS NULL OR try_variant_get(typed, '$[1]', 'array<string>') IS NOT NULL"
    )
    joined_elements = "array_join(from_json(get(parts, 1), 'array<string>'), '|')"
    is_object = "typed IS NULL OR try_variant_get(typed, '$[3].type') IS NOT NULL"
    return parsed.selectExpr(
        "*", "from_json(get(parts, 3), 'type string, data string') AS object"
    ).selectExpr(
        "file_path",
        "member_no AS entry_no",
        "get(parts, 0) AS entity_class",
        f"coalesce(IF({is_list}, {joined_elements}, NULL), get(parts, 1)) AS entity",
        "get(parts, 2) AS param",
        "get(parts, 4) AS alternative",
        f"IF({is_object}, object.type, 'scalar') AS value_type",
        "object.data",
        f"IF({is_object}, object.data, get(parts, 3)) AS content",
    )


def unpack(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode JSON documents into one row per index point, and return those rows and the unparseable files.

    Points are numbered in document order and indexes are preserved verbatim. A scalar yields a single point,
    as does an object of a non-collection type, such as a duration.
    """
    points_sql = """CASE
        WHEN value_type NOT IN ('array', 'map', 'time_series') THEN array(array(NULL, content))
        WHEN value_type = 'array' THEN transform(from_json(data, 'array<string>'), point -> array(NULL, point))
        WHEN startswith(data, '[') THEN from_json(data, 'array<array<string>>')
        ELSE transform(map_entries(from_json(data, 'map<string, string>')), pair -> array(pair.key, pair.value))
    END"""
    members, unparseable = parse_json_members(
        files, ENTRIES_FIELD, _quote_json_numbers(decode_utf8())
    )
    label_columns = (
        "entity_class",
        "entity",
        "param",
        "alternative",
        "value_type",
        "point_index",
    )
    is_number = f"startswith(get(point, 1), '{_NUMBER_MARKER}')"
    exploded = _parse_entries(members).selectExpr(
        "*", f"posexplode({points_sql}) AS (position, point)"
    )
    unpacked = exploded.withColumn("point_index", F.get("point", 0)).selectExpr(
        "file_path",
        "entry_no",
        "position + 1 AS point_no",
        *(f"replace({name}, '{_NUMBER_MARKER}') AS {name}" for name in label_columns),
        f"IF({is_number}, try_cast(substr(get(point, 1), 2) AS double), NULL) AS amount",
        f"IF({is_number}, NULL, get(point, 1)) AS text_value",
    )
    return unpacked, unparseable


def pack_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the store as JSON Lines, one document per value, partitioned by dataset. Return the packed values."""
    with publishing(spark, output_dir, "packed_values") as snapshot:
        packed = snapshot.write("packed", pack(read_store(spark, input_dir)))
        to_json_documents(packed).write.partitionBy("dataset").text(
            snapshot.folder("json")
        )
    return packed


def unpack_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`unpack` on ``exports/*.json``, publish a report of unparseable files, and return the points."""
    points, unparseable = unpack(
        filter_files(read_files(spark, input_dir), "exports", "json")
    )
    with publishing(spark, output_dir, "unpacked_values") as snapshot:
        snapshot.report("unparseable_files", unparseable)
    return points
