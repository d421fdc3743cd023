"""Read raw files as rows of ``file_path``, ``modified_at`` and ``payload``, the common input of all file readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.documents import (
    parse_json_array,
    with_pushdown_barrier,
    decode_utf8,
)
from gridframe.operators.joins import repartition_by_keys
from gridframe.session import resolve_hadoop_path, stage
from gridframe.sources.tables import has_table, read_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def relative_path(spark: SparkSession, input_dir: str, path_column: str) -> Column:
    """Strip the ``input_dir`` prefix from a column of fully qualified paths under that directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, input_dir)
    return F.substr(
        path_column, F.lit(len(fs.makeQualified(hadoop_path).toString()) + 2)
    )


def _as_source_files(binary_files: DataFrame, input_dir: str) -> DataFrame:
    return binary_files.select(
        relative_path(binary_files.sparkSession, input_dir, "path").alias("file_path"),
        F.expr(
            "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at"
        ),
        F.col("content").alias("payload"),
    )


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``source_files`` table of ``input_dir``, falling back to the files under the directory itself."""
    if has_table(spark, input_dir, "source_files"):
        return read_table(spark, input_dir, "source_files")
    return _as_source_files(
        spark.read.load(input_dir, format="binaryFile", recursiveFileLookup=True),
        input_dir,
    )


def find_path(spark: SparkSession, input_dir: str, path: str) -> str | None:
    """Resolve a path that is absolute or relative to ``input_dir``, returning ``None`` if it does not exist."""
    full_path = (
        path
        if path.startswith("/") or ":/" in path
        else f"{input_dir.rstrip('/')}/{path}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, full_path)
    return full_path if fs.exists(hadoop_path) else None


def require_path(spark: SparkSession, input_dir: str, path: str) -> str:
    """Resolve a path like :func:`find_path`, but raise ``FileNotFoundError`` if it does not exist."""
    if resolved_path := find_path(spark, input_dir, path):
        return resolved_path
    raise FileNotFoundError(f"{path} is not in {input_dir}")


def files_at(spark: SparkSession, paths: Sequence[str], glob_pattern: str) -> DataFrame:
    """Read the files at or under ``paths`` whose names match a glob. Selecting only ``file_path`` opens no files."""
    files = spark.read.load(
        list(paths),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    return files.selectExpr("path AS file_path", "content AS payload")


def watch_files(
    spark: SparkSession, input_dir: str, glob_pattern: str, max_batch_bytes: int
) -> DataFrame:
    """Stream the files under ``input_dir`` that match a glob, in micro-batches of at most ``max_batch_bytes``."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return _as_source_files(
        reader.load(f"{input_dir}/{glob_pattern}", format="binaryFile"), input_dir
    )


def filter_files(files: DataFrame, folder: str, extension: str) -> DataFrame:
    """Filter to the files matching ``<folder>/*.<extension>``, excluding subfolders."""
    path = F.col("file_path")
    in_subfolder = F.substr(path, F.lit(len(folder) + 2)).contains("/")
    return files.filter(
        path.startswith(f"{folder}/") & path.endswith(f".{extension}") & ~in_subfolder
    )


def parse_json_members(
    files: DataFrame, array_field: str, json_text: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the elements of each document's top-level array ``array_field``, and the paths of files without one.

    Each document is parsed once. Every ``member`` is a JSON string with a 1-based ``member_no``. If given,
    ``json_text`` is parsed instead of the file's payload. Members are repartitioned across all tasks, so one large
    file does not skew downstream stages.
    """
    parsed_array = with_pushdown_barrier(
        parse_json_array(decode_utf8() if json_text is None else json_text, array_field)
    )
    arrays = files.select("file_path", parsed_array.alias("list")).selectExpr(
        "*", "list IS NULL AS failed"
    )
    exploded = arrays.selectExpr(
        "file_path",
        "failed",
        "posexplode(nvl(list, array(NULL))) AS (position, member)",
    )
    exploded = stage(exploded, "members")
    members = exploded.filter("NOT failed").selectExpr(
        "file_path", "position + 1 AS member_no", "member"
    )
    return repartition_by_keys(members, "file_path", "member_no"), exploded.filter(
        "failed"
    ).select("file_path")
