"""Parse CSV files whose delimiter and columns vary from file to file.

Spark's CSV source requires a single dialect and schema per scan, so these files are parsed with column
expressions instead. Files are UTF-8 with an optional byte-order mark, LF or CRLF line endings and optionally
quoted fields. The delimiter is ``;`` if the header contains one, and ``,`` otherwise. Each line is one record.

Files that arrive as table or stream rows are each loaded as a single value. Matrix files in a plain directory are
read in input splits instead (see :mod:`records`), so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.csv_text import split_fields
from gridframe.functions.documents import with_pushdown_barrier, decode_utf8
from gridframe.functions.numbers import parse_decimal
from gridframe.functions.times import parse_time_label
from gridframe.operators.joins import repartition_by_keys
from gridframe.operators.sets import first_per_key
from gridframe.session import run_concurrently, stage
from gridframe.sources.files import filter_files, find_path, relative_path, read_files
from gridframe.sources.records import read_numbered_lines
from gridframe.sources.snapshots import publishing
from gridframe.sources.tables import has_table

LINES_PER_BLOCK = 512

_WEEKLY_FILE_PATTERN = r"^transport/([^_/]+)_([^_/]+)_(\d{4})_weekly\.csv\z"
_WEEK_KEY = ["region_code", "vehicle", "plan_year", "week_no"]


def scan_lines(files: DataFrame) -> DataFrame:
    """Parse the non-blank lines that follow each file's header.

    Each row has ``file_path``, ``line_no`` (the header is line 1), the raw ``line``, its ``fields``, the
    ``header`` fields and ``is_complete``, which is true if the field count matches the header. Files are split into
    blocks of lines before parsing, so a large file is distributed across tasks.
    """
    block_starts_sql = f"sequence(2, size(lines), {LINES_PER_BLOCK})"
    blocks_sql = f"transform({block_starts_sql}, start -> struct(start, slice(lines, start, {LINES_PER_BLOCK}) AS block))"
    line_blocks = (
        files.select("file_path", F.split(decode_utf8(), r"\r?\n").alias("lines"))
        .selectExpr(
            "file_path",
            "lines[0] AS first_line",
            f"IF(size(lines) > 1, {blocks_sql}, NULL) AS blocks",
        )
        .selectExpr("file_path", "first_line", "inline_outer(blocks)")
    )
    return _parse_fields(
        repartition_by_keys(line_blocks, "file_path", "start")
        .selectExpr("*", "contains(first_line, ';') AS has_semicolons")
        .selectExpr("*", f"{split_fields('first_line')} AS header")
        .selectExpr(
            "file_path",
            "has_semicolons",
            "header",
            "start",
            "posexplode(block) AS (offset, line)",
        )
        .selectExpr(
            "file_path", "start + offset AS line_no", "line", "header", "has_semicolons"
        )
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(r"trim(BOTH ' \t\r' FROM line) != ''")
        .withColumn("fields", with_pushdown_barrier(F.expr(split_fields("line"))))
        .drop("has_semicolons")
        .selectExpr("*", "size(fields) = size(header) AS is_complete")
    )


def unpivot_matrix(
    lines: DataFrame, id_columns: Sequence[str], header_column: str
) -> DataFrame:
    """Unpivot all fields but the first, with their headers in ``header_column``. Empty or invalid numbers are null."""
    cells = lines.selectExpr(
        *id_columns,
        f"inline(slice(arrays_zip(header, fields), 2, size(fields))) AS ({header_column}, cell)",
    )
    return cells.withColumn("amount", parse_decimal("cell")).drop("cell")


def _find_rejected_lines(lines: DataFrame, key_column: str) -> DataFrame:
    """Return the lines with the wrong field count, or whose first field could not be parsed into ``key_column``."""
    reason_sql = (
        f"IF(is_complete, 'unreadable {key_column}', 'wrong field count') AS reason"
    )
    return lines.filter(f"NOT is_complete OR {key_column} IS NULL").selectExpr(
        "file_path", "line_no", "line", reason_sql
    )


def matrix_files(files: DataFrame) -> DataFrame:
    """Filter to the time-by-region matrix files, ``matrix/*.csv``."""
    return filter_files(files, "matrix", "csv")


def parse_matrix_lines(files: DataFrame) -> DataFrame:
    """Parse the lines of time-by-region files, converting each time label to the UTC timestamp ``ts``."""
    return scan_lines(files).withColumn("ts", parse_time_label("fields[0]"))


def read_matrix_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read parsed matrix lines from the ``source_files`` table if it exists, otherwise directly from the files."""
    matrix_dir = find_path(spark, input_dir, "matrix")
    if not matrix_dir or has_table(spark, input_dir, "source_files"):
        return parse_matrix_lines(matrix_files(read_files(spark, input_dir)))
    lines = read_numbered_lines(spark, [matrix_dir], r"\.csv\z").filter("line_no > 1")
    location_columns = {
        "file_path": relative_path(spark, input_dir, "file_path"),
        "line_no": F.expr("int(line_no)"),
    }
    return _parse_fields(matrix_files(lines.withColumns(location_columns))).withColumn(
        "ts", parse_time_label("fields[0]")
    )


def extract_matrix_cells(lines: DataFrame) -> DataFrame:
    """Unpivot the complete lines from :func:`parse_matrix_lines` into long format, one row per cell."""
    cells = unpivot_matrix(
        lines.filter("is_complete"), ["file_path", "line_no", "ts"], "region_code"
    )
    return cells.select("file_path", "line_no", "region_code", "ts", "amount")


def find_malformed_matrix_lines(lines: DataFrame) -> DataFrame:
    """Return the matrix lines with the wrong field count or an unparseable timestamp, with the ``reason``."""
    return _find_rejected_lines(lines, "ts")


def _is_weekly_file() -> Column:
    return F.col("file_path").rlike(_WEEKLY_FILE_PATTERN)


def parse_weekly_lines(files: DataFrame) -> DataFrame:
    """Parse ``transport/<region>_<vehicle>_<year>_weekly.csv``, adding the file name's keys and ``week_no``."""
    region, vehicle, year = (
        F.regexp_extract("file_path", _WEEKLY_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    week = F.expr(
        "IF(try_cast(fields[0] AS int) BETWEEN 1 AND 53, try_cast(fields[0] AS int), NULL)"
    )
    return scan_lines(files.filter(_is_weekly_file())).withColumns(
        {
            "region_code": region,
            "vehicle": vehicle,
            "plan_year": year.try_cast("int"),
            "week_no": week,
        }
    )


def extract_weekly_cells(lines: DataFrame) -> DataFrame:
    """Unpivot the fuel columns from :func:`parse_weekly_lines` by name, keeping the first line of a duplicate week."""
    cells = unpivot_matrix(
        lines.filter("is_complete AND week_no IS NOT NULL"),
        [*_WEEK_KEY, "line_no"],
        "fuel",
    )
    return first_per_key(cells, [*_WEEK_KEY, "fuel"], "line_no", ["amount"])


def find_skipped_weekly_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed and duplicate lines from :func:`parse_weekly_lines`, with the ``reason``."""
    valid_lines = lines.filter("is_complete AND week_no IS NOT NULL")
    first_lines = valid_lines.groupBy("file_path", "week_no").agg(
        F.expr("min(line_no) AS line_no")
    )
    duplicates = valid_lines.join(first_lines, ["file_path", "line_no"], "left_anti")
    return _find_rejected_lines(lines, "week_no").unionByName(
        duplicates.selectExpr(
            "file_path", "line_no", "line", "'repeated week_no' AS reason"
        )
    )


def scan_csv_matrices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the cells of ``matrix/*.csv`` into a single schema and publish a report of malformed lines."""
    lines = stage(read_matrix_lines(spark, input_dir), "lines")
    with publishing(spark, output_dir, "matrix_scan") as snapshot:
        snapshot.report("malformed_lines", find_malformed_matrix_lines(lines))
    return extract_matrix_cells(lines)


def scan_file_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the cells of the weekly fuel files and publish reports of misnamed files and skipped lines."""
    files = read_files(spark, input_dir).filter("startswith(file_path, 'transport/')")
    lines = stage(parse_weekly_lines(files), "lines")
    with publishing(spark, output_dir, "weekly_scan") as snapshot:
        run_concurrently(
            spark,
            lambda: snapshot.report(
                "ignored_files", files.filter(~_is_weekly_file()).select("file_path")
            ),
            lambda: snapshot.report("skipped_lines", find_skipped_weekly_lines(lines)),
        )
    return extract_weekly_cells(lines)
