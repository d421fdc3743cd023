"""Read workbook tabs into rows with named columns, using each tab's first row as the header.

Columns are resolved by heading, so they may appear in any order and vary between workbooks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.joins import estimate_partitions
from gridframe.operators.sets import create_literal_df
from gridframe.session import stage
from gridframe.sources.fields import Field, cast_fields
from gridframe.sources.files import files_at
from gridframe.sources.workbooks import CELL_TEXT_SQL, read_workbook_cells

TAB_KEY = ["file_path", "tab_no", "sheet"]
# Every cell includes its file path, which compresses well in files and shuffles but uses a lot of memory in a sort.
CELLS_PER_TASK = 250_000


class TabScan(NamedTuple):
    """The result of scanning a set of workbooks.

    ``records`` has one row per non-empty row of a known tab. Its columns are ``TAB_KEY``, ``line_no``, the fields of
    all sheets (null if not defined for the row's sheet), ``unreadable`` (see :func:`fields.cast_fields`) and
    ``others``, an array of the cells under all remaining headings. The other DataFrames are data quality reports;
    ``stray_cells`` lists cells in columns without a heading. ``tasks`` is the partition count for sorting all cells.
    """

    records: DataFrame
    unreadable_files: DataFrame
    unknown_sheets: DataFrame
    absent_columns: DataFrame
    stray_cells: DataFrame
    tasks: int


def scan_tabs(
    spark: SparkSession, paths: Sequence[str], layouts: Mapping[str, Sequence[Field]]
) -> TabScan:
    """Read the tabs listed in ``layouts`` from the workbooks at or under ``paths``.

    If several columns match a field's heading, the first is used. Tabs missing a required column are skipped.
    """
    raw_df = stage(read_workbook_cells(files_at(spark, paths, "*.xlsx")), "cells")
    cells_df = raw_df.filter("kind != 'unreadable'")
    errors_df = raw_df.filter("kind = 'unreadable'")
    field_specs = (
        {
            "sheet": sheet,
            "heading": field.title,
            "field": field.name,
            "required": field.required,
        }
        for sheet, fields in layouts.items()
        for field in fields
    )
    expected_df = create_literal_df(
        spark,
        "sheet string, heading string, field string, required boolean",
        field_specs,
    )
    headers_df = stage(_extract_headers(cells_df, expected_df), "headers")
    is_known_sheet = F.col("sheet").isin(list(layouts))
    tabs_df = headers_df.select(*TAB_KEY).distinct()
    missing_columns_df = tabs_df.join(expected_df, "sheet").join(
        headers_df, [*TAB_KEY, "field"], "left_anti"
    )
    valid_headers_df = headers_df.filter(is_known_sheet).join(
        missing_columns_df.filter("required"), TAB_KEY, "left_anti"
    )
    non_empty_df = cells_df.filter(is_known_sheet).filter(
        "text_value IS DISTINCT FROM ''"
    )
    fields = list(
        {field.name: field for fields in layouts.values() for field in fields}.values()
    )
    num_partitions = estimate_partitions(raw_df, CELLS_PER_TASK)
    return TabScan(
        cast_fields(
            pivot_rows(
                non_empty_df,
                valid_headers_df,
                [field.name for field in fields],
                num_partitions,
            ),
            fields,
        ),
        errors_df.selectExpr("file_path", "text_value AS reason"),
        tabs_df.filter(~is_known_sheet).drop("tab_no"),
        missing_columns_df.select("file_path", "sheet", "heading", "required"),
        non_empty_df.join(headers_df, [*TAB_KEY, "col_no"], "left_anti").drop(
            "tab_no", "kind"
        ),
        num_partitions,
    )


def _extract_headers(cells_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the cells in each tab's first row (``header_no``) with their ``heading`` and matching ``field``."""
    first_rows_df = cells_df.groupBy(*TAB_KEY).agg(F.expr("min(row_no) AS row_no"))
    is_first_occurrence = (
        "col_no = min(col_no) OVER (PARTITION BY file_path, tab_no, heading)"
    )
    return (
        cells_df.join(first_rows_df, [*TAB_KEY, "row_no"])
        .selectExpr(
            *TAB_KEY, "col_no", "row_no AS header_no", f"{CELL_TEXT_SQL} AS heading"
        )
        .join(expected_df.drop("required"), ["sheet", "heading"], "left")
        .withColumn("field", F.expr(f"IF({is_first_occurrence}, field, NULL)"))
    )


def pivot_rows(
    cells_df: DataFrame,
    headers_df: DataFrame,
    field_names: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Pivot the cells below the header into rows with a string column per field and the rest in an ``others`` array.

    A single aggregation builds both, which avoids joining cells to their row's labels. The array size is bounded
    because a row has at most 16,384 cells.
    """
    field_exprs = (
        F.expr(f"max(IF(field = '{name}', {CELL_TEXT_SQL}, NULL)) AS {name}")
        for name in field_names
    )
    others_expr = F.expr(
        "collect_list(IF(field IS NULL, struct(col_no, heading, amount, text_value), NULL)) AS others"
    )
    body_df = cells_df.join(headers_df, [*TAB_KEY, "col_no"]).filter(
        "row_no > header_no"
    )
    partitioned_df = body_df.withColumn(
        "line_no", F.expr("bigint(row_no)")
    ).repartition(num_partitions, "line_no", *TAB_KEY)
    return (
        partitioned_df.groupBy("line_no", *TAB_KEY)
        .agg(*field_exprs, others_expr)
        .select(*TAB_KEY, "line_no", *field_names, "others")
    )
