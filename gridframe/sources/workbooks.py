"""Read directories of ``.xlsx`` workbooks into a single cell table and extract data ranges from it.

Only stored values are read: formulas are never evaluated and styles are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridframe.operators.joins import repartition_by_keys
from gridframe.sources import xlsx
from gridframe.sources.files import filter_files, read_files
from gridframe.sources.snapshots import publishing

cloudpickle.register_pickle_by_value(xlsx)

# Format a cell's value as a string, omitting the decimal point for whole numbers.
CELL_TEXT_SQL = "coalesce(text_value, string(try_cast(IF(amount % 1 = 0, amount, NULL) AS bigint)), string(amount))"


class Layout(NamedTuple):
    """The row range of the table on sheets whose name matches the regular expression ``sheet_pattern``."""

    sheet_pattern: str
    header_row: int
    last_row: int = 2**31 - 1


BIOMASS_LAYOUTS = (
    Layout("^dm_", header_row=1),
    Layout("_GJ$", header_row=6, last_row=32),
)


def read_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Read the cells of all sheets, in parallel across files. ``kind`` is number, text, boolean or unreadable."""
    workbooks_df = repartition_by_keys(
        files_df.select("file_path", "payload"), "file_path"
    )
    return workbooks_df.mapInArrow(xlsx.read_batches, from_arrow_schema(xlsx.SCHEMA))


def _with_ranges(cells_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add a ``range`` column from the first layout matching each cell's sheet, or null if none matches."""
    range_exprs = (
        F.when(
            F.col("sheet").rlike(pattern),
            F.expr(f"struct({header_row} AS header, {last_row} AS last)"),
        )
        for pattern, header_row, last_row in layouts
    )
    return cells_df.withColumn("range", F.coalesce(*range_exprs))


def left_out(
    cells_df: DataFrame, table_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return the sheets and non-header rows that are missing from ``table_df``.

    Sheets without a layout have a null ``row_no``. Skipped rows have the text of their first column as ``label``.
    """
    row_key = ["file_path", "sheet", "row_no"]
    return (
        _with_ranges(cells_df, layouts)
        .where("row_no IS DISTINCT FROM range.header")
        .groupBy(
            "file_path", "sheet", F.expr("IF(range IS NULL, NULL, row_no) AS row_no")
        )
        .agg(
            F.expr(
                "max(IF(col_no = 1 AND range IS NOT NULL, text_value, NULL)) AS label"
            )
        )
        .join(table_df, row_key, "left_anti")
    )


def cells_to_table(
    cells_df: DataFrame, layouts: Sequence[Layout] = BIOMASS_LAYOUTS
) -> DataFrame:
    """Extract the data range of each sheet that has a layout, returning one row per region and heading.

    A data row is included if its first cell contains text, which is used as the region code. A column is included if
    it has a header and a value in at least one such row. Empty or non-numeric cells have a null ``amount``.
    """
    ranged_df = _with_ranges(cells_df, layouts)
    body_df = ranged_df.where("row_no > range.header AND row_no <= range.last")
    sheet_key = ["file_path", "sheet"]
    heading_sql = f"{CELL_TEXT_SQL} AS heading"
    headers_df = ranged_df.where("row_no = range.header AND col_no > 1").selectExpr(
        *sheet_key, "col_no", heading_sql
    )
    regions_df = body_df.where("col_no = 1 AND kind = 'text'").selectExpr(
        *sheet_key, "row_no", "text_value AS region_code"
    )
    used_columns_df = (
        body_df.join(regions_df, [*sheet_key, "row_no"], "left_semi")
        .select(*sheet_key, "col_no")
        .distinct()
    )
    return (
        regions_df.join(
            headers_df.join(used_columns_df, [*sheet_key, "col_no"], "left_semi"),
            sheet_key,
        )
        .join(
            body_df.select(*sheet_key, "row_no", "col_no", "amount"),
            [*sheet_key, "row_no", "col_no"],
            "left",
        )
        .select(*sheet_key, "row_no", "col_no", "region_code", "heading", "amount")
    )


def published_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    """Parse ``books/*.xlsx`` once, publish the cells and a report of unreadable workbooks, and return the cells."""
    with publishing(spark, output_dir, "workbook_scan") as snapshot:
        cells_df = snapshot.write(
            "cells",
            read_workbook_cells(
                filter_files(read_files(spark, input_dir), "books", "xlsx")
            ),
        )
        errors_df = cells_df.where("kind = 'unreadable'")
        snapshot.report(
            "unreadable_files",
            errors_df.selectExpr("file_path", "text_value AS reason"),
        )
    return cells_df.where("kind != 'unreadable'").drop("tab_no")


def scan_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every stored cell in ``books/*.xlsx``. Unreadable workbooks are reported and do not fail the job."""
    return published_cells(spark, input_dir, output_dir).drop("kind")


def workbook_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the biomass tables from ``books/*.xlsx`` using :func:`cells_to_table`."""
    return cells_to_table(published_cells(spark, input_dir, output_dir))
