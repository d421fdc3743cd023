"""Load cost catalogues and sector workbooks into the two cell tables used by the import jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.names import recode
from gridframe.functions.numbers import finite_or_null, parse_decimal
from gridframe.operators.ordering import ROW_OFFSET_BITS, sort_globally, running_total
from gridframe.operators.repeats import split_duplicate_candidates
from gridframe.operators.sets import union_sources
from gridframe.session import run_concurrently, scratch_scope, stage
from gridframe.sources.fields import Field, unreadable_values
from gridframe.sources.files import require_path, files_at
from gridframe.sources.records import scan_records
from gridframe.sources.sheets import SHEET_LABELS
from gridframe.sources.tables import publish_loaded
from gridframe.sources.tabs import scan_tabs

CATALOGUE = "catalogue_cells"
REGIONAL = "regional_cells"
LABEL_TYPES = {
    "region_code": "string",
    "item": "string",
    "key_a": "string",
    "key_b": "string",
    "scenario": "string",
    "data_year": "int",
    "week_no": "int",
    "unit_name": "string",
}
CATALOGUE_FIELDS = tuple(
    Field(name, "string", required=True) for name in ("item", "heading", "value")
)

_CATALOGUE_FILE_PATTERN = r"_(-?\d{1,9})\.csv\z"


class Sheet(NamedTuple):
    """A sheet's ``target`` table and label columns, given as names or as a mapping from name to source heading."""

    target: str
    labels: Sequence[str] | Mapping[str, str]

    @property
    def fields(self) -> list[Field]:
        """Field definitions for the label columns."""
        headings = self.labels if isinstance(self.labels, Mapping) else {}
        return [
            Field(label, LABEL_TYPES[label], headings.get(label))
            for label in self.labels
        ]


SHEETS = {
    name: Sheet(REGIONAL if "region_code" in labels else CATALOGUE, labels)
    for name, labels in (
        SHEET_LABELS | {"plant_types": ("item", "key_a", "key_b")}
    ).items()
}


def _extract_catalogue_cells(records_df: DataFrame) -> DataFrame:
    """Convert each yearly cost catalogue record to a cell, including records with no value."""
    return records_df.withColumn("amount", parse_decimal("value")).select(
        F.lit(CATALOGUE).alias("target"),
        F.lit("cost_catalogue").alias("sheet"),
        *("file_path", "line_no", "item", "amount"),
        F.regexp_extract("file_path", _CATALOGUE_FILE_PATTERN, 1)
        .cast("int")
        .alias("data_year"),
        F.expr("coalesce(heading, '') AS heading"),
        F.expr("IF(amount IS NULL, value, NULL) AS text_value"),
    )


def _extract_workbook_cells(
    rows_df: DataFrame, sheets: Mapping[str, Sheet]
) -> DataFrame:
    """Explode rows into one cell per non-null value in a non-label column, keeping the row's labels."""
    target = recode("sheet", {name: sheet.target for name, sheet in sheets.items()})
    exploded_df = rows_df.selectExpr("* EXCEPT (others, unreadable)", "inline(others)")
    cells_df = exploded_df.withColumns(
        {"target": target, "amount": finite_or_null("amount")}
    )
    return cells_df.filter("amount IS NOT NULL OR text_value IS NOT NULL")


def with_duplicate_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cell tables, adding ``target`` and a 1-based ``repeat_no`` per target, sheet, labels and heading."""
    cells_df = union_sources(
        *(df.withColumn("target", F.lit(name)) for name, df in tables.items())
    )
    keyed_df = cells_df.withColumn(
        "repeat", F.struct("target", "sheet", *LABEL_TYPES, "heading")
    )
    unique_df, candidates_df = split_duplicate_candidates(keyed_df, ["repeat"])
    ranked_df = running_total(
        candidates_df,
        ["repeat"],
        "cell_id",
        F.shiftright("cell_id", ROW_OFFSET_BITS),
        F.lit(1),
        "repeat_no",
    )
    numbered_df = union_sources(ranked_df, unique_df.withColumn("repeat_no", F.lit(1)))
    return numbered_df.selectExpr(
        "repeat.*", "int(repeat_no) AS repeat_no", "amount", "text_value"
    )


def load_sector_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: str = "sheets",
    sheets: Mapping[str, Sheet] = SHEETS,
) -> DataFrame:
    """Load a directory of source files and publish the ``catalogue_cells`` and ``regional_cells`` tables.

    Each ``*_<year>.csv`` is that year's cost catalogue, with columns ``item``, ``heading`` and ``value``. Each workbook
    tab listed in ``sheets`` has a header row naming its label and value columns. Numbers are stored in ``amount``, and
    text is stored unchanged in ``text_value``. Cell IDs increase in source order. Empty or missing labels are null.
    Unreadable files, unknown sheets, missing columns and cells without a heading are reported.

    Returns the result of :func:`with_duplicate_numbers` on the published tables.
    """
    return with_duplicate_numbers(
        _publish_cells(
            spark, [require_path(spark, input_dir, files)], output_dir, sheets
        )
    )


@scratch_scope()
def _publish_cells(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None,
    sheets: Mapping[str, Sheet],
) -> dict[str, DataFrame]:
    catalogue_scan, workbook_scan = run_concurrently(
        spark,
        partial(scan_records, spark, paths, CATALOGUE_FIELDS, _CATALOGUE_FILE_PATTERN),
        partial(
            scan_tabs,
            spark,
            paths,
            {name: sheet.fields for name, sheet in sheets.items()},
        ),
    )
    rows_df = stage(workbook_scan.records, "rows")
    cells_df = union_sources(
        _extract_catalogue_cells(catalogue_scan.records),
        _extract_workbook_cells(rows_df, sheets),
    )

    def build_table(target: str) -> DataFrame:
        target_df = cells_df.filter(F.col("target") == target)
        sorted_df = sort_globally(
            target_df, ["file_path", "tab_no", "line_no", "col_no"], workbook_scan.tasks
        )
        return sorted_df.withColumn("cell_id", F.monotonically_increasing_id())

    undated_files_df = files_at(spark, paths, "*.csv").filter(
        ~F.col("file_path").rlike(_CATALOGUE_FILE_PATTERN)
    )
    reports = {
        "unreadable_files": workbook_scan.unreadable_files.union(
            undated_files_df.selectExpr("file_path", "'no year in the name'")
        ),
        "unknown_sheets": workbook_scan.unknown_sheets,
        "absent_columns": union_sources(
            workbook_scan.absent_columns, catalogue_scan.absent_columns
        ),
        "stray_cells": workbook_scan.stray_cells,
        "malformed_lines": catalogue_scan.malformed,
        "unreadable_values": unreadable_values(rows_df),
    }
    tables = {target: build_table(target) for target in (CATALOGUE, REGIONAL)}
    return dict(
        zip(tables, publish_loaded(output_dir, "sector_sheets", tables, reports))
    )
