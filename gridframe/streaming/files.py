"""Incrementally ingest hourly CSV files, loading each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.sets import create_literal_df, union_sources
from gridframe.session import create_scratch_dir, stage
from gridframe.sources.delimited import (
    find_malformed_matrix_lines,
    extract_matrix_cells,
    matrix_files,
    parse_matrix_lines,
)
from gridframe.sources.files import watch_files
from gridframe.sources.snapshots import Snapshot, find_latest_snapshot, read_history
from gridframe.sources.tables import has_table
from gridframe.streaming.batches import (
    BATCH_BYTES,
    process_available_batches,
    read_table_stream,
)

MATRIX_FILES = "matrix_files"
SCHEMAS = {
    "cells": "file_path string, line_no int, region_code string, ts timestamp_ntz, amount double",
    "quarantine": "file_path string, line_no int, line string, reason string",
    "report": "file_path string, lines_loaded bigint, lines_rejected bigint, cells_missing bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz",
}


def build_load_report(
    files: DataFrame, lines: DataFrame, cells: DataFrame
) -> DataFrame:
    """Report loaded and rejected line counts, missing cell counts and the time range per file, even empty files."""
    combined = union_sources(
        files.select("file_path"),
        lines.selectExpr(
            "file_path", "IF(is_complete, ts, NULL) AS ts", "true AS is_line"
        ),
        cells.filter("amount IS NULL").selectExpr("file_path", "true AS is_missing"),
    )
    return combined.groupBy("file_path").agg(
        F.expr("count(ts) AS lines_loaded"),
        F.expr("count(is_line) - count(ts) AS lines_rejected"),
        F.expr("count(is_missing) AS cells_missing"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )


def load_matrices(
    batch: DataFrame, snapshot: Snapshot, previous: Snapshot | None
) -> None:
    """Append the cells, quarantined lines and load report for a batch of files, independently of earlier batches."""
    lines = stage(parse_matrix_lines(batch), "lines")
    cells = extract_matrix_cells(lines.filter("ts IS NOT NULL"))
    quarantine = find_malformed_matrix_lines(lines)
    report = build_load_report(batch, lines, cells)
    snapshot.write_together(cells=cells, quarantine=quarantine, report=report)


def loaded(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the ``cells``, ``quarantine`` or ``report`` table across all published batches."""
    latest = find_latest_snapshot(spark, output_dir, MATRIX_FILES)
    return (
        read_history(latest, table)
        if latest
        else create_literal_df(spark, SCHEMAS[table], [])
    )


def stream_matrix_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the ``matrix/*.csv`` files added since the last run and return the cumulative load report.

    Files are read from the ``source_files`` table if it exists, and directly from the input directory otherwise.
    """
    output_dir = output_dir or create_scratch_dir(spark, "output")
    if has_table(spark, input_dir, "source_files"):
        work_dir = f"{output_dir}/{MATRIX_FILES}"
        files = read_table_stream(
            spark, input_dir, "source_files", work_dir, batch_bytes, matrix_files
        )
    else:
        files = watch_files(spark, input_dir, "matrix/*.csv", batch_bytes)
    process_available_batches(files, load_matrices, output_dir, MATRIX_FILES)
    return loaded(spark, output_dir, "report")
