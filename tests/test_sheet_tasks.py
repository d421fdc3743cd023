"""Tests that sheet loading parallelism scales with cell count and that only duplicate cells are sorted for numbering."""

from __future__ import annotations

from gridframe.session import stage
from gridframe.sources.sector_sheets import with_duplicate_numbers
from gridframe.sources.tabs import pivot_rows
from tests.execution import largest_partition_share, measure_shuffles
from tests.tables import to_multiset, cells, collect_multiset


def test_only_duplicate_cells_are_shuffled_for_numbering(folder):
    fleet_cells = [
        cell
        for zone in [*range(500), 7]
        for cell in cells("fleet", {"total": zone}, region_code=f"Z{zone}")
    ]
    cost_cells = [
        *cells("vre_costs", {"lifetime": 20}),
        *cells("vre_costs", {"lifetime": 30}),
    ]
    rows_by_table = {"regional_cells": fleet_cells, "catalogue_cells": cost_cells}
    numbered_df = with_duplicate_numbers(
        {name: folder.add(name, rows) for name, rows in rows_by_table.items()}
    )
    assert 0 < max(measure_shuffles(numbered_df)) <= 4
    first_occurrences = [(amount, 1) for amount in [*range(500), 20]]
    assert collect_multiset(numbered_df, "amount", "repeat_no") == to_multiset(
        [*first_occurrences, (7, 2), (30, 2)]
    )


def test_pivot_distributes_a_single_sheet_across_requested_partitions(spark):
    common_exprs = (
        "'a.xlsx' AS file_path",
        "0 AS tab_no",
        "'fleet' AS sheet",
        "1 AS col_no",
    )
    cells_df = spark.range(1000).selectExpr(
        *common_exprs, "id + 2 AS row_no", "1D AS amount", "string(NULL) AS text_value"
    )
    headers_df = spark.range(1).selectExpr(
        *common_exprs, "1 AS header_no", "'total' AS heading", "string(NULL) AS field"
    )
    assert (
        largest_partition_share(
            pivot_rows(stage(cells_df, "cells"), headers_df, ["item"], 20)
        )
        < 0.1
    )
