"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from gridframe.cli import jobs
from tests.execution import executed_plan, shuffle_row_counts
from tests.tables import link, make_reading


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, session_settings):
    """Return a function that runs a job with auto-broadcast disabled and returns the plans of its writes and result."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(name: str) -> str:
        result_df = jobs()[name](spark, small_dir)
        return "\n".join([*plans, executed_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        "biomass_gap_fill",
        "residual_load",
        "scan_csv_matrices",
    ],
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(plans_of, name):
    plans = plans_of(name)
    assert not re.search(
        r"CartesianProduct|Broadcast|EvalPython|InPandas|InArrow", plans
    )
    assert not re.search(
        r"windowspecdefinition\(\S+ (ASC|DESC)", plans
    ), "a window has no partition"


@pytest.mark.parametrize("name", ["regrid_availability"])
def test_readings_are_deduplicated_before_any_shuffle(spark, folder, name):
    duplicates = [
        make_reading("2009-01-01", 1, dataset=dataset) for dataset in ("vre", "heat")
    ] * 20_000
    folder.add("hourly_series", duplicates)
    folder.add("crosswalk", [link("A", "M", potential=1)])
    result_df = jobs()[name](spark, folder.path)
    assert result_df.toArrow().num_rows
    assert (
        0 < max(shuffle_row_counts(result_df._jdf.queryExecution().executedPlan())) < 10
    )


def test_readings_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    scan = next(
        line
        for line in plans_of("market_demand_gw").splitlines()
        if "hourly_series" in line
    )
    assert "EqualTo(dataset,demand)" in scan and "EqualTo(series,load)" in scan
    assert "received_at" not in scan and "line_no" not in scan


@pytest.mark.parametrize("name", ["residual_load", "renewable_yield_and_lulls"])
def test_readings_are_scanned_once(spark, medium_dir, session_settings, name):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = jobs()[name](spark, medium_dir)
    assert result_df.toArrow().num_rows
    assert executed_plan(result_df).count("hourly_series.parquet") == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("biomass_harmonise", "regional_cells"),
        ("scan_csv_matrices", "source_files"),
        ("scan_polygons", "source_files"),
        ("unpack_values", "source_files"),
    ],
)
def test_large_table_is_scanned_once_per_job(plans_of, name, table):
    assert plans_of(name).count(f"/{table}.parquet") == 1
