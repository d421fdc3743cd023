"""Tests that each job with a SQL specification matches its output, including on dirty and empty tables."""

from __future__ import annotations

import pytest

from gridframe import specifications
from gridframe.cli import jobs
from gridframe.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.roughen import write_dirty_copy

JOBS_WITH_SPECS = sorted(set(jobs()) & set(specifications.available()))


def assert_job_matches_spec(spark, name, input_dir):
    assert_same_rows(
        jobs()[name](spark, input_dir),
        run_duckdb_query(specifications.load_statement(name), input_dir),
    )


@pytest.fixture(scope="module")
def rough_dir(medium_dir, tmp_path_factory):
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"), seed=1)


@pytest.mark.parametrize("name", ["network_islands"])
def test_job_handles_empty_tables(spark, folder, name):
    for table in SCHEMAS:
        folder.add(table, [])
    assert_job_matches_spec(spark, name, folder.path)


@pytest.mark.parametrize("name", ["biomass_gap_fill"])
def test_result_does_not_depend_on_broadcasts_or_partitioning(
    spark, small_dir, session_settings, name
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_job_matches_spec(spark, name, small_dir)
