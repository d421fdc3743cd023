"""Tests that results stay correct when shuffle output is lost mid-job, as happens on executor failure."""

from __future__ import annotations

import pytest

from gridframe import specifications
from gridframe.cli import jobs
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.stopping import losing_shuffle_output


@pytest.mark.parametrize("name", ["network_islands", "stream_hourly_ingest"])
def test_lost_shuffle_output_does_not_change_result(spark, small_dir, name):
    expected = run_duckdb_query(specifications.load_statement(name), small_dir)
    with losing_shuffle_output(spark):
        assert_same_rows(jobs()[name](spark, small_dir), expected)
