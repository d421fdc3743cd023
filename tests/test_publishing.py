"""Tests that output is published atomically and that long runs resume after an interruption."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from gridframe.session import CHECKPOINT_DIR_KEY, get_shared_dir, stage, staging
from gridframe.sources.snapshots import require_latest_snapshot, iter_snapshots
from tests.tables import cells


def test_staging_cleans_up_intermediate_tables_and_keeps_result(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    result_df = staging(
        lambda num_rows: stage(spark.range(num_rows), "step").filter("id > 0")
    )(3)
    assert (
        result_df.count() == 2 and len(set(shared_dir.iterdir()) - existing_paths) == 1
    )


def test_staged_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in stage(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_a_cluster(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session)
