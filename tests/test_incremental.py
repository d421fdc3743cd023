"""Test that builds, imports and edits are incremental, reading and recomputing only the affected data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from gridframe.operators.fingerprints import fingerprints, hash_rows
from gridframe.sources.snapshots import require_latest_snapshot
from gridframe.sources.tables import get_table_fingerprints
from tests.tables import cells, point, rule


def test_fingerprint_is_order_independent_and_detects_changes(spark):
    df = spark.range(1000).selectExpr(
        "string(id) AS a", "string(NULL) AS b", "id / 7 AS amount"
    )
    variants = {
        "same": df,
        "reordered": df.repartition(5)
        .sortWithinPartitions(F.desc("a"))
        .select("amount", "b", "a"),
        "last digit": df.withColumn(
            "amount", F.expr("IF(a = '7', 1.0000000000000002D, amount)")
        ),
        "moved": df.selectExpr("b AS a", "a AS b", "amount"),
        "copied twice": df.union(df.filter("a = '7'")).union(df.filter("a = '7'")),
        "other copies": df.union(df.filter("a = '8'")).union(df.filter("a = '8'")),
        "empty": df.limit(0),
    }
    result = fingerprints(
        *(hash_rows(variant_df, name) for name, variant_df in variants.items())
    )
    assert (
        result["same"] == result["reordered"]
        and len(set(result.values())) == 5
        and "empty" not in result
    )


def test_table_fingerprint_changes_after_same_size_file_overwrite(spark, folder):
    file_path = folder.root / "plants.parquet/country=DE/rows.parquet"
    file_path.parent.mkdir()
    file_path.write_text("old rows, made up for the test")
    initial_fingerprints = get_table_fingerprints(
        spark, folder.path, "plants", "crosswalk"
    )
    assert initial_fingerprints == get_table_fingerprints(
        spark, folder.path, "plants", "crosswalk"
    )
    file_path.write_text("new rows, made up for the test")
    assert initial_fingerprints != get_table_fingerprints(
        spark, folder.path, "plants", "crosswalk"
    )


@pytest.fixture
def ten_files(folder, session_settings):
    """Create a power dataset sized to fill ten files with ten capacities each, plus one file with a price."""
    session_settings({"spark.sql.files.maxRecordsPerFile": "20"})
    capacities = [
        ("technology__region", f"gas|Z{zone:02d}", "units_existing", zone)
        for zone in range(100)
    ]
    points = [
        point("power", *capacity, plan_period=period)
        for capacity in capacities
        for period in ("y2030", "y2040")
    ]
    folder.add(
        "sector_store",
        [*points, point("power", "unit__commodity", "boiler|steam", "price", 1)],
    )
    return folder
