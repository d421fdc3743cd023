"""Version history for edited datasets: change log, restore and small-file compaction.

Versions share unmodified data files, so diffing two versions reads only the files that were added or removed,
and restoring a version writes no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.sources.snapshots import (
    SOURCE_FILE_SQL,
    Snapshot,
    require_latest_snapshot,
    iter_snapshots,
    list_dir,
    publishing,
)
from gridframe.store.edits import EDITED, rewrite_files
from gridframe.store.rows import POINT_KEY, POINT_TYPES

SMALL_FILE_ROWS = 1_000_000

_FILE_CHANGE_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "version": pa.int32(),
        "file": pa.string(),
        "is_new": pa.bool_(),
    }
)


def list_versions(spark: SparkSession, edits_dir: str, dataset: str) -> list[Snapshot]:
    """Return a dataset's published versions, oldest first. Version 0 is the copy taken before the first edit."""
    return list(iter_snapshots(spark, edits_dir, f"{EDITED}/{dataset}"))[::-1]


def _iter_file_changes(
    spark: SparkSession, edits_dir: str
) -> Iterator[dict[str, object]]:
    """Yield a record for each file added or removed by each version of each dataset."""
    for dataset in list_dir(spark, f"{edits_dir}/{EDITED}"):
        file_sets = (
            set(snapshot.files("rows"))
            for snapshot in list_versions(spark, edits_dir, dataset)
        )
        for version, (old_files, new_files) in enumerate(pairwise(file_sets), 1):
            for file in sorted(old_files ^ new_files):
                yield {
                    "dataset": dataset,
                    "version": version,
                    "file": file,
                    "is_new": file in new_files,
                }


def build_change_log(spark: SparkSession, edits_dir: str) -> DataFrame:
    """Return the points ``added``, ``removed`` or ``changed`` per dataset version, with their old and new values.

    Values are compared exactly, and rows that only declare an entity count as points. All versions are processed
    in a single scan and aggregation. A version with no changes produces no rows.
    """
    file_changes = list(_iter_file_changes(spark, edits_dir))
    paths = sorted(
        {
            f"{edits_dir}/{EDITED}/{change['dataset']}/{change['file']}"
            for change in file_changes
        }
    )
    df = spark.read.schema(", ".join(map(" ".join, POINT_TYPES.items()))).parquet(
        *paths
    )
    content = F.struct("amount", "text_value")
    is_new = F.col("is_new")
    return (
        df.withColumn("file", F.expr(SOURCE_FILE_SQL))
        .join(
            spark.createDataFrame(
                pa.Table.from_pylist(file_changes, _FILE_CHANGE_SCHEMA)
            ),
            "file",
        )
        .groupBy("dataset", "version", *POINT_KEY)
        .agg(
            F.max(F.when(~is_new, content)).alias("old"),
            F.max(F.when(is_new, content)).alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "* EXCEPT (old, new)",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS outcome",
            "old.amount AS old_amount",
            "new.amount AS new_amount",
            "old.text_value AS old_text",
            "new.text_value AS new_text",
        )
    )


def restore_version(
    spark: SparkSession, edits_dir: str, dataset: str, version: int
) -> Snapshot:
    """Republish an earlier version as the latest. Intermediate versions are retained and can still be restored."""
    versions = list_versions(spark, edits_dir, dataset)
    if not 0 <= version < len(versions):
        raise ValueError(
            f"{dataset} has {len(versions)} versions, counted from 0, and so no version {version}."
        )
    with publishing(
        spark, edits_dir, f"{EDITED}/{dataset}", restored=version
    ) as snapshot:
        snapshot.carried["rows"] = versions[version].files("rows")
        snapshot.write("rows", versions[version].read_files("rows", []))
    return snapshot


def compact_small_files(
    spark: SparkSession, edits_dir: str, dataset: str, min_rows: int = SMALL_FILE_ROWS
) -> Snapshot:
    """Sort and compact the files with fewer than ``min_rows`` rows, and publish the result as a new version.

    Edits leave these small files behind. If there are fewer than two, return the latest version unchanged.
    """
    latest = require_latest_snapshot(spark, edits_dir, f"{EDITED}/{dataset}")
    row_counts = (
        latest.read("rows")
        .select(F.expr(SOURCE_FILE_SQL).alias("file"))
        .groupBy("file")
        .count()
    )
    small_files = set(latest.files("rows")) - {
        row.file for row in row_counts.filter(F.col("count") >= min_rows).collect()
    }
    return (
        rewrite_files(latest, edits_dir, dataset, small_files, lambda df: df)
        if len(small_files) > 1
        else latest
    )
