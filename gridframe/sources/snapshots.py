"""Atomic job output using plain Parquet snapshots.

A job writes its tables to a new directory, ``<output>/<name>/<number>-<token>/``, and commits by adding a
``published.json`` marker. Readers use the highest-numbered directory with a marker. An interrupted run leaves the
previous output readable, a successful run fully supersedes it, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridframe.session import resolve_hadoop_path, run_concurrently, create_scratch_dir

log = logging.getLogger(__name__)

MARKER_FILE = "published.json"
SOURCE_FILE_SQL = "substring_index(_metadata.file_path, '/', -3)"
_SNAPSHOT_DIR_PATTERN = re.compile(r"\d{8}-[0-9a-f]{8}")
_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class Partition(NamedTuple):
    """A static partition: rows that share the same partition values, given by ``labels``.

    Writing directly to the partition directory avoids the per-task sort that Spark does for dynamic partitioning.
    """

    rows: DataFrame
    labels: Mapping[str, str]

    def write(self, root: str) -> None:
        """Write the rows to their partition directory under ``root``."""
        escape = partial(
            _RESERVED_PATH_CHARS.sub, lambda match: f"%{ord(match[0]):02X}"
        )
        partition_dirs = (
            f"{column}={escape(value)}" for column, value in self.labels.items()
        )
        self.rows.drop(*self.labels).write.parquet("/".join([root, *partition_dirs]))


@dataclass
class Snapshot:
    """The output of one run: named tables, their schemas, and metadata (``facts``) such as the data version.

    ``carried`` lists each table's files reused from earlier snapshots, in the path format returned by :meth:`files`.
    """

    spark: SparkSession
    path: str
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    carried: dict[str, list[str]] = field(default_factory=dict)

    def folder(self, table: str) -> str:
        """Return the directory of a table or export in this snapshot."""
        return f"{self.path}/{table}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.folder(table))
        self.schemas[table] = dict(df.dtypes)
        return self.read(table)

    def write_together(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and read them back in argument order."""
        return run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )

    def write_partitions(
        self, table: str, partitions: Sequence[Partition]
    ) -> DataFrame:
        """Write a table's partitions concurrently and read the table back."""
        run_concurrently(
            self.spark,
            *(partial(partition.write, self.folder(table)) for partition in partitions),
        )
        self.schemas[table] = dict.fromkeys(partitions[0].labels, "string") | dict(
            partitions[0].rows.dtypes
        )
        return self.read(table)

    def write_parts(
        self,
        table: str,
        parts: Sequence[DataFrame | Partition],
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write independent DataFrames concurrently to a single table and read it back.

        Spark optimises several small plans much faster than their union. The table schema merges ``columns``
        with the schemas of all parts; columns missing from a part are read as null.
        """
        writers = (
            (
                p.write
                if isinstance(p, Partition)
                else p.write.partitionBy(*partition_by).parquet
            )
            for p in parts
        )
        run_concurrently(
            self.spark,
            *(
                partial(write, f"{self.folder(table)}/part={n}")
                for n, write in enumerate(writers)
            ),
        )
        part_dfs = (
            part.rows if isinstance(part, Partition) else part for part in parts
        )
        self.schemas[table] = {
            **columns,
            **{name: dtype for df in part_dfs for name, dtype in df.dtypes},
        }
        return self.read(table)

    def report(self, table: str, report_df: DataFrame) -> None:
        """Write a data quality report and log a warning if it is not empty."""
        observation = Observation()
        self.write(
            table, report_df.observe(observation, F.expr("count(*) AS findings"))
        )
        if observation.get["findings"]:
            log.warning(
                "%s: %d rows, see %s",
                table,
                observation.get["findings"],
                self.folder(table),
            )

    def report_together(self, **reports: DataFrame) -> None:
        """Write independent reports concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.report, table, df) for table, df in reports.items()),
        )

    def export_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV files with a header row for use outside Spark."""
        df.write.partitionBy(*partition_by).csv(
            self.folder(name), header=True, escape='"'
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from this snapshot using the schema it was written with."""
        return self.read_files(table, [self._own(table), *self.carried.get(table, ())])

    def files(self, table: str) -> list[str]:
        """List an unpartitioned table's files as ``<snapshot>/<table>/<file>``, matching ``SOURCE_FILE_SQL``."""
        file_names = (
            name
            for name in list_dir(self.spark, self.folder(table))
            if name.endswith(".parquet")
        )
        return [
            *(f"{self._own(table)}/{name}" for name in file_names),
            *self.carried.get(table, ()),
        ]

    def read_files(self, table: str, files: Iterable[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`, which may be empty."""
        columns = self.schemas[table]
        root = self.path.rpartition("/")[0]
        reader = self.spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        )
        return reader.parquet(*(f"{root}/{name}" for name in files)).select(*columns)

    def _own(self, table: str) -> str:
        return f"{self.path.rpartition('/')[2]}/{table}"


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of an output directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def _list_snapshot_dirs(spark: SparkSession, root: str) -> list[str]:
    """Return the names of all snapshot directories under ``root``, including unpublished ones, newest first."""
    return list(
        filter(_SNAPSHOT_DIR_PATTERN.fullmatch, reversed(list_dir(spark, root)))
    )


def _publish(snapshot: Snapshot) -> None:
    fs, pending_path = resolve_hadoop_path(
        snapshot.spark, f"{snapshot.path}/{MARKER_FILE}.pending"
    )
    manifest = {
        "schemas": snapshot.schemas,
        "facts": snapshot.facts,
        "carried": snapshot.carried,
    }
    stream = fs.create(pending_path, False)
    try:
        stream.write(json.dumps(manifest, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(
        pending_path,
        resolve_hadoop_path(snapshot.spark, f"{snapshot.path}/{MARKER_FILE}")[1],
    ):
        raise OSError(f"Could not publish {snapshot.path}")


@contextmanager
def publishing(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    after: Snapshot | None = None,
    **facts: Any,
) -> Iterator[Snapshot]:
    """Yield a new snapshot of ``name`` and publish it only if the block exits without an exception.

    Without ``output_dir``, the snapshot is written to scratch space and lasts for the lifetime of the application.
    If the latest snapshot is already known, pass it as ``after`` to avoid listing the existing ones.
    """
    root = f"{output_dir or create_scratch_dir(spark, 'output')}/{name}"
    existing_dirs = (
        [after.path.rpartition("/")[2]] if after else _list_snapshot_dirs(spark, root)
    )
    sequence_number = (
        max((int(dir_name[:8]) for dir_name in existing_dirs), default=0) + 1
    )
    snapshot = Snapshot(
        spark, f"{root}/{sequence_number:08d}-{uuid.uuid4().hex[:8]}", facts=facts
    )
    yield snapshot
    _publish(snapshot)


def iter_snapshots(
    spark: SparkSession, output_dir: str, name: str
) -> Iterator[Snapshot]:
    """Yield the published snapshots of ``name``, newest first."""
    for dir_name in _list_snapshot_dirs(spark, f"{output_dir}/{name}"):
        path = f"{output_dir}/{name}/{dir_name}"
        fs, marker_path = resolve_hadoop_path(spark, f"{path}/{MARKER_FILE}")
        if fs.exists(marker_path):
            stream = fs.open(marker_path)
            try:
                manifest = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
            yield Snapshot(spark, path, **manifest)


def read_history(snapshot: Snapshot, table: str) -> DataFrame:
    """Read ``table`` from all published snapshots of the same name, using a semi join against the marker files."""
    spark = snapshot.spark
    root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", snapshot.path.rpartition("/")[0])
    snapshot_dir = F.regexp_extract(
        "_metadata.file_path", f".*/({_SNAPSHOT_DIR_PATTERN.pattern})/", 1
    ).alias("_folder")
    markers_df = spark.read.text(f"{root}/*/{MARKER_FILE}", wholetext=True).select(
        snapshot_dir
    )
    history_df = spark.read.schema(snapshot.read(table).schema).parquet(
        f"{root}/*/{table}"
    )
    return (
        history_df.select("*", snapshot_dir)
        .join(markers_df, "_folder", "left_semi")
        .drop("_folder")
    )


def find_latest_snapshot(
    spark: SparkSession, output_dir: str, name: str
) -> Snapshot | None:
    """Return the latest published snapshot of ``name``, or ``None`` if there is none."""
    return next(iter_snapshots(spark, output_dir, name), None)


def find_up_to_date_snapshot(
    spark: SparkSession, output_dir: str, name: str, facts: Mapping[str, Any]
) -> Snapshot | None:
    """Return the latest published snapshot of ``name`` if its metadata equals ``facts``, so it can be reused."""
    snapshot = find_latest_snapshot(spark, output_dir, name)
    return (
        snapshot
        if snapshot and snapshot.facts == json.loads(json.dumps(facts))
        else None
    )


def require_latest_snapshot(
    spark: SparkSession, output_dir: str, name: str
) -> Snapshot:
    """Return the latest published snapshot of ``name``, or raise ``FileNotFoundError`` if there is none."""
    snapshot = find_latest_snapshot(spark, output_dir, name)
    if snapshot is None:
        raise FileNotFoundError(
            f"Nothing has been published as {name!r} in {output_dir}"
        )
    return snapshot
