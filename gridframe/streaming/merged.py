"""Merge-on-read tables whose write cost scales with the batch size rather than the table size.

Data arrives one region at a time and covers whole years, so every batch would fully rewrite a time-partitioned
table. Instead, each batch is aggregated separately and appended as a new part, as in an LSM tree. Once a
generation has enough parts, they are compacted with the next batch. This keeps the number of parts small, and
each row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.sets import create_literal_df
from gridframe.sources.snapshots import Snapshot

PARTS_PER_GENERATION = 2
ROWS_PER_FILE = 100_000


def read_parquet_dirs(
    spark: SparkSession, schema: str, folders: Iterable[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    folders = list(folders)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*folders) if folders else create_literal_df(spark, schema, [])


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with a given name and schema.

    ``combine`` aggregates to one row per key and must be safe to reapply to partial results.

    ``filed_by`` is an optional clustering column with a bounded history per value. Each part is sorted by it and
    ``ts``, written as small files, and given a data-skipping index of the min and max day per value and file.

    ``split`` optionally separates rows with a unique key from potential duplicates, so that the unique rows
    can be written without a shuffle.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    filed_by: str | None = None
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None

    def _generations(self, snapshot: Snapshot | None) -> dict[str, int]:
        """Return a mapping of part directory to compaction generation."""
        return dict(snapshot.facts[self.name]) if snapshot else {}

    def near(self, snapshot: Snapshot | None, lookup_keys: DataFrame) -> DataFrame:
        """Read uncombined rows from only the files that may contain a key and ``day`` in ``lookup_keys``."""
        spark, files = lookup_keys.sparkSession, []
        if parts := self._generations(snapshot):
            index = spark.read.parquet(*(f"{part}_index" for part in parts))
            matches = index.join(lookup_keys, self.filed_by).filter(
                "day BETWEEN first_day AND last_day"
            )
            files = [row.file for row in matches.select("file").distinct().collect()]
        return read_parquet_dirs(spark, self.schema, files)

    def _write_indexed(self, df: DataFrame, part_dir: str) -> None:
        sorted_df = self.combine(
            df.repartitionByRange(self.filed_by)
        ).sortWithinPartitions(self.filed_by, "ts")
        sorted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(part_dir)
        file_path = F.concat(F.lit(f"{part_dir}/"), "_metadata.file_name").alias("file")
        day_bounds = F.expr("date(min(ts)) AS first_day"), F.expr(
            "date(max(ts)) AS last_day"
        )
        written_df = read_parquet_dirs(df.sparkSession, self.schema, [part_dir])
        written_df.groupBy(self.filed_by, file_path).agg(*day_bounds).write.parquet(
            f"{part_dir}_index"
        )

    def read(self, spark: SparkSession, snapshot: Snapshot | None) -> DataFrame:
        """Read the table as of ``snapshot``, with one row per key."""
        df = read_parquet_dirs(spark, self.schema, self._generations(snapshot))
        return self.combine(df) if len(self._generations(snapshot)) > 1 else df

    def merge(
        self, df: DataFrame, snapshot: Snapshot, previous: Snapshot | None
    ) -> None:
        """Merge ``df`` into the table as of ``previous`` and record the result in ``snapshot``."""
        parts, generation = self._generations(previous), 0
        while list(parts.values()).count(generation) >= PARTS_PER_GENERATION:
            generation += 1
        retained_parts = {
            part_dir: part_gen
            for part_dir, part_gen in parts.items()
            if part_gen >= generation
        }
        to_compact = read_parquet_dirs(
            snapshot.spark, self.schema, sorted(parts.keys() - retained_parts.keys())
        )
        if self.filed_by:
            self._write_indexed(to_compact.unionByName(df), snapshot.folder(self.name))
        elif self.split:
            unique_rows, duplicate_candidates = self.split(to_compact.unionByName(df))
            snapshot.write(
                self.name, unique_rows.unionByName(self.combine(duplicate_candidates))
            )
        else:
            snapshot.write(self.name, self.combine(to_compact.unionByName(df)))
        snapshot.facts[self.name] = retained_parts | {
            snapshot.folder(self.name): generation
        }
