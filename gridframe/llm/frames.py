"""Shared Spark helpers for the text operators: batching, ID deduplication, sampling and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.llm.arrays import counts_to_offsets, run_offsets
from gridframe.operators.graph import connected_components
from gridframe.session import stage, stage_and_count

SLICE_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
BROADCAST_IDS = 2_000_000
# Per-row overhead added to the size of the first column, so that slices of short rows are also bounded.
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def _repair_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 in the first column with U+FFFD. Spark allows invalid bytes in strings."""
    try:
        batch[0].validate(full=True)
    except pa.ArrowInvalid:
        texts = [
            text and text.decode(errors="replace")
            for text in batch[0].cast(pa.large_binary()).to_pylist()
        ]
        return batch.set_column(0, batch.field(0), pa.array(texts, batch[0].type))
    return batch


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their first column, so that no slice exceeds ``size`` by more than one row."""
    for batch in map(_repair_utf8, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[0].type)
            else pc.binary_length
        )
        row_offsets = counts_to_offsets(
            length_fn(batch[0]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )[:-1]
        boundaries = run_offsets(row_offsets // size)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, so that files do not accumulate in iterative writes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_null_columns(columns: Columns, *names: str) -> Columns:
    """Return ``columns`` with an all-null column for each of ``names``, for tables that mix several record types."""
    return {
        **columns,
        **dict.fromkeys(names, pa.nulls(len(next(iter(columns.values()))))),
    }


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def make_struct_udf(
    kernel: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create a UDF that returns one struct per row. ``kernel`` receives slices of the arguments as Arrow arrays."""
    _limit_arrow_batch_size(SparkSession.active())
    build_batch = _make_batch_builder(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        return pa.concat_arrays(
            [
                build_batch(kernel(*chunk.columns)).to_struct_array()
                for chunk in slice_batches([batch])
            ]
        )

    # Otherwise Catalyst would inline the UDF into a filter on its result and evaluate it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing columns of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    struct_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(struct_col, struct)
        .drop(*field_names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to the batches of each partition after splitting them with :func:`slice_batches`."""
    _limit_arrow_batch_size(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: map(build_batch, kernel(slice_batches(batches, size))), schema
    )


def map_groups(df: DataFrame, key: str, kernel: Kernel, schema: str) -> DataFrame:
    """Group by ``key`` and apply ``kernel`` to the batches of each group."""
    build_batch = _make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, kernel(batches))
        pa.default_memory_pool().release_unused()

    return df.groupBy(key).applyInArrow(apply, schema)


def map_ordered_groups(
    df: DataFrame, key: str, phase_col: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but stream each group sorted by ``phase_col``, with a single phase per batch."""
    _limit_arrow_batch_size(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.union1d(
                *(
                    run_offsets(batch[name].to_numpy(zero_copy_only=False))
                    for name in (key, phase_col)
                )
            )
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_into_runs(batches), lambda run: run[key][0].as_py()
        ):
            yield from map(build_batch, kernel(group))
        pa.default_memory_pool().release_unused()

    return (
        df.repartition(key)
        .sortWithinPartitions(key, phase_col)
        .mapInArrow(apply, schema)
    )


def select_ids_for_join(staged_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` from a staged DataFrame, with a broadcast hint if it has at most ``BROADCAST_IDS`` rows."""
    ids = staged_df.select("doc_id")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def join_document_text(documents: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Join document ``text`` to ``staged_df`` on ``doc_id``, filtering first to avoid shuffling unmatched texts."""
    matched_docs = documents.select("doc_id", "text").join(
        select_ids_for_join(staged_df), "doc_id", "left_semi"
    )
    return matched_docs.join(staged_df, "doc_id").select("text", *staged_df.columns)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Among duplicates, keep the row whose ``text`` sorts last."""
    valid_docs = documents.where("doc_id IS NOT NULL")
    duplicate_counts, num_duplicate_ids = stage_and_count(
        valid_docs.groupBy("doc_id").count().where("count > 1"), "repeated-ids"
    )
    if not num_duplicate_ids:
        return valid_docs
    duplicate_ids = select_ids_for_join(duplicate_counts)
    row = F.struct("*")
    duplicates = valid_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", "text", row.alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated.select("row.*")
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def hash_to_unit_interval(*keys: str) -> Column:
    """Hash the ``keys`` columns to a deterministic value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def oversampling_fraction(size: int, population: int) -> float:
    """Return a sampling fraction that yields at least ``size`` rows with high probability and limited excess."""
    return (2 * size + 50) / max(population, 1)


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows uniformly and deterministically. Only about twice that many pass the scan."""
    sample_key = hash_to_unit_interval(*df.columns)
    return (
        df.where(sample_key <= oversampling_fraction(size, df.count()))
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(size)
    )


def lowest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the ``src``/``dst`` edges with the minimum vertex of its connected ``component``."""
    labels = stage(
        connected_components(edges.select(F.lit(0).alias("graph"), "src", "dst")),
        "labels",
    )
    min_vertices = stage(
        labels.groupBy("component").agg(F.min("vertex").alias("lowest")), "lowest"
    )
    return labels.join(min_vertices, "component").select(
        "vertex", F.col("lowest").alias("component")
    )
