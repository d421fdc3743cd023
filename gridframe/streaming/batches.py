"""Read a table as a stream and process each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from gridframe.session import resolve_hadoop_path, scratch_scope
from gridframe.sources.snapshots import Snapshot, find_latest_snapshot, publishing
from gridframe.sources.tables import SCHEMAS, table_path

BATCH_BYTES = 16 << 30
MIN_BATCHES = 3
FILES_PER_BATCH = 6

BatchStep = Callable[[DataFrame, Snapshot, Snapshot | None], None]


def _split_single_file_table(
    df: DataFrame, fingerprint: list[int], work_dir: str, num_files: int
) -> str:
    """Copy a single-file table into multiple files and return their directory. Restarts reuse the existing copy."""
    landing = find_latest_snapshot(df.sparkSession, work_dir, "landing")
    if landing is None:
        with publishing(
            df.sparkSession, work_dir, "landing", fingerprint=fingerprint
        ) as landing:
            df.write.option("maxRecordsPerFile", ceil(df.count() / num_files)).parquet(
                landing.folder("rows")
            )
    if landing.facts["fingerprint"] != fingerprint:
        raise ValueError(
            "The input file has changed since the stream began. Deliver new rows as files in a folder."
        )
    return landing.folder("rows")


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    work_dir: str,
    batch_bytes: int,
    filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Stream an input table through ``filter_rows``, in micro-batches of at most ``batch_bytes`` or one larger file.

    A directory is monitored in place, so files added later are picked up. A single file cannot span micro-batches,
    so it is first split into enough files under ``work_dir`` for at least ``MIN_BATCHES`` batches.
    """
    path = table_path(input_dir, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    rate_limit = {"maxBytesPerTrigger": batch_bytes}
    if status.isFile():
        num_files = FILES_PER_BATCH * max(
            MIN_BATCHES, ceil(status.getLen() / batch_bytes)
        )
        path = _split_single_file_table(
            filter_rows(df),
            [status.getLen(), status.getModificationTime()],
            work_dir,
            num_files,
        )
        rate_limit = {"maxFilesPerTrigger": FILES_PER_BATCH}
    return filter_rows(
        spark.readStream.schema(df.schema).options(**rate_limit).parquet(path)
    )


def make_idempotent_batch_writer(
    spark: SparkSession, step: BatchStep, output_dir: str, name: str
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that calls ``step`` with the batch, a new snapshot and the previous one.

    The batch ID is published together with the data. A batch replayed after a restart is therefore skipped
    if it was already published, and reprocessed from the previous snapshot otherwise.
    """
    previous = find_latest_snapshot(spark, output_dir, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal previous
        metadata = {
            "stream_id": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            "batch_id": batch_id,
        }
        if previous and previous.facts["stream_id"] != metadata["stream_id"]:
            raise RuntimeError(
                f"The progress folder of {name} was lost, so what has been applied is unknown."
            )
        if previous is None or previous.facts["batch_id"] < batch_id:
            with scratch_scope(), publishing(
                batch.sparkSession, output_dir, name, previous, **metadata
            ) as snapshot:
                step(batch, snapshot, previous)
            previous = snapshot

    return write_batch


def process_available_batches(
    stream: DataFrame, step: BatchStep, output_dir: str, name: str
) -> None:
    """Process all data that has arrived since the last run into the output ``name``, then stop the query."""
    writer = stream.writeStream.foreachBatch(
        make_idempotent_batch_writer(stream.sparkSession, step, output_dir, name)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_dir}/{name}/progress"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
