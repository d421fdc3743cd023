"""Helpers for inspecting executed query plans and shuffle metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffle_row_counts(node.plan())
    node_counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for i in range(children.size())
        for count in shuffle_row_counts(children.apply(i))
    ]


def measure_shuffles(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return its :func:`shuffle_row_counts`."""
    df.toArrow()
    return shuffle_row_counts(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """Collect the :func:`measure_shuffles` results for every DataFrame written as Parquet inside the ``with`` block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        row_counts.extend(measure_shuffles(writer._df))

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield row_counts
