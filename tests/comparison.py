"""Helpers for comparing a Spark result with a DuckDB query over the same input directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.sources.tables import SCHEMAS, table_path


def run_duckdb_query(sql: str, input_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each input table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(input_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order.

    Floats are compared with a tolerance, because summation order affects rounding.
    """
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        example = f"{actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"
        assert matches.all(), f"{name} differs in {(~matches).sum()} rows: {example}"
