"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

The components are computed by bidiagonalising the centred vectors (see :mod:`bidiagonal`), so the covariance matrix is
never formed. The deduplicated vectors are materialised once, each packed into a binary value. Every iteration scans
that table without shuffling it, and each task emits only one partial sum per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import counts_to_offsets
from gridframe.llm.bidiagonal import truncated_svd
from gridframe.llm.frames import (
    Columns,
    map_slices,
    make_struct_udf,
    with_struct_fields,
)
from gridframe.session import scratch_scope, stage

# Larger values would overflow the sum of squares.
MAX_ABS_VALUE = 1e100
SUMS_PER_TASK = 64


@dataclass(frozen=True)
class Whitener:
    """A whitening model fitted on ``count`` distinct vectors.

    ``sums`` holds the per-dimension sums and ``variance`` is the trace of the population covariance (divisor ``count``).
    ``components`` holds its leading unit eigenvectors as rows, and ``deviations`` the square roots of their eigenvalues.
    ``identity_error`` is the measured maximum absolute difference between the whitened covariance and the identity.
    """

    count: int
    sums: np.ndarray
    variance: float
    components: np.ndarray
    deviations: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.variance


@dataclass(frozen=True)
class _RowMatrix:
    """A distributed matrix stored as a materialised table, each row packing ``width`` values of dtype ``kind``."""

    rows: DataFrame
    width: int
    kind: type

    @classmethod
    def write(cls, vectors: DataFrame, width: int, kind: type) -> _RowMatrix:
        def pack_rows(batch: pa.RecordBatch) -> Columns:
            values = pc.list_flatten(batch[0]).to_numpy().astype(kind)
            row_type = pa.binary(width * values.itemsize)
            return {
                "row": pa.Array.from_buffers(
                    row_type, len(batch), [None, pa.py_buffer(values)]
                )
            }

        return cls(
            stage(
                map_slices(vectors, partial(map, pack_rows), "row binary"), "vectors"
            ),
            width,
            kind,
        )

    def total(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], output_size: int
    ) -> np.ndarray:
        """Apply ``batch_fn``, which returns ``output_size`` values, to each batch of rows and sum the results."""
        width, kind = self.width, self.kind

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partial_sum = np.zeros(output_size)
            for batch in batches:
                values = np.frombuffer(
                    pa.concat_arrays([batch[0]]).buffers()[2], kind, len(batch) * width
                )
                partial_sum += batch_fn(values.reshape(-1, width))
            yield {"place": np.arange(output_size), "value": partial_sum}

        sums = (
            map_slices(self.rows, sum_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        return np.array(
            [
                value
                for _, value in sorted(
                    sums.coalesce(1 + output_size // SUMS_PER_TASK).collect()
                )
            ]
        )


def _valid_vector_or_null(column: str) -> Column:
    """Cast the vector to doubles; null if it is empty or any element is null, non-finite or exceeds ``MAX_ABS_VALUE``."""
    vector = F.col(column).cast("array<double>")
    return F.when(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) <= MAX_ABS_VALUE),
        vector,
    )


@scratch_scope()
def fit_whitener(
    embeddings: DataFrame, components: int = 16, column: str = "embedding"
) -> Whitener:
    """Fit up to ``components`` principal components on the distinct vectors in a numeric array column.

    Vectors are deduplicated before fitting. Those that are null or empty, or contain a null, non-finite or out-of-range
    element, are dropped, as are those whose length differs from the most common one (ties go to the larger length).
    Zero-variance directions are never returned, so an empty input or a single vector yields no components. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace. Each component's largest loading is positive.
    """
    if components < 1:
        raise ValueError("Ask for at least one component.")
    vectors = embeddings.select(_valid_vector_or_null(column).alias("vector")).filter(
        "vector IS NOT NULL"
    )
    width_stats = vectors.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("rows"),
        F.expr("bool_and(vector = CAST(vector AS array<float>)) AS fits_floats"),
    )
    most_common = width_stats.orderBy(F.desc("rows"), F.desc("width")).first()
    if most_common is None:
        return Whitener(0, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0), 0.0)
    width = most_common.width
    dtype = np.float32 if most_common.fits_floats else np.float64
    matrix = _RowMatrix.write(
        vectors.filter(F.size("vector") == width).distinct(), width, dtype
    )

    totals = matrix.total(
        lambda rows: np.append(rows.sum(axis=0, dtype=np.float64), len(rows)), width + 1
    )
    sums, count = totals[:-1], int(totals[-1])
    mean = sums / count
    sum_of_squares = matrix.total(lambda rows: np.square(rows - mean).sum(), 1)[0]

    def compute_batch_products(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        projected = centred @ weights
        return np.append(projected @ centred, projected @ projected)

    def compute_products(weights: np.ndarray) -> tuple[np.ndarray, float]:
        products = matrix.total(partial(compute_batch_products, weights), width + 1)
        return products[:-1], products[-1]

    squared_singular_values, eigenvectors = truncated_svd(
        compute_products, width, sum_of_squares, components
    )
    eigenvectors *= np.sign(
        np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    std_devs = np.sqrt(squared_singular_values / count)
    error = _compute_whitening_error(matrix, mean, eigenvectors.T / std_devs)
    return Whitener(
        count, sums, float(sum_of_squares / count), eigenvectors, std_devs, error
    )


def _compute_whitening_error(
    matrix: _RowMatrix, mean: np.ndarray, projection: np.ndarray
) -> float:
    """Whiten all rows and return the maximum absolute difference between their covariance and the identity."""
    num_components = projection.shape[1]

    def compute_moment_sums(rows: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([np.ones(len(rows)), (rows - mean) @ projection])
        return (whitened.T @ whitened).ravel()

    sums = matrix.total(compute_moment_sums, (num_components + 1) ** 2).reshape(
        num_components + 1, num_components + 1
    )
    moments = sums / sums[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def whiten(
    embeddings: DataFrame, whitener: Whitener, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and divided by its standard deviation.

    The result is null for vectors that :func:`fit_whitener` would drop. Rows are transformed independently, so duplicates
    are preserved and an empty input stays empty. An existing ``whitened`` column is replaced; all others are kept.
    """
    mean = whitener.sums / max(whitener.count, 1)
    projection = whitener.components.T / whitener.deviations

    def project(vectors: pa.Array) -> Columns:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        rows = pc.list_flatten(vectors).to_numpy().reshape(is_valid.sum(), len(mean))
        offsets = pa.array(
            counts_to_offsets(is_valid * projection.shape[1]), pa.int32()
        )
        values = ((rows - mean) @ projection).ravel()
        return {
            "whitened": pa.ListArray.from_arrays(
                offsets, values, mask=pa.array(~is_valid)
            )
        }

    vector = F.when(F.size(column) == len(mean), _valid_vector_or_null(column))
    return with_struct_fields(
        embeddings, make_struct_udf(project, "whitened array<double>")(vector)
    )
