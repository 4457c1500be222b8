"""Tall-and-skinny QR (TSQR), which reduces a numeric table to a small triangular matrix.

Least squares and PCA give the same result on the R factor as on the full table. Unlike forming the
Gram matrix, QR does not square the condition number, which matters for poorly scaled and highly
correlated columns such as the demand variances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

# Variation below this fraction of a column's scale is treated as rounding error.
RANK_TOLERANCE = 1e-10

_PARTIAL_FACTOR_SCHEMA = "r array<double>, row_count bigint"
_MERGE_TASKS = 8


class TriangularFactor(NamedTuple):
    """The square factor ``r`` of a matrix ``A``, with ``r.T @ r == A.T @ A``, and A's row count."""

    r: np.ndarray
    row_count: int


def compute_triangular_factor(
    df: DataFrame, columns: Sequence[Column | str]
) -> TriangularFactor:
    """Compute the R factor of the QR decomposition of ``columns``, which must be non-null numbers.

    Each partition is reduced to one small square matrix, and a fixed number of tasks merge those,
    so the data collected to the driver does not grow with the input.
    """
    num_cols = len(columns)

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r, row_count = np.zeros((num_cols, num_cols)), 0
        for batch in batches:
            block = batch["r"].flatten().to_numpy().reshape(-1, num_cols)
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
            row_count += int(batch["row_count"].to_numpy().sum())
        yield pa.RecordBatch.from_pydict({"r": [r.ravel()], "row_count": [row_count]})

    renamed = df.select(*columns).toDF(*(f"x{index}" for index in range(num_cols)))
    row_vector = array(*(col(name).cast("double") for name in renamed.columns))
    matrix_rows = renamed.select(row_vector.alias("r"), lit(1).alias("row_count"))
    partial_factors = matrix_rows.mapInArrow(
        factorize_partition, _PARTIAL_FACTOR_SCHEMA
    )
    merged_factors = (
        partial_factors.repartition(_MERGE_TASKS)
        .mapInArrow(factorize_partition, _PARTIAL_FACTOR_SCHEMA)
        .collect()
    )
    blocks = [
        np.zeros((num_cols, num_cols)),
        *(np.reshape(factor.r, (num_cols, num_cols)) for factor in merged_factors),
    ]
    return TriangularFactor(
        np.linalg.qr(np.vstack(blocks), mode="r"),
        sum(factor.row_count for factor in merged_factors),
    )


def column_scales(factor: TriangularFactor) -> np.ndarray:
    """Return each column's scale for rank checks: its norm, floored at that of a column of ones."""
    return np.maximum(
        np.linalg.norm(factor.r, axis=0), np.sqrt(max(factor.row_count, 1))
    )


def has_full_column_rank(matrix: np.ndarray, scales: np.ndarray) -> bool:
    """Return whether the columns are linearly independent, up to rounding error."""
    return bool(np.linalg.svd(matrix / scales, compute_uv=False).min() > RANK_TOLERANCE)
