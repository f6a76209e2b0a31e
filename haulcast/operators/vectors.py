"""NumPy helpers for Spark tasks: convert between array columns and matrices, and sum per-partition results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_FETCHED_PARTS = 64


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_array_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one array of doubles per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols,
        matrix.astype(np.float64).ravel(),
    )


def sum_over_tasks(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    max_collected_partitions: int = _MAX_FETCHED_PARTS,
) -> np.ndarray:
    """Reduce each partition of ``df`` to a fixed-length vector and return the element-wise sum.

    Up to ``max_collected_partitions`` vectors are summed on the driver. Above that, Spark sums them before collecting.
    """

    def emit_partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = aggregate_partition(batch for batch in batches if batch.num_rows)
        yield pa.record_batch({"part": as_array_column(partial_sum[None, :])})

    partial_sums = df.mapInArrow(emit_partial_sum, "part array<double>")
    if df.rdd.getNumPartitions() <= max_collected_partitions:
        return np.sum(
            [partial_sum for (partial_sum,) in partial_sums.collect()], axis=0
        )
    sums = partial_sums.select(F.posexplode("part")).groupBy("pos").sum("col").collect()
    return np.array([value for _, value in sorted(sums)])
