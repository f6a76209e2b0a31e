"""Process Arrow batches in chunks so that task memory usage is independent of the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_CHUNK_SIZE = 1 << 20


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``chunk_size``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + chunk_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's element count, with 0 for null. Structs use their first field."""
    if pa.types.is_struct(values.type):
        return value_lengths(values.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    chunk_size: int = _CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of about ``chunk_size`` bytes or list elements."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(value_lengths(batch), chunk_size):
                yield func(batch[row_slice])

    return F.arrow_udf(apply_in_chunks, from_arrow_type(result_type))


def elementwise_udf(
    func: Callable, result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value."""
    return chunked_udf(
        lambda values: pa.array(map(func, values.to_pylist()), result_type), result_type
    )
