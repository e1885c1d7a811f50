"""Vectors as whole numbers in numpy: which rows take part, and how their components are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value

ship_by_value(__name__)

# Components are kept as 32-bit integers below this size, so sums of their products are exact.
LARGEST = 2**26


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has components, and holds no null, NaN or infinity."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * component) as a matrix; every vector must have the same length."""
    lengths = np.unique(pc.list_value_length(vectors).to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths[:5].tolist()}")
    flat = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST / scale:g} in size")
    return flat.astype(np.int32).reshape(len(vectors), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    data = np.ascontiguousarray(rows)
    size = data.dtype.itemsize * int(np.prod(data.shape[1:]))
    ends = np.arange(len(data) + 1, dtype=np.int64) * size
    wide = pa.Array.from_buffers(pa.large_binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return wide.cast(pa.binary())


def unpacked(column: pa.Array, dtype: str | type) -> np.ndarray:
    """The matrix whose rows ``packed`` turned into binary values."""
    wide = column.cast(pa.large_binary())
    edges = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data.view(dtype).reshape(len(wide), -1) if len(wide) else np.zeros((0, 0), dtype)


def to_points(column: str, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the vector column by ``point``, its whole components packed."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others = [c for c in batch.schema.names if c != column]
                point = packed(whole_components(batch.column(column), scale))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), point], names=[*others, "point"])

    return convert
