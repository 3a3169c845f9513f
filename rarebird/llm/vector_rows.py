"""Vectors of a table as compact, numbered rows, and as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rarebird.session import work_path


def matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The vectors that a binary column holds, one a row; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // np.dtype(dtype).itemsize
    if not len(sizes):
        return np.zeros((0, 0), dtype)
    values = np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)
    if sizes.min() == sizes.max():
        return values.reshape(len(sizes), -1)
    table = np.zeros((len(sizes), sizes.max()), dtype)
    table[np.arange(sizes.max()) < sizes[:, None]] = values
    return table


def same_width(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append zeros to the vectors of the narrower matrix."""
    width = max(one.shape[1], other.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (one, other))


def stored_vectors(rows: DataFrame, convert: Callable[[np.ndarray], np.ndarray], zeros: bool = True) -> DataFrame:
    """Write ``rows`` with a number ``row`` and ``vector``, the converted ``embedding``, and read them back.

    Rows without an id, without a vector or with a component that is null or not finite
    are left out, and so are vectors of only zeros unless ``zeros``.  Numbers stay as
    written, so every later pass names the same rows alike.
    """
    others = [c for c in rows.columns if c != "embedding"]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            vectors = batch["embedding"]
            values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            count = lambda bad: np.diff(np.concatenate([[0], np.cumsum(bad)])[np.concatenate([[0], ends])])
            good = (count(~np.isfinite(values)) == 0) & ~pc.is_null(vectors).to_numpy(zero_copy_only=False) & ~pc.is_null(batch["vec_id"]).to_numpy(zero_copy_only=False)
            if not zeros:
                good &= count(values != 0) > 0
            keep = pa.array(np.flatnonzero(good))
            data = convert(values[np.repeat(good, sizes)])
            offsets = np.concatenate([[0], np.cumsum(sizes[good])]) * data.itemsize
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(keep), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(keep)) + number), *[batch[c].take(keep) for c in others], packed], ["row", *others, "vector"])
            number += len(keep)

    path = work_path(rows.sparkSession, "vectors")
    schema = T.StructType([T.StructField("row", T.LongType()), *[rows.schema[c] for c in others], T.StructField("vector", T.BinaryType())])
    rows.mapInArrow(store, schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
