"""Tables of a fixed number of cells, filled by every task and added up by Spark.

Counts over a whole corpus often need only so many cells: a histogram of token ids,
a sketch of frequencies, a gradient.  Each task fills one array and sends it in
pieces, in the narrowest type that holds them.  Pieces are added in two steps, so no
task receives more than the square root of the number of tasks, and the driver
receives one array of the fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE = 1 << 16
PARTITIONS_A_TASK = 16
_SCHEMA = "piece int, part int, kind string, cells binary"


def summed(df: DataFrame, fill: Callable[[Iterable[pa.RecordBatch]], np.ndarray], cells: int, dtype: str) -> np.ndarray:
    """Add up the arrays of ``cells`` values that ``fill`` makes from each task's rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.ascontiguousarray(fill(batches), dtype=dtype)
        part = TaskContext.get().partitionId()
        for piece in range(math.ceil(cells / PIECE)):
            values = table[piece * PIECE : (piece + 1) * PIECE]
            if values.any():
                if values.dtype.kind in "iu" and values.min() >= 0:
                    values = values.astype(np.min_scalar_type(values.max()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "piece": pa.array([piece], pa.int32()), "part": pa.array([part], pa.int32()), "kind": pa.array([values.dtype.str]),
                        "cells": pa.array([values.tobytes()], pa.binary()),
                    }
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, keys = None, None
        for batch in batches:
            for kind, cell in zip(batch["kind"].to_pylist(), batch["cells"], strict=True):
                values = np.frombuffer(cell.as_buffer(), dtype=kind)
                total = values.astype(dtype) if total is None else total + values.astype(dtype)
            keys = keys or {"piece": batch["piece"][:1], "part": batch["part"][:1]}
        if total is not None:
            yield pa.RecordBatch.from_pydict(keys | {"kind": pa.array([total.dtype.str]), "cells": pa.array([total.tobytes()], pa.binary())})

    # Every task sends a whole table, so small partitions share one.
    tasks = max(2 * df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions() // PARTITIONS_A_TASK)
    pieces = df.coalesce(tasks).mapInArrow(partial, _SCHEMA)
    width = math.isqrt(tasks)
    first = pieces.selectExpr("piece", f"part % {width} AS part", "kind", "cells").groupBy("piece", "part").applyInArrow(add, _SCHEMA)
    total = np.zeros(cells, dtype=dtype)
    for row in first.selectExpr("piece", "0 AS part", "kind", "cells").groupBy("piece").applyInArrow(add, _SCHEMA).collect():
        values = np.frombuffer(row.cells, dtype=dtype)
        total[row.piece * PIECE : row.piece * PIECE + len(values)] = values
    return total
