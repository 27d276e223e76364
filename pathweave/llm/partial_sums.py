"""Adds up numpy arrays that the partitions of a job produce."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column(0):
            part = np.frombuffer(row.as_py(), dtype=np.float64)
            total = part.copy() if total is None else np.add(total, part, out=total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def sum_arrays(parts: DataFrame, fan_in: int = 16) -> np.ndarray | None:
    """Sum of the float64 arrays in the binary column ``part``; None without rows.

    Arrays are added in tasks of about ``fan_in`` each, then those sums in one
    task, so the driver receives one array however many partitions there are.
    """
    groups = max(1, parts.rdd.getNumPartitions() // fan_in)
    added = parts.repartition(groups, F.monotonically_increasing_id()).mapInArrow(_add, "part binary")
    rows = added.repartition(1).mapInArrow(_add, "part binary").collect()
    return np.frombuffer(bytes(rows[0][0]), dtype=np.float64) if rows else None
