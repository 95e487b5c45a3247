"""Embedding vectors inside Spark columns and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector that is not NULL and has no NULL, NaN or infinite component."""
    # NaN compares as larger than infinity.
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(sound, F.lit(False))


def matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch as rows, shorter ones filled up with zeros, and their lengths."""
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width), lengths
    rows = np.zeros((len(lengths), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows, lengths


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(np.ascontiguousarray(rows).ravel()))


def summed(parts: DataFrame, key: str, values: str) -> Iterator[tuple[int, int, int]]:
    """(key, place, exact sum) over the arrays of integers that tasks have summed up before."""
    cells = parts.select(key, F.posexplode(values).alias("place", "value"))
    sums = cells.groupBy(key, "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("sum"))
    return ((r[key], r["place"], int(r["sum"])) for r in sums.collect())
