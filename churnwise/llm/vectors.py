"""Reading embedding vectors as exact whole numbers."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**62  # larger products of value and scale count as this one


def sound_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector has only finite entries, and the vectors' length.

    Null and empty vectors and those with a null, NaN or infinite entry are left
    out. So are vectors of another length than most have; of equally common
    lengths the greatest counts. The length is 0 if nothing is left.
    """
    entries = F.col(column)
    finite: Column = ((F.size(F.array_compact(entries)) == F.size(entries)) & (F.array_max(entries) < float("inf"))
                      & (F.array_min(entries) > float("-inf")))
    sound = vectors.filter(finite)
    common = sound.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else 0
    return sound.filter(F.size(entries) == length), length


def whole_numbers(batch: pa.RecordBatch, scale: int, exact_below: int, column: str = "embedding") -> np.ndarray:
    """floor(``scale`` * entry) with a row for each vector: 64-bit integers, or Python's if one reaches ``exact_below``."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        x = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).reshape(batch.num_rows, -1)
    if x.size and np.abs(x).max() >= exact_below:
        return np.frompyfunc(int, 1, 1)(x)
    return x.astype(np.int64)


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The batches cut to slices that fit the processor's cache."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def decimals(values) -> pa.Array:
    """Python integers as decimals, so that Spark can add them exactly."""
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))
