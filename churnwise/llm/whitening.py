"""Whitened embeddings, from a covariance that is computed exactly by polarisation.

Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b). So squares are all that is added up:
those of each centred dimension and those of the sum of any two dimensions. The
entries are whole numbers, hence all sums are exact, whatever the order in which tasks
deliver them. Only the sums reach the Spark driver, one for each pair of
dimensions, where the covariance matrix is put together and split into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table
from churnwise.llm.vectors import decimals, row_slices, sound_vectors, whole_numbers

SCALE, SHIFT, COMPONENTS = 1024, 100_000, 8
PLAIN = 1 << 24  # squares of smaller numbers add up within 64 bits over a slice
_LOW = 1 << 60   # sums are passed on in two parts, as they can be longer than a decimal


def _entries(batch: pa.RecordBatch, centre: np.ndarray | None = None) -> np.ndarray:
    x = whole_numbers(batch, SCALE, PLAIN >> 1) + SHIFT
    return x if centre is None else x - (centre.astype(np.int64) if x.dtype != object and abs(centre).max() < PLAIN else centre)


def _totals(width: int):
    """The sum of each dimension and the number of rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(width, object), 0
        for batch in row_slices(batches):
            total, count = total + _entries(batch).sum(axis=0), count + batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), decimals(total), pa.array([count] * width, pa.int64())],
                                         ["i", "total", "n"])
    return rows


def _squares(width: int, centre: np.ndarray):
    """For dimensions i <= j the sum of squares of their centred sum, or of the one dimension if they are equal."""
    first, second = np.triu_indices(width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first), object)
        for batch in row_slices(batches):
            x = np.ascontiguousarray(_entries(batch, centre).T)
            if x.dtype != object and np.abs(x).max(initial=0) >= PLAIN:
                x = x.astype(object)
            parts = []
            for i in range(width):
                pair = x[i:] + x[i]
                pair[0] = x[i]
                parts.append((pair * pair).sum(axis=1) if x.dtype == object else np.einsum("ij,ij->i", pair, pair))
            total = total + np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                          decimals(t // _LOW for t in total), decimals(t % _LOW for t in total)], ["i", "j", "high", "low"])
    return rows


def exact_covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, the sums of their dimensions and the covariance matrix with that number as divisor."""
    vectors = vectors.select("embedding")
    sums = (vectors.mapInArrow(_totals(width), "i int, total decimal(38,0), n long")
            .groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect())
    n, total = sums[0].n, [int(r.total) for r in sums]
    centre = [t // n for t in total]
    left = [t - n * c for t, c in zip(total, centre)]
    squares = {(r.i, r.j): int(r.high) * _LOW + int(r.low) for r in vectors.mapInArrow(
        _squares(width, np.array(centre, object)), "i int, j int, high decimal(38,0), low decimal(38,0)")
        .groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()}
    spread = {(i, j): n * s - (left[i] if i == j else left[i] + left[j]) ** 2 for (i, j), s in squares.items()}  # n*n*variance
    covariance = np.empty((width, width))
    for i, j in spread:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    return n, total, covariance


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit vectors as columns, whose largest entry is positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values, vectors * signs


def _projected(x: np.ndarray, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return ((x - centre).astype(np.float64) - rest) @ axes


def _cross_products(centre: np.ndarray, rest: np.ndarray, axes: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in row_slices(batches):
            white = _projected(_entries(batch), centre, rest, axes)
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])
    return rows


def _whitened_rows(n: int, total: list[int], centre: np.ndarray, rest: np.ndarray, axes: np.ndarray, explained: list, error: float | None):
    wrap = lambda values: np.array([int(v) % 2**64 for v in values], np.uint64)
    shares = np.array(explained, np.float64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            x = _entries(batch)
            white = np.full((batch.num_rows, len(explained)), np.nan)
            white[:, :axes.shape[1]] = _projected(x, centre, rest, axes)
            # Modulo 2**64 the sum is right whenever it fits; the estimate tells where it doesn't.
            away = (x.astype(np.uint64) if x.dtype != object else wrap(x.ravel()).reshape(x.shape)) * np.uint64(n) - wrap(total)
            deviation = (away * away).sum(axis=1).view(np.int64)
            estimate = ((n * ((x - centre).astype(np.float64) - rest)) ** 2).sum(axis=1)
            times = len(explained)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), times))),
                pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(batch.num_rows * times, n)),
                pa.array(np.repeat(deviation, times), mask=np.repeat((deviation < 0) | (estimate > 1.5 * 2.0**63), times)),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(shares, batch.num_rows), from_pandas=True),
                pa.array([error] * (batch.num_rows * times), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each sound vector and each of its first ``components`` whitened coordinates.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (number of vectors),
    ``deviation`` (squared distance from the mean, times n * n; null beyond the
    range of a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest entry of the difference between
    the whitened coordinates' covariance and the identity).

    Entries are taken as floor(1024 * entry) + 100000. See ``sound_vectors`` for
    the vectors that are left out. Repeated rows each count and each get their
    rows. A component without variance has null in ``whitened``. Vectors shorter than ``components``
    have a component for each entry. Without sound vectors there are no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sound, width = sound_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total, covariance = exact_covariance(sound, width)
    values, axes = principal_components(covariance, components)
    varied = values > max(values[0], 0) * width * np.finfo(float).eps
    axes = axes[:, varied] / np.sqrt(values[varied])
    whole_trace = float(np.trace(covariance))
    centre, rest = np.array([t // n for t in total], object), np.array([t % n / n for t in total])
    if abs(centre).max() < 2**62:
        centre = centre.astype(np.int64)
    error = None
    if varied.any():
        products = sound.select("embedding").mapInArrow(_cross_products(centre, rest, axes), "i long, j long, total double")
        error = max(abs(r.total / n - (r.i == r.j)) for r in products.groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    explained = [v / whole_trace if whole_trace else None for v in np.maximum(values, 0)]
    return sound.mapInArrow(_whitened_rows(n, total, centre, rest, axes, explained, error), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every stored embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
