"""Product-quantised vector codes, with distances looked up in value dictionaries.

A vector is cut into parts and each part is replaced by the number of the
nearest entry in that part's codebook. Entries are whole numbers of which few
differ within a dimension. So each dimension's distinct values are listed once,
their squared differences to all codebook entries are tabulated, and the
distance of a part is a sum of looked-up rows: no multiplication per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table, stored
from churnwise.llm.vectors import decimals, row_slices, sound_vectors, whole_numbers

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
PLAIN = 1 << 27     # squared differences of smaller numbers add up within 64 bits over a vector of 64 entries
HOT_SHARE = 1000    # labels with more than one row in so many are joined apart; there are fewer than so many of them


def _parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts, filled up with zeros at the end if the length isn't a multiple."""
    short = -x.shape[1] % parts
    return np.pad(x, ((0, 0), (0, short))).reshape(len(x), parts, -1)


def nearest_entries(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and part the nearest codebook entry, the lowest of equally near ones, and its squared distance."""
    if x.dtype != object and books.dtype == object:
        x = x.astype(object)
    nearest, distance = np.empty(x.shape[:2], np.int64), np.empty(x.shape[:2], x.dtype)
    for part in range(x.shape[1]):
        total = np.zeros((len(x), books.shape[1]), x.dtype)
        for k in range(x.shape[2]):
            values, code = np.unique(x[:, part, k], return_inverse=True)
            total += ((values[:, None] - books[part, :, k]) ** 2)[code]
        nearest[:, part] = total.argmin(axis=1)
        distance[:, part] = total[np.arange(len(x)), nearest[:, part]]
    return nearest, distance


def _part_sums(books: np.ndarray):
    """Sums and counts of the parts nearest to each entry."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
        for batch in row_slices(batches):
            x = _parts(whole_numbers(batch, SCALE, PLAIN), len(books))
            nearest, _ = nearest_entries(x, books)
            for part in range(len(books)):
                order = np.argsort(nearest[:, part], kind="stable")
                entry, first, count = np.unique(nearest[order, part], return_index=True, return_counts=True)
                sums[part, entry] += np.add.reduceat(x[order, part], first, axis=0)
                counts[part, entry] += count
        part, entry = np.nonzero(counts)
        width = books.shape[2]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.repeat(v, width), pa.int32()) for v in (part, entry)), pa.array(np.tile(np.arange(width), len(part)), pa.int32()),
             decimals(sums[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], width))], ["part", "entry", "k", "total", "n"])
    return rows


def fitted_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks by part, entry and position, moved ``rounds`` times to the floored means of the parts nearest to their entries.

    They begin as the parts of the vectors with the smallest ids; equal ids are
    put in order by their vectors, and missing ids come last.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    x = [whole_numbers(b, SCALE, PLAIN) for b in first.select("embedding").toArrow().combine_chunks().to_batches()]
    books = _parts(np.concatenate(x), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = (vectors.select("embedding").mapInArrow(_part_sums(books), "part int, entry int, k int, total decimal(38,0), n long")
                .groupBy("part", "entry", "k").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        moved = books.astype(object)
        for r in sums:
            moved[r.part, r.entry, r.k] = int(r.total) // r.n
        books = moved.astype(np.int64) if np.abs(moved).max() < PLAIN else moved
    return books


def _coded_rows(books: np.ndarray):
    digits = np.array([f"{i:02x}" for i in range(books.shape[1])])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            nearest, distance = nearest_entries(_parts(whole_numbers(batch, SCALE, PLAIN), len(books)), books)
            code = np.ascontiguousarray(digits[nearest]).view(f"U{2 * len(books)}").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()),
                                              decimals(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])
    return rows


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Per sound vector: ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Entries are taken as floor(256 * entry). ``code`` has two hexadecimal digits for
    each part, ``error`` is the squared distance to the vector that the code
    stands for, and ``label_error`` its sum over the vectors with the same
    label, those without one together. Errors beyond the range of a long are
    null. ``codebooks_sha256`` tells codes of different codebooks apart.

    See ``sound_vectors`` for the vectors that are left out. Repeated rows each
    count and each get a row. With fewer vectors than ``entries`` the codebooks are shorter.
    Without sound vectors there are no rows.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    sound, width = sound_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", label.cast("string").alias("label")))
    if not width:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = fitted_codebooks(sound, parts, entries, rounds)
    named = hashlib.sha256(",".join(str(int(v)) for v in books.ravel()).encode()).hexdigest()
    coded = stored(sound.mapInArrow(_coded_rows(books), "vec_id long, label string, code string, error decimal(38,0)"), "codes")
    sums = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")), "label-errors")
    most = sums.agg(F.sum("n")).first()[0] / HOT_SHARE
    hot = sums.filter(F.col("n") > most).select(F.col("label").alias("of"), F.col("label_error").alias("hot_error"))
    rare = sums.filter(F.col("n") <= most).select(F.col("label").alias("of_rare"), F.col("label_error").alias("rare_error"), F.lit(0).alias("spread"))
    found = coded.join(F.broadcast(hot), F.col("label").eqNullSafe(F.col("of")), "left")
    # Rows of hot labels have their sum already; a number of their own spreads them over the tasks of the second join.
    found = found.withColumn("own", F.when(F.col("hot_error").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))).cast("int"))
    found = found.join(rare, F.col("label").eqNullSafe(F.col("of_rare")) & (F.col("own") == F.col("spread")), "left")
    return found.select("vec_id", "code", F.expr("try_cast(error as long)").alias("error"),
                        F.expr("try_cast(coalesce(hot_error, rare_error) as long)").alias("label_error"), F.lit(named).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored embedding as a code of sixteen bytes."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
