"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text. Its
covariance is shrunk towards the pooled one and then towards a multiple of the
identity, so that few labels or constant statistics still give a usable model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table, stored
from churnwise.llm.words import slices, split_words

STATISTICS = ("length", "word_length", "upper", "digits", "stops", "marks", "symbols", "other", "lines", "repeats")
POOLED_SHARE, IDENTITY_SHARE = 0.2, 0.02

_KIND = np.full(256, 7, np.uint8)  # bytes over 127: letters beyond ASCII
_KIND[:128] = 6  # symbols
for _kind, _members in enumerate((b" \t\r\v\f", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b".,;:", b"!?'\"()-", None, None, b"\n")):
    if _members:
        _KIND[list(_members)] = _kind


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. Sizes and shares enter as logs; null counts as empty."""
    words = split_words(texts)
    kinds = _KIND[words.data]
    counts = np.array([np.bincount(kinds[a:b], minlength=9) for a, b in zip(words.texts[:-1], words.texts[1:])],
                      np.float64).reshape(-1, 9)
    n_words, size = np.diff(words.first), counts.sum(1)
    solid = size - counts[:, 0] - counts[:, 8]
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], np.float64)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log1p(100 * part / (whole + 20))  # a few words say little
    return np.column_stack([
        np.log1p(size), np.log((solid + 20) / (n_words + 4)), *(share(counts[:, k], solid) for k in (2, 3, 4, 5, 6, 7)),
        share(counts[:, 8], n_words), share(n_words - distinct, n_words)])


@dataclass
class Discriminant:
    """Class means, and Cholesky factors of the inverse class covariances."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, over a half where class 1 is likelier. The log-density difference is taken per statistic, which keeps far texts apart."""
        far = [(((x - m) @ w) ** 2).sum(1) for m, w in zip(self.means, self.whiten)]
        return 1 / (1 + np.exp(np.clip((far[1] - far[0]) / 2 - (self.offsets[1] - self.offsets[0]), -7e2, 7e2) / x.shape[1]))


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], pooled_share: float = POOLED_SHARE,
                     identity_share: float = IDENTITY_SHARE) -> Discriminant | None:
    """From each class's count, sums and sums of products. None unless both classes have rows."""
    if not all(moments.get(k, (0,))[0] for k in (0, 1)):
        return None
    counts = np.array([moments[k][0] for k in (0, 1)])
    means = np.array([moments[k][1] / moments[k][0] for k in (0, 1)])
    spreads = [moments[k][2] / moments[k][0] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled, size = np.average(spreads, axis=0, weights=counts), means.shape[1]
    whiten, offsets = [], []
    for k in (0, 1):
        shrunk = (1 - pooled_share) * spreads[k] + pooled_share * pooled
        shrunk = (1 - identity_share) * shrunk + identity_share * (np.trace(pooled) / size + 1e-9) * np.eye(size)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor).T)
        offsets.append(math.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(offsets))


def class_moments(statistics: DataFrame, label: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of the statistics per label, summed by Spark: two rows of fixed width."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = statistics.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in STATISTICS]).alias("sums"),
        F.array(*[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]).alias("products"))
    found = {}
    for row in sums.filter(F.col(label).isin(0, 1)).collect():
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["products"]):
            products[i, j] = products[j, i] = value
        found[int(row[label])] = (float(row["n"]), np.array(row["sums"]), products)
    return found


def quality_scores(documents: DataFrame, labels: DataFrame, learns_from: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1, higher for good text) and ``predicted`` (1 from a half on).

    Labels (``doc_id``, ``quality`` 0 or 1) are learnt from the rows that
    ``learns_from``, a condition on ``doc_id``, admits; all by default. Other and
    null labels are ignored. Only the text is used for a score; null texts are
    scored as empty ones. If a class has no labelled document, all scores are 0.5.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, document_statistics(batch.column("text")).T)], ["doc_id", *STATISTICS])

    table = stored(documents.select("doc_id", "text").mapInArrow(
        measured, f"doc_id {kind}, " + ", ".join(f"{c} double" for c in STATISTICS)), "statistics")
    known = labels.select("doc_id", F.col("quality").alias("label")).filter(F.lit(True) if learns_from is None else learns_from)
    model = fit_discriminant(class_moments(table.join(known, "doc_id"), "label"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])
            score = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return table.mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def third_of(doc_id: Column) -> Column:
    """A fold from 0 to 2, by the CRC-32 of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels; ``held_out`` marks the ids of the last third."""
    held_out = F.coalesce(third_of(F.col("doc_id")) == 1, F.lit(False))
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
