"""Near-duplicate documents by MinHash with tensored banding.

A table key joins two sub-keys, one from each of two small collections. With m
sub-keys of r minimum hashes in either collection, 2*m*r hashes serve m*m
tables whose keys are 2*r hashes long; separate tables would need 2*m*m*r. Two
documents meet in a table if they agree in some sub-key of both collections,
which for similarity J has probability (1 - (1 - J**r)**m)**2: 0.9999 at the
default threshold of 0.85.

Documents with equal shingle sets are taken together first. All that meet in a
table are then gathered under the smallest of them, and every pair of such a group
is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.overlaps import linked_in_groups
from churnwise.llm.tables import read_table, stored
from churnwise.llm.words import mix, shingle_sets, slices

SHINGLE, PERCENT = 5, 85
SUBKEYS, HASHES = 8, 2


def _signature_rows(size: int, subkeys: int, hashes: int):
    factors = mix(np.arange(1, 2 * subkeys * hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            flat = np.concatenate([*sets, np.empty(0, np.uint64)])
            starts = np.cumsum(counts)[full] - counts[full]
            ids = np.zeros((2, len(sets)), np.uint64)
            keys = np.zeros((len(sets), 2 * subkeys), np.uint64)
            if len(full):
                ids[0, full] = np.add.reduceat(flat, starts)
                ids[1, full] = np.add.reduceat(mix(flat), starts)
                for i, factor in enumerate(factors):
                    keys[full, i // hashes] = mix(keys[full, i // hashes] + mix(np.minimum.reduceat(flat * factor, starts)))
            lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1]),
                                                       pa.array(np.ascontiguousarray(x).ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *(pa.array(x.view(np.int64)) for x in ids),
                 lists(keys[:, :subkeys]), lists(keys[:, subkeys:])],
                ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])
    return rows


def near_duplicates(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT,
                    subkeys: int = SUBKEYS, hashes: int = HASHES) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``size``-word shingles. ``component_id`` is the smallest ``doc_id``
    reachable by links and ``kept`` marks the document that has it. Null and
    empty texts have no shingles and are linked with nothing. Rows that repeat a
    ``doc_id`` count as one document and share its component. Rows without a
    ``doc_id`` have a null component and are kept.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(documents.mapInArrow(
        _signature_rows(size, subkeys, hashes),
        "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"), "signatures")
    classes = stored(signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
                          F.first("left").alias("left"), F.first("right").alias("right")), "classes")
    tables = (classes.select("node", F.explode("left").alias("l"), "right")
              .select("node", "l", F.explode("right").alias("r"))
              .select("node", F.xxhash64("l", "r").alias("key")))
    shared = tables.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last")
    group = stored(tables.join(shared, "key").select("pivot", "node").distinct().join(classes.select("node", "n"), "node"), "groups")
    parts = connected_components(linked_in_groups(documents.filter("doc_id is not null"), group, size, percent))
    members = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(
        classes.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (members.join(parts, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
