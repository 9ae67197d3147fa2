"""Exact Jaccard join of documents by a blocked sparse product of the document by n-gram matrix.

The product of the matrix with its transpose holds how many n-grams any two
documents share. Only blocks that can hold a link are multiplied. Two sets of
together S members that are similar enough differ in at most
d = S * (1 - t) / (1 + t) of them. So the columns are dealt to a few more than d
blocks; a linked pair agrees wholly in more than the surplus of them, and the
d + 1 fullest blocks of either document contain one that agrees. Rows that agree
in a block are gathered under the smallest of them and multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.overlaps import linked_in_groups, long_lists
from churnwise.llm.tables import read_table, stored
from churnwise.llm.words import mix, shingle_sets, slices

SIZE, PERCENT = 4, 85


def block_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each set the hashes of those column blocks of which a linked set shares at least one.

    Sets of 2**b to 2**(b+1) - 1 members share a division into blocks. A set whose partners
    can be larger than that is divided in their way as well.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    differing = lambda members: members * (100 - percent) // (100 + percent)
    own_band, partner = np.frexp(sizes.astype(float))[1].astype(np.int64) - 1, sizes * 100 // percent
    keys, owners = [], []
    for above in (0, 1):
        band = np.maximum(own_band + above, 0)
        largest = 2 ** (band + 1) - 1
        most = differing(sizes + np.minimum(partner, largest))
        used = (most > 0) & (partner >= largest // 2 + 1)  # where no difference is allowed, only equal sets are linked
        in_band = differing(2 * largest)
        blocks = np.where(used, in_band + 1 + in_band // 4, 0)
        first = np.cumsum(blocks) - blocks
        of, gram = owner[used[owner]], flat[used[owner]]
        block = first[of] + (mix(gram + np.uint64(1)) % blocks[of].astype(np.uint64)).astype(np.int64)
        count = np.bincount(block, minlength=blocks.sum())
        total = np.zeros(len(count), np.uint64)
        np.add.at(total, block, mix(gram))
        row = np.repeat(np.arange(len(sets)), blocks)
        column = np.arange(len(row)) - first[row]
        fullest = np.lexsort((column, -count, row))
        fullest = fullest[np.arange(len(row)) - first[row] <= most[row]]
        keys.append(mix(total[fullest] + mix((band[row[fullest]] << 32 | column[fullest]).astype(np.uint64))))
        owners.append(row[fullest])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.split(keys[order], np.searchsorted(owners[order], np.arange(1, len(sets)))) if sets else []


def _described(size: int, percent: int | None):
    """Rows of ``doc_id``, set size and the set's 128-bit hash, with the block keys if ``percent`` is given."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            sums = [pa.array(np.array([f(s).sum() for s in sets], np.uint64).view(np.int64)) for f in (mix, lambda s: mix(mix(s)))]
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                       "set_a": sums[0], "set_b": sums[1]}
            if percent is not None:
                columns["keys"] = long_lists(block_keys(sets, percent))
            yield pa.RecordBatch.from_pydict(columns)
    return rows


def joined_documents(documents: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``size``-word runs, in lower case; a shorter text is one run.
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null and
    empty texts have no n-grams and are linked with nothing. Rows that repeat a
    ``doc_id`` are expected to repeat its text, and each gets a row. Rows
    without a ``doc_id`` have a null component and link nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    told = documents.filter("doc_id is not null")
    described = "doc_id long, n_shingles long, set_a long, set_b long"
    distinct = stored(told.mapInArrow(_described(size, percent), f"{described}, keys array<long>").filter("n_shingles > 0")
                      .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
                                                     F.first("keys").alias("keys")), "distinct")
    keyed = distinct.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last")
    group = stored(keyed.join(shared, "key").select("pivot", "node").distinct().join(distinct.select("node", "n"), "node"), "groups")
    links = linked_in_groups(told, group, size, percent)
    parts = connected_components(links).withColumnRenamed("component", "reached")
    return (documents.mapInArrow(_described(size, None), described)
            .join(distinct.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left").join(parts, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "node", "doc_id")).alias("component_id")))


def joined_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share nearly all its word 4-grams."""
    return joined_documents(read_table(spark, data_dir, "documents"))
