"""Exact links within groups of documents, by a blocked sparse product of the document by n-gram matrix.

The product of the matrix with its transpose holds how many n-grams any two
documents share. Each group is multiplied on its own. Overlaps are counted over whole rows, next to
rows within the bounds that a set's size puts on its partners' sizes, and pairs below the threshold are dropped at once.

A large group is multiplied in square blocks: first each block with itself and
with the group's smallest document; what is not linked with that document is
then multiplied with all other blocks. Copies so cost one comparison each, however many
there are. A task returns no pairs, only for each row the smallest one that it
is linked with, directly or by others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored
from churnwise.llm.words import shingle_sets, slices
from churnwise.session import small_side

BLOCK_ROWS, BLOCK_NGRAMS = 1024, 1 << 20  # most rows and n-grams of a block
BROADCAST_IDS = 1_000_000  # up to so many documents are looked up where they lie, without moving any text


def long_lists(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "ngrams": long_lists(shingle_sets(batch.column("text"), size))})
    return rows


def _product(percent: int):
    """The links between a block's ``left`` and ``right`` rows, as the smallest node that each node is joined with."""
    def rows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = table["n"].to_numpy()
        table = table.take(np.argsort(sizes, kind="stable"))
        sizes = table["n"].to_numpy()
        nodes, place = np.unique(table["node"].to_numpy(), return_inverse=True)
        joined = np.arange(len(nodes))
        ngrams = table["ngrams"].combine_chunks()
        column = np.unique(ngrams.flatten().to_numpy(), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        right = table["right"].to_numpy(zero_copy_only=False)
        inside = np.zeros(column.max() + 1, np.int32)
        for i in np.flatnonzero(table["left"].to_numpy(zero_copy_only=False)):
            low = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
            high = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
            near = joined[place[low:high]]
            if (near[right[low:high]] == joined[place[i]]).all():
                continue
            mine = column[ends[i] - sizes[i]:ends[i]]
            inside[mine] = 1
            shared = np.add.reduceat(inside[column[ends[low] - sizes[low]:ends[high - 1]]], (ends - sizes)[low:high] - ends[low] + sizes[low])
            inside[mine] = 0
            linked = right[low:high] & (100 * shared >= percent * (sizes[i] + sizes[low:high] - shared))
            if linked.any():
                met = np.append(near[linked], joined[place[i]])
                joined[np.isin(joined, met)] = met.min()
        return pa.table({"pivot": pa.array(np.full(len(nodes), key[0].as_py())), "a": nodes, "b": nodes[joined]})
    return rows


def _links(documents: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``a`` is joined with ``b``, for every row of every block (``pivot``, ``i``, ``j``)."""
    wanted = small_side(rows.select("node").distinct(), BROADCAST_IDS)
    sets = documents.withColumnRenamed("doc_id", "node").join(wanted, "node", "left_semi").mapInArrow(
        _set_rows(size), "node long, ngrams array<long>").dropDuplicates(["node"])
    return stored(rows.join(sets, "node").groupBy("pivot", "i", "j").applyInArrow(
        _product(percent), "pivot long, a long, b long"), "overlaps")


def linked_in_groups(documents: DataFrame, group: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of a group which similar ones connect.

    ``documents`` has ``doc_id`` and ``text``. ``group`` has a row for each member: ``pivot``, the
    group's smallest document, ``node`` and ``n``, the size of its set of ``size``-word runs.
    Two members are similar if 100 * intersection >= ``percent`` * union.
    """
    blocks = group.groupBy("pivot").agg(F.ceil(F.greatest(F.count("node") / BLOCK_ROWS, F.sum("n") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    split = stored(group.join(blocks, "pivot").withColumn("i", own_block), "blocks")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    both = [F.lit(True).alias("left"), F.lit(True).alias("right")]
    squares = (split.filter("pivot <> node").select("pivot", "i", F.col("i").alias("j"), "node", "n", *both)
               .union(split.filter("pivot = node").select("pivot", every("blocks").alias("i"), "node", "n")
                      .select("pivot", "i", F.col("i").alias("j"), "node", "n", *both)))
    links = _links(documents, squares, size, percent)
    large = split.filter("blocks > 1")
    rest = stored(large.join(links.filter("b = pivot").select("pivot", F.col("a").alias("node")).distinct(), ["pivot", "node"], "left_anti"), "rest")
    if rest.head(1):
        parts = rest.groupBy("pivot").agg(F.ceil(F.greatest(F.count("node") / BLOCK_ROWS, F.sum("n") / BLOCK_NGRAMS)).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
        links = links.union(_links(
            documents, rest.join(parts, "pivot").select("pivot", part.alias("i"), every("blocks").alias("j"), "node", "n",
                                                   F.lit(True).alias("left"), F.lit(False).alias("right"))
            .union(large.join(parts, "pivot").select("pivot", every("parts").alias("i"), F.col("i").alias("j"), "node", "n",
                                                     F.lit(False).alias("left"), F.lit(True).alias("right"))), size, percent))
    return links.select("a", "b")
