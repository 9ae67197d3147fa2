"""Packing documents into training sequences by cutting-stock column generation.

A document gives whole sequences and a remainder. Remainders are classed by
length, and a linear program finds how often to use which pattern of classes, so
that few sequences hold them all; knapsack dynamic programming finds the next
pattern worth adding. Only the histogram of classes reaches Spark's driver. The
rounded patterns are laid out in a row and each remainder takes the place that
belongs to its rank in its class.

What the patterns leave open is filled by cutting up the least full sequences,
and the last tokens go to sequences of a power of two, so nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table, stored
from churnwise.llm.tokens import word_tokens
from churnwise.llm.words import slices, split_words
from churnwise.operators.ordering import running_totals

LENGTH, CLASSES, END_ID = 2048, 128, 1
_SLICE = 4 << 20


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of pieces that fits into ``room``, by dynamic programming."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fits = sizes <= used
        gains = np.where(fits, worth[np.maximum(used - sizes, 0)] + values, -1.0)
        best = int(gains.argmax())
        if gains[best] > worth[used - 1] + 1e-12:
            worth[used], last[used] = gains[best], best
        else:
            worth[used] = worth[used - 1]
    pattern, used = np.zeros(len(sizes), np.int64), room
    while used > 0:
        if last[used] < 0:
            used -= 1
        else:
            pattern[last[used]] += 1
            used -= sizes[last[used]]
    return worth[room], pattern


def cutting_stock(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use them, meeting ``demand`` exactly and using few of ``room``."""
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    left = np.array([demand[s] for s in sizes], np.int64)
    patterns = np.diag(room // sizes)
    inverse = np.diag(1 / (room // sizes))
    amounts = inverse @ left
    for _ in range(50 * len(sizes)):  # any number of steps gives valid patterns; more give better ones
        worth, pattern = best_pattern(inverse.sum(0), sizes, room)
        if worth <= 1 + 1e-7:
            break
        enters = inverse @ pattern
        ratio = np.where(enters > 1e-9, amounts / np.where(enters > 1e-9, enters, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        amounts = np.maximum(amounts - step * enters, 0)
        amounts[leaves] = step
        row = inverse[leaves] / enters[leaves]
        inverse -= np.outer(enters, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    plan = []
    for pattern, amount in zip(patterns.T, np.floor(amounts + 1e-6).astype(np.int64)):
        used = pattern > 0
        amount = min(int(amount), int((left[used] // pattern[used]).min()))
        if amount:
            plan.append((pattern, amount))
            left = left - amount * pattern
    while left.any():  # the few pieces that rounding leaves over, largest first
        pattern, free = np.zeros_like(left), room
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], free // sizes[i])
            free -= pattern[i] * sizes[i]
        used = pattern > 0
        amount = int((left[used] // pattern[used]).min())
        plan.append((pattern, amount))
        left = left - amount * pattern
    return [({int(s): int(n) for s, n in zip(sizes, p) if n}, a) for p, a in plan]


def _size_rows(file: str, length: int, unit: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, whole_seen = TaskContext.get().partitionId(), np.zeros(length // unit + 1, np.int64), 0
        for batch in slices(batches, "text", _SLICE):
            counts = word_tokens(file).counts(split_words(batch.column("text"))) + 1
            whole, kind = counts // length, -(-(counts % length) // unit)
            order = np.argsort(kind, kind="stable")
            ranked = kind[order]
            nth = np.empty_like(kind)
            nth[order] = np.arange(len(kind)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(kind, minlength=len(seen))
            before = whole_seen + np.cumsum(whole) - whole
            whole_seen += int(whole.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_a"), batch.column("_b"), *map(pa.array, (counts, whole, kind, nth, before)),
                 pa.array(np.full(len(kind), part))], ["_a", "_b", "n", "whole", "kind", "nth", "before", "part"])
    return rows


def _piece_rows(file: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in slices(batches, "text", _SLICE):
            ids, first = word_tokens(file).encode(split_words(batch.column("text")))
            keys = list(zip(batch.column("_a").to_pylist(), batch.column("_b").to_pylist()))
            out = {c: [] for c in ("row", "start", "length", "sequence_id", "offset", "doc_tokens", "ids")}
            for i, pieces in enumerate(batch.column("pieces").to_pylist()):
                if keys[i] == done:  # rows are sorted by key, and the first of equal rows has the pieces of all
                    continue
                done = keys[i]
                own = np.append(ids[first[i]:first[i + 1]], np.uint32(end_id)).astype("<u4")
                for piece in pieces:
                    values = (i, piece["start"], piece["length"], piece["sequence"], piece["offset"], len(own),
                              own[piece["start"]:piece["start"] + piece["length"]].tobytes())
                    for column, value in zip(out.values(), values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(out.pop("row"), pa.int64())),
                 *(pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in out.items())], ["doc_id", *out])
    return rows


def _laid_out(sizes: DataFrame, length: int, unit: int) -> DataFrame:
    """The pieces of all documents: keys, ``start``, ``length``, ``sequence`` and ``offset``."""
    spark = sizes.sparkSession
    kinds = {r["kind"]: r for r in sizes.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"), F.sum("whole").alias("whole")).collect()}
    tokens, at = sum(r["n"] for r in kinds.values()), sum(r["whole"] for r in kinds.values())
    full = tokens // length
    plan = cutting_stock({k: r["rows"] for k, r in kinds.items() if k}, length // unit)
    plan.sort(key=lambda p: -sum(k * n for k, n in p[0].items()))
    places, ranks = [], dict.fromkeys(kinds, 0)
    for pattern, amount in plan:
        for kind, each in pattern.items():
            places.append((kind, ranks[kind], ranks[kind] + each * amount, each, at))
            ranks[kind] += each * amount
        at += amount
    # At most one row for each class of each pattern, whatever the number of documents.
    places = F.broadcast(spark.createDataFrame(places, "kind long, low long, high long, each long, first long"))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part", "kind").agg(F.count(F.lit(1)).alias("rows"), F.sum("whole").alias("wholes"))
    before = parts.select("part", "kind", F.coalesce(F.sum("rows").over(earlier.partitionBy("kind")), F.lit(0)).alias("rows_before"))
    wholes = parts.groupBy("part").agg(F.sum("wholes").alias("wholes")).select(
        "part", F.coalesce(F.sum("wholes").over(earlier), F.lit(0)).alias("wholes_before"))
    placed = sizes.join(before, ["part", "kind"]).join(wholes, "part")

    whole = placed.filter("whole > 0").select(
        "_a", "_b", F.posexplode(F.sequence(F.col("wholes_before") + F.col("before"), F.col("wholes_before") + F.col("before") + F.col("whole") - 1))
        .alias("nth", "sequence")).select("_a", "_b", (F.col("nth") * F.lit(length).cast("long")).alias("start"),
                                          F.lit(length).cast("long").alias("length"), "sequence", F.lit(0).cast("long").alias("offset"))
    rank = F.col("rows_before") + F.col("nth")
    rest = stored(placed.filter("kind > 0").select("_a", "_b", "kind", "n", rank.alias("rank")).join(places, "kind")
                  .filter("rank >= low and rank < high")
                  .select("_a", "_b", (F.col("n") - F.col("n") % length).alias("start"), (F.col("n") % length).alias("length"),
                          (F.col("first") + F.expr("(rank - low) div each")).alias("sequence")), "remainders")
    inside = Window.partitionBy("sequence").orderBy(F.desc("length"), "_a", "_b", "start").rowsBetween(Window.unboundedPreceding, -1)
    kept = rest.filter(F.col("sequence") < full)
    settled = kept.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))

    ends, last = [], full
    for bit in reversed(range(length.bit_length())):
        if (tokens - full * length) >> bit & 1:
            ends.append((last, 0, 1 << bit))
            last += 1
    gaps = kept.groupBy("sequence").agg(F.sum("length").alias("base")).withColumn("free", length - F.col("base")).filter("free > 0")
    gaps = gaps.union(spark.createDataFrame(ends, "sequence long, base long, free long"))
    gaps = running_totals(gaps, [F.col("sequence")], {"_free": F.col("free")})
    loose = running_totals(rest.filter(F.col("sequence") >= full), [F.col("sequence"), F.col("_a"), F.col("_b"), F.col("start"), F.col("length")],
                           {"_length": F.col("length")})
    cells = lambda start, size: F.explode(F.sequence(F.expr(f"{start} div {length}"), F.expr(f"({start} + {size} - 1) div {length}"))).alias("cell")
    gaps = gaps.select("sequence", "base", "free", F.col("_free_before").alias("g"), cells("_free_before", "free"))
    loose = loose.select("_a", "_b", "start", "length", F.col("_length_before").alias("f"), cells("_length_before", "length"))
    low, high = F.greatest("f", "g"), F.least(F.col("f") + F.col("length"), F.col("g") + F.col("free"))
    cut = (gaps.join(loose, "cell").withColumns({"low": low, "high": high}).filter(f"low < high and low div {length} = cell")
           .select("_a", "_b", F.expr("start + low - f").alias("start"), F.expr("high - low").alias("length"), "sequence",
                   F.expr("base + low - g").alias("offset")))
    return whole.unionByName(settled).unionByName(cut)


def pack(documents: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH, classes: int = CLASSES, end_id: int = END_ID) -> DataFrame:
    """Per piece: ``doc_id``, ``start``, ``length``, ``sequence_id``, ``offset``, ``doc_tokens`` and ``ids``.

    A document is its text's ids and ``end_id``; null texts are empty. ``start`` is
    the piece's place in it and ``offset`` its place in the sequence. ``ids`` are
    little-endian unsigned 32-bit integers. Every sequence has ``length`` ids, but
    for the last few, which have smaller powers of two. Equal rows are packed as
    often as they occur. The file (by default the 49k word vocabulary in
    TOKENIZER_DIR) must hold a tokenizer that splits at white space.
    """
    if length & (length - 1) or length % classes:
        raise ValueError("length must be a power of two and a multiple of classes")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    unit = length // classes
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_a"), F.hash("text", "doc_id").alias("_b"))
    sizes = stored(keyed.select("_a", "_b", "text").mapInArrow(
        _size_rows(file, length, unit), "_a long, _b int, n long, whole long, kind long, nth long, before long, part long"), "sizes")
    pieces = _laid_out(sizes, length, unit).groupBy("_a", "_b").agg(
        F.collect_list(F.struct("start", "length", "sequence", "offset")).alias("pieces"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (keyed.hint("merge").join(pieces, ["_a", "_b"]).select("_a", "_b", "doc_id", "text", "pieces").mapInArrow(
        _piece_rows(file, end_id),
        f"doc_id {kind}, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
