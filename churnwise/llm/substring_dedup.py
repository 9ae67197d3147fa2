"""Removal of long word sequences that occur more than once in a corpus.

Seed and extend. Every window of ``window`` words owns one anchor, the run of
``seed`` words inside it with the smallest hash, so equal windows own equal
anchors and meet by joining on them (winnowing). The windows that own one
anchor form its surroundings, the furthest that a match through that anchor can
extend either way before the next anchor takes over:

* an anchor that occurs once can't lie in a repeat and is dropped;
* where all occurrences have equal surroundings, the match extends over them all;
* elsewhere a repeat begins or ends, and the windows there are compared one by one.

Neighbouring matches join up to maximal repeats. A passage with n copies costs
n rows, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table, stored
from churnwise.llm.words import RunHasher, Words, slices, split_words

WINDOW, SEED = 35, 12


def _anchors(words: Words, window: int, seed: int) -> dict[str, np.ndarray]:
    """For each anchor: the text, its first and last owning window, and hashes of the seed and the surroundings."""
    count, empty = len(words.hashes), np.empty(0, np.int64)
    if count < window:
        return {"text": empty, "first": empty, "last": empty, "seed": empty, "around": empty}
    hasher = RunHasher(words.hashes)
    at = np.arange(count - seed + 1)
    seeds = hasher.runs(at, at + seed)
    reach, best = 1, at
    span = window - seed + 1
    while reach < span:  # leftmost smallest seed within ``reach`` places, doubled up to ``span``
        step = min(reach, span - reach)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(seeds[left] <= seeds[right], left, right)
        reach += step
    text = words.text_of_word()
    starts = np.flatnonzero(text[:count - window + 1] == text[window - 1:])
    if not len(starts):
        return {"text": empty, "first": empty, "last": empty, "seed": empty, "around": empty}
    owner = best[starts]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (text[starts[1:]] != text[starts[:-1]])])
    first, last = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]]
    return {"text": text[first], "first": first, "last": last, "seed": seeds[owner[new]].view(np.int64),
            "around": hasher.runs(first, last + window).view(np.int64)}


def _anchor_rows(window: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = _anchors(words, window, seed)
            text = found["text"]
            yield pa.RecordBatch.from_arrays([
                batch.column("_a").take(pa.array(text)), batch.column("_b").take(pa.array(text)),
                pa.array((found["first"] - words.first[text]).astype(np.int32)),
                pa.array((found["last"] - found["first"] + 1).astype(np.int32)),
                pa.array(found["seed"]), pa.array(found["around"])], ["_a", "_b", "at", "windows", "seed", "around"])
    return rows


def _window_rows(window: int):
    """Hashes of the single windows around the anchors listed in ``places``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            places = batch.column("places")
            text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            flat = places.flatten()
            at, windows = flat.field("at").to_numpy(), flat.field("windows").to_numpy()
            row = np.repeat(np.arange(len(at)), windows)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = words.first[text[row]] + at[row] + nth
            hashes = RunHasher(words.hashes).runs(start, start + window).view(np.int64) if len(row) else np.empty(0, np.int64)
            pick = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [flat.field("seed").take(pick), flat.field("around").take(pick), flat.field("copies").take(pick),
                 pa.array(nth.astype(np.int32)), pa.array(hashes)], ["seed", "around", "copies", "nth", "hash"])
    return rows


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Each slice with its words and which of them lie in a repeat."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        marks = batch.column("marks")
        text = np.repeat(np.arange(batch.num_rows), marks.fill_null([]).value_lengths().to_numpy())
        flat = marks.flatten()
        at, mask = flat.field("at").to_numpy(), flat.field("mask").to_numpy()
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        for nth in range(window):
            start = (words.first[text] + at + nth)[(mask >> nth) & 1 == 1]
            np.add.at(edge, start, 1)
            np.add.at(edge, start + window, -1)
        yield batch, words, np.cumsum(edge[:-1]) > 0


def repeated_windows(documents: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``documents`` with ``marks``: per anchor the word it starts at and a bit for each repeated window there.

    Rows are told apart by ``doc_id`` and text. Documents without repeats have a null in ``marks``.
    """
    if not seed < window < 64:
        raise ValueError("window must be over the seed's length and under 64")
    # Neither key can be null, and rows with equal keys have equal words.
    keyed = documents.withColumns({"_a": F.xxhash64("doc_id", "text"), "_b": F.hash("text", "doc_id")})
    anchors = keyed.select("_a", "_b", "text").mapInArrow(
        _anchor_rows(window, seed), "_a long, _b int, at int, windows int, seed long, around long")
    seeds = anchors.groupBy("seed").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") == F.max("around")).alias("alike")).filter("n > 1")
    found = stored(anchors.join(seeds.select("seed", "alike"), "seed"), "repeats")
    places = (found.filter("not alike").groupBy("seed", "around")
              .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("_a", "_b", "at", "windows")).alias("one"))
              .groupBy("one._a", "one._b")
              .agg(F.collect_list(F.struct("seed", "around", "copies", "one.at", "one.windows")).alias("places")))
    windows = stored(keyed.select("_a", "_b", "text").join(places, ["_a", "_b"]).select("text", "places").mapInArrow(
        _window_rows(window), "seed long, around long, copies long, nth int, hash long"), "windows")
    shared = windows.groupBy("seed", "hash").agg(F.sum("copies").alias("n")).filter("n > 1").select("seed", "hash")
    edges = (windows.join(shared, ["seed", "hash"]).groupBy("seed", "around")
             .agg(F.bit_or(F.expr("shiftleft(1L, nth)")).alias("mask")))
    marks = (found.filter("alike").select("_a", "_b", "at", F.expr("shiftleft(1L, windows) - 1").alias("mask"))
             .unionByName(found.filter("not alike").join(edges, ["seed", "around"]).select("_a", "_b", "at", "mask"))
             .groupBy("_a", "_b").agg(F.collect_list(F.struct("at", "mask")).alias("marks")))
    return keyed.join(marks, ["_a", "_b"], "left").drop("_a", "_b")


def removed_words(documents: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.

    A word is removed if a window over it also starts anywhere else, in the same
    document or another. Windows are judged on the input. Null and empty texts
    have no words; equal rows are separate documents and so remove each other's
    text. Other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, gone in _cut(batches, window):
            kept, texts, n_removed = np.flatnonzero(~gone), [], []
            stops = np.searchsorted(kept, words.first)
            raw = words.data.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                n_removed.append(int(b - a - stops[i + 1] + stops[i]))
                own = raw[words.texts[i]:words.texts[i + 1]].split()
                texts.append(b" ".join(own if not n_removed[-1] else [own[k] for k in kept[stops[i]:stops[i + 1]] - a]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    marked = repeated_windows(documents.select("doc_id", "text"), window, seed)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "marks").mapInArrow(
        rows, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def without_repeats(documents: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all other columns, and texts without any, stay as they are.

    The white space after a cut word goes with it.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, gone in _cut(batches, window):
            texts = batch.column("text").to_pylist()
            raw = words.data.tobytes()
            for i in np.unique(words.text_of_word()[gone]):
                a, b = words.first[i], words.first[i + 1]
                kept, until = ~gone[a:b], np.r_[words.starts[a + 1:b], words.texts[i + 1]]
                turns = np.flatnonzero(np.diff(np.r_[False, kept, False])).reshape(-1, 2)
                lead = raw[words.texts[i]:words.starts[a]]
                texts[i] = (lead + b"".join(raw[words.starts[a + x]:until[y - 1]] for x, y in turns)).decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).select(columns)

    # Other columns get names of their own on the way, as the ones that they have may be in use here.
    columns = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(documents.columns)]
    named = documents.toDF(*columns)
    return repeated_windows(named, window, seed).mapInArrow(rows, named.schema).toDF(*documents.columns)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of what is left after removing repeated 35-word windows."""
    kept = removed_words(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
