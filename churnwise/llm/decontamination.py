"""Finding benchmark items in documents, edits included.

The CGK embedding walks through a window of words: at each step it copies the
current word and then, by a random function of the step and the word, stays or
moves on. Two windows a few edits apart often fall back into step, so keys made
of some of their steps are often equal. Windows are short and begin at every
word of documents and items, so that a copy with edits has many windows with
few edits or none. The number of walks follows from ``RECALL``: made copies with
the most edits allowed are searched with more and more walks until that share of
them is found. Each meeting is confirmed by the exact edit distance between item
and document.

Items are handled in blocks of a fixed size, which go to all tasks. Documents
are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table
from churnwise.llm.words import RunHasher, mix, slices, split_words

LEAST_WORDS, EDITED_SHARE = 8, 0.2
RECALL, COPIES = 0.999, 4000  # share of copies with the most edits allowed to be found, and how many are tried
WINDOW, PLACES, MOST_WALKS = 6, 5, 64
BLOCK_WORDS = 200_000
_TABLE_BITS = 22


def embedding_keys(words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For one walk after another, a key of every window that begins at ``starts``: the words at every second step."""
    draw = np.random.default_rng(1)
    while True:
        keys, at, ends = np.ones(len(starts), np.uint64), starts.copy(), starts + WINDOW
        for step in range(2 * PLACES - 1):
            word = words[np.minimum(at, len(words) - 1)]
            if step % 2 == 0:
                keys = (keys ^ np.where(at < ends, word, np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            at += ((word * (draw.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1))) >> np.uint64(63)).astype(np.int64)
        yield keys


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first word of every window."""
    counts = np.maximum(0, np.diff(first) - WINDOW + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, first[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)


def edited_copy(words: np.ndarray, edits: int, draw: np.random.Generator) -> np.ndarray:
    """The words after so many random edits: a word replaced, inserted or left out."""
    copy = words.tolist()
    for kind, place, word in zip(draw.integers(0, 3, edits), draw.random(edits), draw.integers(0, 2**63, edits).tolist()):
        at = int(place * len(copy))
        copy[at:at + (kind != 1)] = [word] if kind < 2 else []
    return np.array(copy, np.uint64)


@cache
def walks_needed(n_words: int, edits: int, recall: float = RECALL) -> int:
    """The least number of walks that finds this share of the copies of items of ``n_words`` words with ``edits`` edits."""
    draw = np.random.default_rng(n_words)
    items = draw.integers(0, 2**63, (COPIES, n_words)).astype(np.uint64)
    copies = [edited_copy(item, edits, draw) for item in items]
    sides = [(np.concatenate(x), *window_starts(np.r_[0, np.cumsum([len(t) for t in x])])) for x in (items, copies)]
    found = np.zeros(COPIES, bool)
    for walks, keys in enumerate(zip(*(embedding_keys(words, starts) for words, _, starts in sides)), 1):
        of_item, of_copy = (k ^ mix(text.astype(np.uint64)) for k, (_, text, _) in zip(keys, sides))
        found[sides[1][1][np.isin(of_copy, of_item)]] = True
        if found.mean() >= recall:
            return walks
        if walks == MOST_WALKS:
            raise ValueError(f"copies of {n_words} words with {edits} edits can't be found reliably; allow fewer edits")


@dataclass
class ItemIndex:
    """For each walk the sorted keys of the items' windows, and where each window lies; and items to be found as they are.

    ``short`` has, by number of words, the sorted hashes of whole items and the items.
    """

    ids: list
    words: np.ndarray
    first: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list, texts: list[str | None], share: float = EDITED_SHARE, least_words: int = LEAST_WORDS) -> ItemIndex:
    words = split_words(pa.array(texts, pa.string()), lower=True)
    sizes = np.diff(words.first)
    item, starts = window_starts(words.first)
    starts = starts[sizes[item] >= least_words]
    lengths, short, runs = np.unique(sizes[sizes >= max(least_words, WINDOW)]).tolist(), {}, RunHasher(words.hashes)
    for size in np.unique(sizes[(sizes > 0) & (sizes < max(least_words, WINDOW))]).tolist():
        items = np.flatnonzero(sizes == size)
        codes = runs.runs(words.first[items], words.first[items] + size)
        order = np.argsort(codes)
        short[size] = codes[order], items[order]
    if not lengths:
        return ItemIndex(ids, words.hashes, words.first, [], short)
    # The fewer words are left between two edits, the more walks it takes.
    hardest = min(lengths, key=lambda n: ((n - int(n * share)) / (int(n * share) + 1), n))
    tables = []
    for keys in islice(embedding_keys(words.hashes, starts), walks_needed(hardest, int(hardest * share))):
        order = np.argsort(keys)
        tables.append((keys[order], starts[order]))
    return ItemIndex(ids, words.hashes, words.first, tables, short)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def _filled(codes: np.ndarray) -> np.ndarray:
    """A table that tells at once that most other codes aren't among these."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_slots(codes)] = True
    return table


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to below its ``high``, and which range each is from."""
    sizes = high - low
    row = np.repeat(np.arange(len(low)), sizes)
    return row, low[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def short_copies(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, item and the word where it first ends, for each short item that a text has word for word."""
    runs = RunHasher(words) if index.short else None
    for size, (codes, items) in index.short.items():
        starts = np.arange(max(0, len(words) - size + 1))
        text = np.searchsorted(first, starts, "right") - 1
        inside = starts + size <= first[text + 1]
        starts, text = starts[inside], text[inside]
        own = runs.runs(starts, starts + size)
        row, nth = _ranges(np.searchsorted(codes, own, "left"), np.searchsorted(codes, own, "right"))
        found, at = np.unique(np.column_stack([text[row], items[nth]]), axis=0, return_index=True)
        yield from zip(*found.T.tolist(), (starts[row[at]] + size - first[found[:, 0]]).tolist())


def meetings(index: ItemIndex, maybe: list[np.ndarray], words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of text, item and the word where the item would begin, for windows with an equal key."""
    found = [np.empty((0, 3), np.int64)]
    text, starts = window_starts(first)
    for keys, (known, places), table in zip(embedding_keys(words, starts), index.tables, maybe):
        hits = np.flatnonzero(table[_slots(keys)])
        low, high = np.searchsorted(known, keys[hits], "left"), np.searchsorted(known, keys[hits], "right")
        rows, nth = _ranges(low, high)
        rows, place = hits[rows], places[nth]
        item = np.searchsorted(index.first, place, "right") - 1
        found.append(np.column_stack([text[rows], item, starts[rows] - place + index.first[item]]))
    return np.concatenate(found)


def edit_distances(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least number of word edits between each item (a row) and some stretch of its region, and where that stretch ends."""
    width = regions.shape[1]
    row = np.zeros((len(regions), width + 1), np.int64)  # a match may begin anywhere
    ramp = np.arange(width + 1)
    for i, word in enumerate(items.T):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != word[:, None]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp  # steps along the region cost one each
    return row.min(1), row.argmin(1)


def _leak_rows(index: ItemIndex, share: float, kind: pa.DataType):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(index.first)
        maybe = [_filled(known) for known, _ in index.tables]
        own_code = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        own_words = _filled(index.words ^ np.repeat(own_code, sizes))
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            met = meetings(index, maybe, words.hashes, words.first)
            most = (sizes[met[:, 1]] * share).astype(np.int64)
            met[:, 2] -= met[:, 2] % (most + 1)  # neighbouring places are looked at together
            met = np.unique(met, axis=0)
            out = []
            for size in np.unique(sizes[met[:, 1]]).tolist():
                most, places = int(size * share), met[sizes[met[:, 1]] == size]
                for i in range(0, len(places), 10_000):
                    text, item, start = places[i:i + 10_000].T
                    at = start[:, None] - most + np.arange(size + 3 * most)
                    inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
                    region = np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], np.uint64(0))
                    # All but ``most`` of the item's words must be there.
                    likely = (own_words[_slots(region ^ own_code[item][:, None])] & inside).sum(1) >= size - most
                    text, item, at, region = text[likely], item[likely], at[likely], region[likely]
                    edits, ends = edit_distances(index.words[index.first[item][:, None] + np.arange(size)], region)
                    ends = at[:, 0] + ends - words.first[text]
                    out += [(int(t), int(j), int(e), int(z)) for t, j, e, z in zip(text, item, edits, ends) if e <= most]
            best = {(text, item): (0, end) for text, item, end in short_copies(index, words.hashes, words.first)}
            for text, item, edits, end in out:
                best[text, item] = min(best.get((text, item), (edits, end)), (edits, end))
            text, item = (np.array([k[i] for k in best], np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array([index.ids[i] for i in item], kind),
                 pa.array([v[0] for v in best.values()], pa.int64()), pa.array([v[1] for v in best.values()], pa.int64()),
                 pa.array(np.diff(index.first)[item])], ["doc_id", "item_id", "edits", "ends_at", "item_words"])
    return rows


def leaked_items(documents: DataFrame, benchmark: DataFrame, share: float = EDITED_SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document and item (``item_id``, ``text``) that it holds: ``doc_id``, ``item_id``, ``edits``, ``ends_at``, ``item_words``.

    A document holds an item if a stretch of it is at most ``share`` of the item's
    words away in inserted, missing or other words; A-Z count as a-z. The least
    distant stretch is reported by the word where it ends. Copies with the most
    edits allowed are found with a chance of ``RECALL`` or more. Items under
    ``least_words`` words have too few for edited copies to be told from other text
    and are found word for word. Null texts and items without words match nothing.
    """
    spark = documents.sparkSession
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits long, ends_at long, item_words long"
    found = spark.createDataFrame([], schema)
    ids, texts, size = [], [], 0

    def leaks() -> DataFrame:
        kind = pa.array(ids).type if any(i is not None for i in ids) else pa.int64()
        return documents.select("doc_id", "text").mapInArrow(_leak_rows(index_items(ids, texts, share, least_words), share, kind), schema)

    for item in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item["item_id"])
        texts.append(item["text"])
        size += len((item["text"] or "").split())
        if size >= BLOCK_WORDS:
            found, ids, texts, size = found.unionByName(leaks()), [], [], 0
    return found.unionByName(leaks()) if ids else found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
