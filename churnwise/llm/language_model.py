"""Scoring texts with a hierarchical Pitman-Yor language model.

Sentences are dishes of one restaurant whose base goes word by word. Each word
has a restaurant for what follows it in a sentence, and so has a sentence's
beginning. Their common parent is a restaurant of words without context, and
that one's base is a spelling model: restaurants for letters (bytes), one for
each three preceding letters, whose parent knows two of them, then one, then
none. Contexts with the same last letters so share a parent.
Text that others have copied is thus foreseen sentence by sentence, other text
word by word from the word before, and new words letter by letter.

Each table in a restaurant sends one customer to its parent, so a word's tables
spell it out in the letter restaurants. Gibbs sweeps seat all customers of words
and letters again, given everyone else's tables, and predictive probabilities
are averaged over the later sweeps. A sentence's customers share one table: the
chance that its words would bring it up anew is next to nothing.

Texts are read once and kept in chunks of sentences and words. Each chunk gets
back what it needs to know of its own, so no task or broadcast holds the
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import Latest, read_table, stored
from churnwise.llm.words import RunHasher, mix, slices, split_words
from churnwise.session import settings

SWEEPS, BURN_IN = 4, 1
STRENGTH, LETTER_DISCOUNT, LETTER_STRENGTH = 10.0, 0.5, 5.0
SENTENCE_DISCOUNT, SENTENCE_STRENGTH = 0.7, 10.0
PAIR_STRENGTH = 1.0
CHUNK_BYTES, CHUNKS_PER_FILE = 4 << 20, 2
_END = 0x20  # a byte that no word has: the end of a word, and the letters before its first
_CONTEXT = 27 + np.arange(256) % 5  # what a context tells letters apart by: a-z, the end, and five kinds of others
_CONTEXT[97:123], _CONTEXT[_END] = np.arange(1, 27), 0
# Every step ends in a written table, so what it shuffled is of no more use.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_TEXT_END = np.uint64(1)  # the end of a text counts as a word without letters


def seated_tables(customers: np.ndarray, base: np.ndarray, pull: float | np.ndarray, discount: float, codes: np.ndarray, sweep: int) -> np.ndarray:
    """Tables that each dish's customers take when seated anew.

    ``pull`` is the restaurant's strength plus its discounted tables, as the last
    sweep left them. The first customers are seated singly and later ones in
    groups of a quarter of those seated, which take their expected number of new
    tables, rounded up or down at random. The draws depend on ``codes`` and
    ``sweep`` only, so every task seats a dish alike.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    rows, seated, turn = np.flatnonzero(customers > 1), np.ones(int((customers > 1).sum())), 0
    new = np.broadcast_to(pull, customers.shape) * base
    while len(rows):
        group = np.minimum(customers[rows] - seated, np.maximum(1, seated // 4))
        chance = new[rows] / (seated - discount * tables[rows] + new[rows])
        draw = mix(codes[rows] + np.uint64(sweep * 1_000_003 + turn * 7919 + 1)) / 2.0**64
        tables[rows] += np.floor(group * chance + draw)
        seated += group
        left = seated < customers[rows]
        rows, seated, turn = rows[left], seated[left], turn + 1
    return tables


@dataclass
class Letters:
    """Predictive letter probabilities for two, one and no letters of context, and corrections to the first for three."""

    fewer: list[np.ndarray]
    back_off: np.ndarray
    codes: np.ndarray
    extra: np.ndarray

    def log_spelling(self, letters: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each word, given the codes of all words' letters end to end."""
        contexts = letters >> 8
        chances = self.back_off[contexts] * self.fewer[0][contexts & 1023, letters & 255]
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, letters), len(self.codes) - 1)
            chances += np.where(self.codes[at] == letters, self.extra[at], 0)
        return np.add.reduceat(np.log(chances), first[:-1]) if len(letters) else np.zeros(0)


def fit_letters(codes: np.ndarray, customers: np.ndarray, sweep: int, before: Letters | None) -> Letters:
    """Seat the customers of all letter restaurants, from three letters of context up to none."""
    d, strength, size = LETTER_DISCOUNT, LETTER_STRENGTH, 1 << 15
    known = before.fewer if before else [np.full((n, 256), 1 / 256) for n in (1024, 32, 1)]
    contexts, letters = codes >> 8, codes & 255
    tables = seated_tables(customers, known[0][contexts & 1023, letters], strength + d * np.bincount(contexts, minlength=size)[contexts],
                           d, codes.astype(np.uint64), sweep)
    counts = np.zeros((1024, 256))
    np.add.at(counts, (contexts & 1023, letters), tables)
    levels = []
    for parent in (known[1], known[2], np.full((1, 256), 1 / 256)):
        base = np.tile(parent, (len(counts) // len(parent), 1))
        seats = seated_tables(counts.ravel(), base.ravel(), strength + d * np.repeat((counts > 0).sum(1), 256), d,
                              np.arange(counts.size, dtype=np.uint64), sweep).reshape(counts.shape)
        levels.append((counts, seats))
        counts = seats.reshape(-1, len(parent), 256).sum(0)  # contexts that differ in their first letter only share a parent
    fewer, parent = [], np.full((1, 256), 1 / 256)
    for counts, seats in reversed(levels):
        open_, total = seats.sum(1, keepdims=True), counts.sum(1, keepdims=True)
        parent = (counts - d * seats + (strength + d * open_) * np.tile(parent, (len(counts) // len(parent), 1))) / (strength + total)
        fewer.insert(0, parent)
    total = strength + np.bincount(contexts, customers, size)
    return Letters(fewer, (strength + d * np.bincount(contexts, tables, size)) / total, codes, (customers - d * tables) / total[contexts])


def letter_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word's letters and its end, the letter and the context of the three before it as one number; and where words begin."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    first = offsets - offsets[0] + np.arange(len(words) + 1)
    letters = np.full(first[-1], _END, np.int64)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    letters[inside] = data
    kinds, codes = _CONTEXT[letters], letters
    place = np.arange(len(letters)) - np.repeat(first[:-1], np.diff(first))
    for back in (1, 2, 3):
        before = np.zeros_like(kinds)
        before[back:] = kinds[:-back]
        codes = codes | np.where(place >= back, before, 0) << 3 + 5 * back
    return codes, first


@dataclass
class Seating:
    """What one sweep over the words needs: the letters and the word tables before it."""

    letters: Letters | None
    pull: float
    discount: float
    sweep: int

    def __call__(self, hashes: np.ndarray, counts: np.ndarray, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spelling = np.exp(self.letters.log_spelling(codes, first)) if self.letters else np.full(len(counts), 1e-6)
        return seated_tables(counts, spelling, self.pull, self.discount, hashes, self.sweep), spelling


_CHUNK = {"held": "boolean", "text_first": "int", "sentences": "int", "sentence_first": "int", "sentence_ids": "long", "sentence_train": "int",
          "spelled": "binary", "code": "long", "train": "int", "before": "long", "after": "long", "pair_train": "int"}
_OF_WORD, _OF_SENTENCE, _OF_PAIR = range(3)


def word_pairs(words: np.ndarray, sentence_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of a word and the one before it in its sentence (-1 at the beginning), and the pair of each word."""
    before = np.r_[-1, words[:-1]].astype(np.int64)
    before[sentence_first[:-1]] = -1
    pairs, which = np.unique((before + 1) << 32 | words, return_inverse=True)
    return (pairs >> 32) - 1, pairs & 0xFFFFFFFF, which


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of texts: its distinct words and sentences with their counts in training texts.

    ``words`` has the words of the distinct sentences by their place in
    ``spelled``, commonest first, as compressed 32-bit integers.
    """
    part = TaskContext.get().partitionId()
    for n, batch in enumerate(slices(batches, "text", CHUNK_BYTES)):
        words = split_words(batch.column("text"), lower=True)
        stream = np.insert(words.hashes, words.first[1:], _TEXT_END)
        source = np.insert(np.arange(len(words.hashes)), words.first[1:], -1)
        last = np.insert(np.isin(words.data[words.ends - 1], list(b".!?")), words.first[1:], True)
        trained = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(words.first) + 1)
        _, seen, which, counts = np.unique(stream, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        which = rank[which]
        stops = np.flatnonzero(last)
        begins = np.r_[0, stops[:-1] + 1]
        ids, first, sentence = np.unique(RunHasher(stream).runs(begins, stops + 1), return_index=True, return_inverse=True)
        sizes = stops[first] + 1 - begins[first]
        offsets = np.r_[0, np.cumsum(sizes)]
        inner = which[np.repeat(begins[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        codes, sentence_train = stream[seen[order]].view(np.int64), np.bincount(sentence[trained[stops]], minlength=len(ids))
        before, after, pair = word_pairs(inner, offsets)
        lists = {"held": batch.column("held_out"), "text_first": np.r_[0, np.searchsorted(stops, words.first[1:] + np.arange(batch.num_rows)) + 1],
                 "sentences": sentence, "sentence_first": offsets, "sentence_ids": ids.view(np.int64),
                 "sentence_train": sentence_train,
                 "spelled": [words.word(i) if i >= 0 else b"" for i in source[seen[order]]],
                 "code": codes, "train": np.bincount(which[trained], minlength=len(order)),
                 "before": np.where(before < 0, 0, codes[before]), "after": codes[after],
                 "pair_train": np.bincount(pair, np.repeat(sentence_train, sizes), len(after)).astype(np.int64)}
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
        arrays = {c: pa.array(v, kinds[_CHUNK[c]]) if isinstance(v, list) else pa.array(v).cast(kinds[_CHUNK[c]]) if isinstance(v, np.ndarray) else v
                  for c, v in lists.items()}
        row = {"chunk": pa.array([part << 24 | n]), "words": pa.array([pa.compress(inner.astype(np.int32).tobytes(), "zstd", asbytes=True)])}
        row |= {c: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for c, v in ({"doc_ids": batch.column("doc_id")} | arrays).items()}
        yield pa.RecordBatch.from_arrays(list(row.values()), list(row))


def _gathered(chunks: DataFrame, items: list[str], count: str) -> DataFrame:
    """Each distinct word, sentence or pair with its training count, the chunks that train on it and its places in all chunks."""
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip(*items, count)).alias("nth", "one"))
    return listed.groupBy(*(F.col(f"one.{item}").alias(item) for item in items)).agg(
        F.sum(f"one.{count}").alias("count"), F.count_if(F.col(f"one.{count}") > 0).alias("trained"),
        F.collect_list(F.struct("chunk", "nth")).alias("places"))


def _letter_customers(seating: Seating):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, first = letter_codes(batch.column("spelled"))
            tables, _ = seating(batch.column("code").to_numpy().view(np.uint64), batch.column("customers").to_numpy(), codes, first)
            kinds, which = np.unique(codes, return_inverse=True)
            sums = np.bincount(which, np.repeat(tables, np.diff(first)), len(kinds))
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, kinds]), pa.array(np.r_[tables.sum(), sums])], ["code", "customers"])
    return rows


def _word_chances(seating: Seating, letters: Letters, pull: float, total: float):
    """Each word's predictive probability without context."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, first = letter_codes(batch.column("spelled"))
            customers = batch.column("customers").to_numpy()
            tables, _ = seating(batch.column("code").to_numpy().view(np.uint64), customers, codes, first)
            chance = (customers - seating.discount * tables + pull * np.exp(letters.log_spelling(codes, first))) / (STRENGTH + total)
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(chance)], ["after", "chance"])
    return rows


def _pair_sweep(discount: float, sweep: int, counts: bool):
    """Add each pair's predictive probability to its ``score`` if this sweep ``counts``, and seat its customers anew."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, count, tables, score, chance, total, open_ = (
                batch.column(c).to_numpy() for c in ("before", "after", "count", "tables", "score", "chance", "total", "open"))
            pull = PAIR_STRENGTH + discount * open_
            if counts:
                score = score + (count - discount * tables + pull * chance) / (PAIR_STRENGTH + total)
            codes = mix(before.view(np.uint64)) ^ after.view(np.uint64)
            tables = seated_tables(count, chance, pull, discount, codes, sweep)
            yield pa.RecordBatch.from_arrays([batch.column("before"), batch.column("after"), batch.column("count"), pa.array(tables), pa.array(score)],
                                             ["before", "after", "count", "tables", "score"])
    return rows


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5


def language_model_scores(documents: DataFrame, held_out: Column, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text's words (A-Z as a-z) and its
    end under the model, learnt from the documents for which ``held_out`` is not
    true. ``base_score`` is that of single words with 0.1 added to their counts.
    ``n_known`` counts tokens that occur in training texts. Null texts have only
    an end. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    with settings(documents.sparkSession, _FREE_SHUFFLES):
        return _scores(documents, held_out, sweeps, burn_in)


def _scores(documents: DataFrame, held_out: Column, sweeps: int, burn_in: int) -> DataFrame:
    kind = documents.schema["doc_id"].dataType.simpleString()
    chunks = stored(documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(
        _chunk_rows, f"chunk long, words binary, doc_ids array<{kind}>, " + ", ".join(f"{c} array<{k}>" for c, k in _CHUNK.items())), "chunks", CHUNKS_PER_FILE)
    vocabulary = stored(_gathered(chunks, ["spelled", "code"], "train"), "vocabulary")
    pairs = stored(_gathered(chunks, ["before", "after"], "pair_train"), "pairs")
    ones = [F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)]
    n, v = vocabulary.filter("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).head()
    pair_discount = _discount(*pairs.agg(*ones).head())

    # A chunk knows the count of a sentence that no other chunk has.
    shared = stored(_gathered(chunks, ["sentence_ids"], "sentence_train").filter("size(places) > 1").select("count", "trained", "places"), "sentences")
    customers, own = chunks.agg(F.sum(F.expr("aggregate(sentence_train, 0L, (a, x) -> a + x)")),
                                F.sum(F.size(F.filter("sentence_train", lambda x: x > 0)))).head()
    again = shared.agg(F.sum(F.greatest(F.col("trained") - 1, F.lit(0)))).head()[0]
    sentence_pull = SENTENCE_STRENGTH + SENTENCE_DISCOUNT * ((own or 0) - (again or 0))
    sentence_total = SENTENCE_STRENGTH + (customers or 0)

    letters, tables, discount = None, float(v), None
    latest_words, latest_seats = (Latest(documents.sparkSession, name) for name in ("words", "seats"))
    seats = pairs.select("before", "after", "count", F.least("count", F.lit(1)).cast("double").alias("tables"), F.lit(0.0).alias("score"))
    for sweep in range(sweeps):
        # A word's customers are its tables in the restaurants of all words before it.
        words = latest_words.store(vocabulary.select("code", "spelled").join(
            seats.groupBy(F.col("after").alias("code")).agg(F.sum("tables").alias("customers")), "code"))
        total, once, twice = words.agg(F.coalesce(F.sum("customers"), F.lit(0.0)), F.count_if(F.col("customers") == 1),
                                       F.count_if(F.col("customers") == 2)).head()
        discount = discount or _discount(once, twice)
        seating = Seating(letters, STRENGTH + discount * tables, discount, sweep)
        sums = words.filter("customers > 0").mapInArrow(_letter_customers(seating), "code long, customers double")
        # Rows are pairs of a context and a letter, at most 2**23 however much text there is.
        found = sums.groupBy("code").agg(F.sum("customers").alias("customers")).orderBy("code").toPandas()
        codes, spelt = found["code"].to_numpy(np.int64), found["customers"].to_numpy(np.float64)
        tables, codes, spelt = float(spelt[codes < 0].sum()), codes[codes >= 0], spelt[codes >= 0]
        letters = fit_letters(codes, spelt, sweep, letters)
        chances = words.mapInArrow(_word_chances(seating, letters, STRENGTH + discount * tables, total), "after long, chance double")
        contexts = seats.groupBy("before").agg(F.sum("count").alias("total"), F.sum("tables").alias("open"))
        seats = latest_seats.store(seats.join(chances, "after").join(contexts, "before").mapInArrow(
            _pair_sweep(pair_discount, sweep, sweep >= burn_in), "before long, after long, count long, tables double, score double"))

    def scored(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: texts.column(c).combine_chunks() for c in texts.column_names}
        lists = {c: row[c].flatten().to_numpy(zero_copy_only=False) for c in ("text_first", "sentences", "sentence_first", "sentence_train")}
        words = np.frombuffer(pa.decompress(row["words"][0].as_buffer(), int(lists["sentence_first"][-1]) * 4, "zstd"), np.int32)
        kind, nth, count, score = (answers.column(c).to_numpy() for c in ("kind", "nth", "count", "score"))
        of_word, of_sentence, of_pair = (kind == k for k in (_OF_WORD, _OF_SENTENCE, _OF_PAIR))
        counts, scores = np.zeros(int(of_word.sum())), np.zeros(int(of_pair.sum()))
        counts[nth[of_word]], scores[nth[of_pair]] = count[of_word], score[of_pair]
        repeats = lists["sentence_train"].astype(np.float64)
        repeats[nth[of_sentence]] = count[of_sentence]
        foreseen = scores[word_pairs(words, lists["sentence_first"])[2]]
        per_sentence = lambda values: np.diff(np.r_[0, np.cumsum(values)][lists["sentence_first"]])
        by_sentence = lambda values: per_sentence(values[words])
        by_text = lambda values: np.diff(np.r_[0, np.cumsum(values[lists["sentences"]])][lists["text_first"]])
        with np.errstate(divide="ignore"):
            copied = np.log(np.maximum(repeats - SENTENCE_DISCOUNT, 0))
        spoken = np.logaddexp(copied, np.log(sentence_pull) + per_sentence(foreseen) * np.log(10)) - np.log(sentence_total)
        base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))
        return pa.table({
            "doc_id": row["doc_ids"].flatten(), "held_out": row["held"].flatten(), "n_tokens": by_text(np.diff(lists["sentence_first"]).astype(np.int64)),
            "n_known": by_text(by_sentence((counts > 0).astype(np.int64))), "train_tokens": np.full(len(lists["text_first"]) - 1, n, np.int64),
            "base_score": by_text(by_sentence(base)), "score": by_text(spoken / np.log(10))})

    answer = lambda df, kind, score: df.select(F.explode("places").alias("place"), F.lit(kind).alias("kind"), "count", score.alias("score")).select(
        "place.chunk", "kind", "place.nth", "count", "score")
    of_pairs = pairs.select("before", "after", "places").join(seats, ["before", "after"])
    answers = (answer(vocabulary, _OF_WORD, F.lit(0.0)).unionByName(answer(shared, _OF_SENTENCE, F.lit(0.0)))
               .unionByName(answer(of_pairs, _OF_PAIR, F.log10(F.col("score") / (sweeps - burn_in)))))
    texts = chunks.select("chunk", "words", "doc_ids", "held", "text_first", "sentences", "sentence_first", "sentence_train")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document's text is; a tenth of the documents, picked by the CRC-32 of their ids, is only scored."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model_scores(read_table(spark, data_dir, "documents"), held_out)
