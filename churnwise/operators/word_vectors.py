"""Text vectors and themes learned from the texts' own words.

A text is a row of word weights: how often it has the word, times the logarithm
of how rare the word is among texts, scaled to length 1. The vectors are these
rows projected on the directions that keep most of their squared length, which
repeated products with the weights find. The texts lie in chunks of bounded
size, and every product sends a chunk only the vectors of its own words, so no
task and no broadcast holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.models import in_fixed_places
from churnwise.session import checkpoint_dir

DIMS, SPARE_DIMS = 32, 16
MOST_PASSES, LEAST_GAIN = 15, 0.0005
CHUNK_ENTRIES = 100_000
_VECTORS = "code long, vector array<double>"


def words_of(text: str | Column) -> Column:
    """Runs of letters and combining marks, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def word_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """How often each text has each of its words: the key, ``word`` and ``times``."""
    return (texts.select(key, F.explode(words_of(text)).alias("word")).groupBy(key, "word")
            .agg(F.count(F.lit(1)).alias("times")))


def _chunked(counts: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """One row per text with its words' codes and weights, and the chunk that it belongs to."""
    chunks = -(-counts.count() // CHUNK_ENTRIES) or 1
    weighted = counts.join(vocabulary.select("word", "code", "rarity"), "word")
    return (weighted.groupBy(F.col(key).alias("key"))
            .agg(F.collect_list(F.struct("code", (F.col("times") * F.col("rarity")).alias("weight"))).alias("words"))
            .withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks))).checkpoint())


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in lists.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def _products(texts: pa.Table, vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sum of each text's word vectors by weight, and per entry its text, weight and word's place in ``vectors``."""
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in texts["words"].chunks])
    entries = pa.concat_arrays([c.flatten() for c in texts["words"].chunks])
    codes, weights = (entries.field(i).to_numpy() for i in (0, 1))
    text = np.repeat(np.arange(len(sizes)), sizes)
    length = np.sqrt(np.bincount(text, weights**2))
    weights = weights / np.where(length > 0, length, 1)[text]
    known = vectors["code"].to_numpy()
    order = np.argsort(known)
    place = order[np.searchsorted(known, codes, sorter=order)]
    sums = np.add.reduceat(weights[:, None] * _matrix(vectors["vector"])[place], np.cumsum(sizes) - sizes)
    return sums, text, weights, place


def _rows(kind: int | np.ndarray, codes: np.ndarray, matrix: np.ndarray) -> pa.Table:
    return pa.table({"kind": pa.array(np.broadcast_to(kind, len(codes)).astype(np.int32)), "code": codes,
                     "vector": pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(pa.list_(pa.float64()))})


def _summed(rows: DataFrame, width: int) -> DataFrame:
    return rows.groupBy("kind", "code").agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(width)]).alias("vector"))


def _small_matrix(rows: DataFrame, width: int) -> np.ndarray:
    """``width`` summed rows as a matrix."""
    found = np.zeros((width, width))
    for row in rows.collect():
        found[row["code"]] = row["vector"]
    return found


def _turned(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                yield from _rows(0, table["code"].to_numpy(), _matrix(table["vector"]) @ matrix).select(["code", "vector"]).to_batches()
    return vectors.mapInArrow(rows, _VECTORS)


def _orthonormal(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors of the same span whose columns have length 1 and are at right angles; columns without content become zero."""
    def squares(batches):
        for batch in batches:
            if batch.num_rows:
                part = _matrix(pa.Table.from_batches([batch])["vector"])
                yield from _rows(0, np.arange(width), part.T @ part).to_batches()
    lengths, axes = np.linalg.eigh(_small_matrix(_summed(vectors.mapInArrow(squares, f"kind int, {_VECTORS}"), width), width))
    kept = lengths > max(lengths[-1], 0) * 1e-9
    return _turned(vectors, axes * np.where(kept, 1 / np.sqrt(np.where(kept, lengths, 1)), 0))


def learn_word_vectors(texts: DataFrame, key: str, text: str, dims: int = DIMS) -> DataFrame:
    """Each word of the texts with its ``code``, its ``rarity`` and a ``vector`` of ``dims`` numbers.

    ``text_vectors`` places these and later texts in the same space with it. Null
    texts are left out; copied texts count each time. With fewer words than
    ``dims``, the surplus numbers are zero.
    """
    checkpoint_dir(texts.sparkSession)
    texts = texts.where(F.col(text).isNotNull())
    counts, width = word_counts(texts, key, text).checkpoint(), dims + SPARE_DIMS
    vocabulary = counts.groupBy("word").agg((F.ln(F.lit(texts.count()) / F.count(F.lit(1)))).alias("rarity")) \
        .withColumn("code", F.xxhash64("word")).checkpoint()
    chunks = _chunked(counts, vocabulary, key)
    needed = chunks.select(F.col("chunk").alias("part"), F.explode("words.code").alias("code")).distinct().checkpoint()

    def product(texts: pa.Table, vectors: pa.Table) -> pa.Table:
        sums, text, weights, place = _products(texts, vectors)
        order = np.argsort(place, kind="stable")
        words, first = np.unique(place[order], return_index=True)
        back = np.add.reduceat((weights[:, None] * sums[text])[order], first)
        return pa.concat_tables([_rows(0, vectors["code"].to_numpy()[words], back), _rows(1, np.arange(width), sums.T @ sums)])

    vectors = vocabulary.select("code", F.array(*[F.xxhash64("code", F.lit(i)) / F.lit(2.0**63) for i in range(width)]).alias("vector"))
    reached = 0.0
    for nth in range(MOST_PASSES):
        vectors = _orthonormal(vectors, width).checkpoint()
        sums = _summed(chunks.groupBy("chunk").cogroup(needed.join(vectors, "code").groupBy("part"))
                       .applyInArrow(product, f"kind int, {_VECTORS}"), width).checkpoint()
        squares, axes = np.linalg.eigh(_small_matrix(sums.where("kind = 1"), width))
        kept = float(squares[-dims:].sum())
        if kept <= reached * (1 + LEAST_GAIN) or nth == MOST_PASSES - 1:
            break
        vectors, reached = sums.where("kind = 0").select("code", "vector"), kept
    return vocabulary.join(_turned(vectors, axes[:, :-dims - 1:-1]), "code").select("word", "code", "rarity", "vector")


def text_vectors(texts: DataFrame, model: DataFrame, key: str, text: str, dims: int = DIMS) -> DataFrame:
    """The key and ``vector`` of every text that isn't null, by the words that ``model`` knows; zeros if it knows none."""
    checkpoint_dir(texts.sparkSession)
    texts = texts.where(F.col(text).isNotNull())
    chunks = _chunked(word_counts(texts, key, text), model, key)
    needed = chunks.select(F.col("chunk").alias("part"), F.explode("words.code").alias("code")).distinct().join(model.select("code", "vector"), "code")

    def project(texts: pa.Table, vectors: pa.Table) -> pa.Table:
        found = _rows(0, np.arange(len(texts)), _products(texts, vectors)[0])
        return pa.table({key: texts["key"], "vector": found["vector"]})

    kind = texts.schema[key].dataType.simpleString()
    found = chunks.groupBy("chunk").cogroup(needed.groupBy("part")).applyInArrow(project, f"`{key}` {kind}, vector array<double>")
    return texts.select(key).join(found, key, "left").withColumn("vector", F.coalesce("vector", F.array_repeat(F.lit(0.0), dims)))


def text_themes(texts: DataFrame, key: str, text: str, themes: int = 6, seed: int = 42, starts: int = 5) -> DataFrame:
    """Sort texts into at most ``themes`` themes: the key and ``theme``, from 1 for the largest.

    Texts are compared by their directions along the leading axes, as many as there
    are themes. Texts equal in lower case are clustered as one with their number as
    weight. Of several starts, the closest clustering counts.
    """
    model = learn_word_vectors(texts, key, text, dims=max(themes, 2))
    vectors = text_vectors(texts, model, key, text, max(themes, 2))
    alike = texts.where(F.col(text).isNotNull()).select(key, F.sha2(F.lower(text), 256).alias("alike"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    distinct = (alike.groupBy("alike").agg(F.min(key).alias(key), F.count(F.lit(1)).cast("double").alias("copies")).join(vectors, key)
                .withColumn("length", length)
                .select("alike", "copies", array_to_vector(F.transform("vector", lambda x: F.when(F.col("length") > 1e-9, x / F.col("length"))
                                                                       .otherwise(0.0))).alias("features")))
    distinct = in_fixed_places(distinct.checkpoint(), ("alike",)).persist()
    fitted = [KMeans(k=max(themes, 2), seed=seed + n, weightCol="copies").fit(distinct) for n in range(starts)] if themes > 1 and distinct.count() else []
    best = min(fitted, key=lambda m: m.summary.trainingCost) if fitted else None
    placed = best.transform(distinct) if best else distinct.withColumn("prediction", F.lit(0))
    placed = placed.select("alike", "copies", "prediction").checkpoint()
    distinct.unpersist()
    sizes = placed.groupBy("prediction").agg(F.sum("copies").alias("size"), F.min("alike").alias("first"))  # a row per theme
    numbered = sizes.withColumn("theme", F.row_number().over(Window.orderBy(F.desc("size"), "first"))).select("prediction", "theme")
    return alike.join(placed.join(F.broadcast(numbered), "prediction"), "alike").select(key, "theme")


def theme_words(texts: DataFrame, themes: DataFrame, key: str, text: str, most: int = 5) -> DataFrame:
    """For each theme the words that its texts have most often beyond their share in all texts: ``theme`` and ``theme_words``."""
    has = texts.select(key, F.explode(F.array_distinct(words_of(text))).alias("word")).join(themes, key)
    counts = has.groupBy("theme", "word").agg(F.count(F.lit(1)).alias("here"))
    everywhere = counts.groupBy("word").agg(F.sum("here").alias("texts"))
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("size"))
    beyond = F.col("here") - F.col("texts") * F.col("size") / F.lit(max(themes.count(), 1))
    place = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("beyond"), F.desc("here"), "word"))
    return (counts.join(everywhere, "word").join(F.broadcast(sizes), "theme").withColumn("beyond", F.round(beyond, 6))
            .withColumn("place", place).where(F.col("place") <= most).groupBy("theme")
            .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).getField("word").alias("theme_words")))
