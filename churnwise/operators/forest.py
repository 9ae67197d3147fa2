"""A random forest for binary labels that learns all its trees at once.

Rows are kept as small bin numbers in blocks, with the node that each row has reached in each tree.
A level of all trees is one Spark job: the blocks add up their rows' weights per tree, node and bin,
a shuffle brings each tree's sums together, and only the chosen splits reach the Spark driver.
The sums are whole numbers, so the trees are equal however the rows are dealt out.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.boosting import UNIT, Bins, BoostedTreesModel, best_splits, draws, learned_bins, matrix

ROWS_PER_BLOCK = 250_000
_LEAST_WEIGHT = 1e-6  # what each side of a split must hold
_TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])  # chances to be drawn at most 0, 1, ... times


@dataclass
class Splits:
    """A tree's splits at one level, and the share of class 1 on both sides of each."""

    feature: np.ndarray
    last: np.ndarray
    gain: np.ndarray
    shares: np.ndarray


def features_tried(seed: int, tree: int, level: int, features: int) -> np.ndarray:
    """Per node of a level, which features it may split on: about the root of their number, drawn anew for each node."""
    order = np.random.default_rng([seed, tree, level]).random((1 << level, features)).argsort(1)
    return order < math.ceil(features**0.5)


@dataclass
class Block:
    """Some rows: their bins, class, weight and number, and the node that each has reached in each tree."""

    packed: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    node: np.ndarray

    def below(self, bins: Bins, level: list[Splits]) -> Block:
        """The same rows one level further down."""
        every, node = np.arange(len(self.row)), np.empty_like(self.node)
        for tree, splits in enumerate(level):
            at = self.node[tree].astype(np.int64)
            number = self.packed.ravel().take((bins.column[splits.feature] * len(every)).take(at) + every)
            node[tree] = at * 2 + bins.right(splits.feature, splits.last).ravel().take((at << 8) + number)
        return replace(self, node=node)

    def sums(self, bins: Bins, level: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per tree the weight of class 1 and of all, by node and bin, of the features that the node may split on."""
        for tree in range(len(self.node)):
            drawn = draws(self.row, tree, seed)
            rows = np.flatnonzero(drawn >= _TIMES[0])
            weight = self.weight.take(rows) * np.searchsorted(_TIMES, drawn.take(rows), "right")
            found = bins.sums(self.packed.take(rows, 1), self.node[tree].take(rows).astype(np.int64), 1 << level, [weight * self.label.take(rows), weight])
            tried = np.repeat(features_tried(seed, tree, level, len(bins.cuts)), bins.sizes, axis=1)
            yield tree, found.transpose(0, 2, 1)[tried]


def chosen_splits(bins: Bins, tree: int, level: int, seed: int, sums: np.ndarray) -> Splits:
    """The splits that lower the Gini impurity most."""
    tried = features_tried(seed, tree, level, len(bins.cuts))
    found = np.zeros((1 << level, bins.first[-1], 2))
    found[np.repeat(tried, bins.sizes, axis=1)] = sums
    feature, last, gain = best_splits(found.transpose(0, 2, 1), bins, tried, shrink=1e-9, least=_LEAST_WEIGHT)
    shares = []
    for of_node, f, b, any_tried in zip(found, feature, last, tried.argmax(1)):
        whole = of_node[bins.first[any_tried]:bins.first[any_tried + 1]].sum(0)
        left = of_node[bins.first[f]:bins.first[f] + b + 1].sum(0) if f >= 0 else whole
        shares += [side[0] / side[1] if side[1] else 0.0 for side in (left, whole - left)]
    return Splits(feature, last, gain, np.array(shares))


class RandomForest(RandomForestClassifier):
    """Takes MLlib's parameters. Each tree draws its rows with replacement and tries about the root of all features at a node.

    The column ``_row``, whole numbers, decides how often a tree draws a row.
    """

    def _fit(self, rows: DataFrame) -> RandomForestModel:
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1.0)
        rows = rows.select(vector_to_array(self.getFeaturesCol(), "float32").alias("x"), F.col(self.getLabelCol()).cast("double").alias("label"),
                           weight.cast("double").alias("weight"), F.col("_row").cast("long").alias("row"))
        bins, count = learned_bins(rows)
        trees, depth, seed = self.getNumTrees(), self.getMaxDepth(), self.getSeed()
        kind = np.uint8 if depth <= 8 else np.int32

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_pydict({"packed": [bins.pack(matrix(batch.column("x"), batch.num_rows)).tobytes()], **{
                        name: [batch.column(name).to_numpy().tobytes()] for name in ("label", "weight", "row")}})

        def as_block(parts: Iterator) -> Iterator[Block]:
            if parts := list(parts):
                label, weight, row = (np.frombuffer(b"".join(p[name] for p in parts), of) for name, of in
                                      (("label", np.float64), ("weight", np.float64), ("row", np.uint64)))
                numbers = np.concatenate([np.frombuffer(p.packed, np.uint8).reshape(bins.columns, -1) for p in parts], axis=1)
                yield Block(numbers, label, np.rint(weight / UNIT), row, np.zeros((trees, len(row)), kind))

        cores = rows.sparkSession.sparkContext.defaultParallelism
        tasks = cores * math.ceil(count / (cores * ROWS_PER_BLOCK))
        blocks = rows.repartition(tasks).mapInArrow(packed, "packed binary, label binary, weight binary, row binary").rdd.mapPartitions(as_block).persist(StorageLevel.MEMORY_AND_DISK)
        levels: list[list[Splits]] = []
        for level in range(depth):
            if level:
                above, splits = blocks, levels[-1]
                blocks = above.map(lambda block, splits=splits: block.below(bins, splits)).persist(StorageLevel.MEMORY_AND_DISK)
            found = (blocks.flatMap(lambda block, level=level: block.sums(bins, level, seed)).reduceByKey(np.add, min(trees, cores * 2))
                     .map(lambda tree, level=level: (tree[0], chosen_splits(bins, tree[0], level, seed, tree[1]))).collectAsMap())
            levels.append([found[tree] for tree in range(trees)])
            if level:
                above.unpersist()
        blocks.unpersist()
        gains, text = np.zeros(len(bins.cuts)), []
        for of_tree in zip(*levels):
            feature, last, gain = (np.concatenate([getattr(s, name) for s in of_tree]) for name in ("feature", "last", "gain"))
            gained = np.bincount(np.maximum(feature, 0), gain, len(gains))
            gains += gained / (gained.sum() or 1)
            # A node without a split sends every row to the left.
            text.append([np.maximum(feature, 0).tolist(), [float(bins.cuts[f][b]) if f >= 0 else math.inf for f, b in zip(feature, last)],
                         of_tree[-1].shares.tolist()])
        return RandomForestModel(json.dumps(text), (gains / (gains.sum() or 1)).tolist())._set(featuresCol=self.getFeaturesCol())


class RandomForestModel(BoostedTreesModel):
    """A forest; the probability of class 1 is the mean of its trees' shares."""

    @staticmethod
    def chances(total: np.ndarray, trees: int) -> np.ndarray:
        return total / trees
