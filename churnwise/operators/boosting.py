"""Gradient-boosted trees for binary labels, learned from sums over all rows.

Rows are kept as small bin numbers in blocks. For each level of a tree every block
adds up its rows' derivatives per node and bin, and the splits follow from these sums.
Of two nodes with one parent only the lighter is added up; the other has the rest of the parent's sums.
The sums are whole numbers, so the trees are equal however the rows are dealt out.
A table that fits one block therefore needs no exchange, and all its trees grow in one
Spark job; of a larger table only the blocks' sums reach the Spark driver.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BINS = 64
ROWS_PER_BLOCK = 1_000_000
TREES_KEPT = 20  # after as many, blocks are made anew from the rows, so that a lost one never costs more
UNIT = 2.0**-20  # derivatives are summed as multiples of this
_SHRINK = 1.0  # added to a leaf's second derivatives
_LEAST_WEIGHT = 1.0  # second derivatives that a leaf must hold
_DIGITS = 12  # bits of a 32-bit number that values may differ in and still share a bin


def draws(row: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """An even draw from 0 to 1 for each row's number, anew for each tree."""
    x = row ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift in (30, 27):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) / 2.0**64


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature has each value, values being cut to eleven binary digits."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch.column("x"), batch.num_rows) + np.float32(0)  # no negative zero
        bits = x.view(np.int32) >> _DIGITS
        codes, counts = np.unique(bits.astype(np.int64) + (np.arange(x.shape[1]) << 32), return_counts=True)
        yield pa.RecordBatch.from_pydict({"code": codes, "rows": counts})


def split_points(values: np.ndarray, counts: np.ndarray, most: int = MOST_BINS) -> np.ndarray:
    """Values to split at, so that each of at most ``most`` bins has about as many rows or a single value."""
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    if len(values) > most:
        share = (np.cumsum(counts) - counts / 2) * most // counts.sum()
        starts = np.flatnonzero(np.diff(share)) + 1
    else:
        starts = np.arange(1, len(values))
    return ((values[starts - 1].astype(np.float64) + values[starts]) / 2).astype(np.float32)


@dataclass
class Bins:
    """Features as bin numbers. Features with few bins share a column: each has a ``stride`` in its column's number."""

    cuts: list[np.ndarray]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(c) + 1 for c in self.cuts])
        self.column, self.stride, widths = np.zeros(len(self.cuts), int), np.ones(len(self.cuts), int), []
        for f, size in enumerate(self.sizes):
            if not widths or widths[-1] * size > 256:
                widths.append(1)
            self.column[f], self.stride[f] = len(widths) - 1, widths[-1]
            widths[-1] *= int(size)
        self.columns, self.first = len(widths), np.r_[0, np.cumsum(self.sizes)]
        # Per column, which of its numbers stand for which of its features' bins, as zeros and ones.
        number = np.arange(256)
        self.parts = [np.concatenate([(number < widths[c])[:, None] & (number[:, None] // self.stride[f] % self.sizes[f] == np.arange(self.sizes[f]))
                                      for f in np.flatnonzero(self.column == c)], axis=1).astype(float) for c in range(self.columns)]

    def __reduce__(self) -> tuple:
        return Bins, (self.cuts,)  # all else is made anew where it is needed, as that takes less time than sending it

    def pack(self, x: np.ndarray) -> np.ndarray:
        packed = np.zeros((self.columns, len(x)), np.uint8)
        for f, cuts in enumerate(self.cuts):
            if len(cuts):
                packed[self.column[f]] += (np.searchsorted(cuts, x[:, f], "left") * self.stride[f]).astype(np.uint8)
        return packed

    def right(self, feature: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Per node, which numbers of its feature's column go right. Feature -1 sends all to the left."""
        bins = np.arange(256) // self.stride[feature][:, None] % self.sizes[feature][:, None]
        return (bins > last[:, None]) & (feature >= 0)[:, None]

    def sums(self, packed: np.ndarray, node: np.ndarray, nodes: int, values: list[np.ndarray]) -> np.ndarray:
        """Each value's sum per node and feature's bin: nodes x values x bins of all features."""
        found = np.zeros((nodes, len(values), self.first[-1]))
        base = node << 8
        at = 0
        for c, parts in enumerate(self.parts):
            cell, until = base + packed[c], at + parts.shape[1]
            for v, value in enumerate(values):
                found[:, v, at:until] = np.bincount(cell, value, nodes * 256).reshape(nodes, 256) @ parts
            at = until
        return found


def learned_bins(rows: DataFrame) -> tuple[Bins, int]:
    """Bins for the features in ``x``, and the number of rows."""
    first = rows.first()
    if first is None:
        raise ValueError("there are no rows to learn from")
    # At most a million values a feature, however many rows there are.
    found = rows.select("x").mapInArrow(_value_counts, "code long, rows long").groupBy("code").agg(F.sum("rows").alias("rows")).toPandas()
    codes, counts = found["code"].to_numpy(np.int64), found["rows"].to_numpy(np.float64)
    low = (codes + (1 << 31) & 0xFFFFFFFF) - (1 << 31)
    feature, values = (codes - low) >> 32, (low.astype(np.int32) << _DIGITS).view(np.float32)
    known = np.isfinite(values)
    bins = Bins([split_points(values[here], counts[here]) for f in range(len(first.x)) for here in [(feature == f) & known]])
    return bins, int(counts.sum()) // len(first.x)


def best_splits(sums: np.ndarray, bins: Bins, allowed: np.ndarray, shrink: float = _SHRINK,
                least: float = _LEAST_WEIGHT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature to split on (-1: none), the last bin that goes left, and the gain.

    ``allowed`` tells of each feature, or of each node and feature, whether it may be used.
    """
    nodes = len(sums)
    feature, last, gain = np.full(nodes, -1), np.zeros(nodes, int), np.zeros(nodes)
    # Multiples of one unit add up exactly, so a feature's running sums are those over all features less those before it.
    running = np.concatenate([np.zeros((nodes, 2, 1)), np.cumsum(sums * UNIT, axis=2)], axis=2)
    before, whole = running[:, :, bins.first[:-1]], np.diff(running[:, :, bins.first], axis=2)
    left = running[:, :, 1:] - np.repeat(before, bins.sizes, axis=2)
    (slope, weight), (all_slope, all_weight) = np.moveaxis(left, 1, 0), np.moveaxis(np.repeat(whole, bins.sizes, axis=2), 1, 0)
    gains = (slope**2 / (weight + shrink) + (all_slope - slope)**2 / (all_weight - weight + shrink) - all_slope**2 / (all_weight + shrink))
    gains[(weight < least) | (all_weight - weight < least)] = 0
    gains[:, bins.first[1:] - 1] = 0  # nothing is right of a feature's last bin
    most = np.where(allowed, np.maximum.reduceat(gains, bins.first[:-1], axis=1), 0)
    for f in np.flatnonzero(most.any(0)):
        better = most[:, f] > gain + 1e-9
        feature[better], gain[better] = f, most[better, f]
    for node in np.flatnonzero(feature >= 0):
        f = feature[node]
        last[node] = gains[node, bins.first[f]:bins.first[f + 1] - 1].argmax()
    return feature, last, gain


@dataclass
class Tree:
    """Splits of a tree's nodes, level by level, and its leaves; ``number`` counts the trees before it."""

    number: int
    feature: np.ndarray = field(default_factory=lambda: np.empty(0, int))
    last: np.ndarray = field(default_factory=lambda: np.empty(0, int))
    gain: np.ndarray = field(default_factory=lambda: np.empty(0))
    lighter: np.ndarray = field(default_factory=lambda: np.empty(0, int))  # which side of a split weighs less: 0 left, 1 right
    leaves: np.ndarray = field(default_factory=lambda: np.empty(0))


@dataclass
class Begun:
    """The tree in work: its number, the rows that it learns from, their derivatives, and their nodes at a level."""

    number: int
    rows: np.ndarray
    values: list[np.ndarray]
    node: np.ndarray
    level: int = 0


@dataclass
class Block:
    """Some rows: their bins, labels, numbers and log odds under the trees so far."""

    packed: np.ndarray
    label: np.ndarray
    row: np.ndarray
    raw: np.ndarray
    begun: Begun | None = None

    def _begin(self, number: int, rows_share: float, seed: int) -> Begun:
        rows = np.flatnonzero(draws(self.row, number, seed) < rows_share) if rows_share < 1 else np.arange(len(self.raw))
        chance = 1 / (1 + np.exp(-self.raw[rows]))
        values = [np.rint((chance - self.label[rows]) / UNIT), np.rint(chance * (1 - chance) / UNIT)]
        return Begun(number, rows, values, np.zeros(len(rows), np.int64))

    def sums(self, bins: Bins, tree: Tree, rows_share: float, seed: int) -> np.ndarray:
        """Sums of both derivatives for the level after the tree's last: of the root, or of the lighter node under each split."""
        if not self.begun or self.begun.number != tree.number:
            self.begun = self._begin(tree.number, rows_share, seed)
        own = self.begun
        own.node, own.level = self._down(bins, tree, own.rows, own.node, own.level)
        if not own.level:
            return bins.sums(self.packed.take(own.rows, 1), own.node, 1, own.values)
        parent = own.node >> 1
        chosen = np.flatnonzero(tree.lighter[(1 << own.level - 1) - 1:].take(parent) == own.node & 1)
        return bins.sums(self.packed.take(own.rows.take(chosen), 1), parent.take(chosen), 1 << own.level - 1, [v.take(chosen) for v in own.values])

    def _down(self, bins: Bins, tree: Tree, rows: np.ndarray, node: np.ndarray, level: int) -> tuple[np.ndarray, int]:
        """The nodes that these rows reach under the tree's last splits."""
        while (1 << level) - 1 < len(tree.feature):
            here = slice((1 << level) - 1, (2 << level) - 1)
            right = bins.right(tree.feature[here], tree.last[here]).astype(np.int64).ravel()
            column = bins.column[tree.feature[here]] * self.packed.shape[1]
            number = self.packed.ravel().take(column.take(node) + rows)
            node, level = node * 2 + right.take((node << 8) + number), level + 1
        return node, level

    def after(self, bins: Bins, trees: list[Tree]) -> Block:
        """The same rows with these trees' leaves added."""
        raw = self.raw.copy()
        for tree in trees:
            rest = np.ones(len(raw), bool)
            if self.begun and self.begun.number == tree.number:
                own = self.begun
                raw[own.rows] += tree.leaves.take(self._down(bins, tree, own.rows, own.node, own.level)[0])
                rest[own.rows] = False
            others = np.flatnonzero(rest)
            raw[others] += tree.leaves.take(self._down(bins, tree, others, np.zeros(len(others), np.int64), 0)[0])
        return Block(self.packed, self.label, self.row, raw)


def _blocks(bins: Bins):
    """A task's rows as one block."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        parts = [(bins.pack(matrix(b.column("x"), b.num_rows)), b.column("label").to_numpy(), b.column("row").to_numpy().view(np.uint64))
                 for b in batches if b.num_rows]
        if parts:
            packed, label, row = (np.concatenate(p, axis=-1) for p in zip(*parts))
            yield Block(packed, label, row, np.zeros(len(label)))
    return rows


def _with_heavier(lighter: np.ndarray, parents: np.ndarray, side: np.ndarray) -> np.ndarray:
    """All nodes' sums, from those of their parents and of the lighter node under each, which is on this side."""
    found, parent = np.empty((2 * len(parents), *parents.shape[1:])), np.arange(len(parents))
    found[2 * parent + side], found[2 * parent + 1 - side] = lighter, parents - lighter
    return found


def grow(bins: Bins, sums: Callable[[Tree], np.ndarray], add: Callable[[Tree], None], trees: int, depth: int, rate: float,
         features_share: float, seed: int) -> Iterator[Tree]:
    """Grow the trees one by one, given what sums up all rows for a tree's next level and what adds a finished tree."""
    for number in range(trees):
        tree, order = Tree(number), np.random.default_rng([seed, number]).permutation(len(bins.cuts))
        allowed = np.isin(np.arange(len(order)), order[:math.ceil(features_share * len(order))])
        for level in range(depth):
            added = sums(tree)
            found = _with_heavier(added, found, tree.lighter[-len(found):]) if level else added
            splits = best_splits(found, bins, allowed)
            sides = []
            for of_node, f, last in zip(found * UNIT, *splits[:2]):
                whole = of_node[:, :bins.first[1]].sum(1)
                left = of_node[:, bins.first[f]:bins.first[f] + last + 1].sum(1) if f >= 0 else whole
                sides += [left, whole - left]
            slope, weight = np.array(sides).T
            splits = *splits, (weight[1::2] < weight[::2]).astype(int)
            tree.feature, tree.last, tree.gain, tree.lighter = (
                np.r_[old, new] for old, new in zip((tree.feature, tree.last, tree.gain, tree.lighter), splits))
        tree.leaves = -rate * slope / (weight + _SHRINK)
        add(tree)
        yield tree


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """``maxIter`` trees of ``maxDepth`` levels, each learned from a share of the rows and features.

    The column ``row``, whole numbers, decides which rows a tree leaves out.
    """

    def __init__(self, maxIter=200, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=42, row="_row"):
        super().__init__()
        self.rows_share = subsamplingRate
        self.steps = {"trees": maxIter, "depth": maxDepth, "rate": stepSize,
                      "features_share": 1.0 if featureSubsetStrategy == "all" else float(featureSubsetStrategy)}
        self.row = row
        self._set(seed=seed)

    def setFeaturesCol(self, name: str) -> BoostedTrees:
        return self._set(featuresCol=name)

    def setLabelCol(self, name: str) -> BoostedTrees:
        return self._set(labelCol=name)

    def _fit(self, rows: DataFrame) -> BoostedTreesModel:
        rows = rows.select(vector_to_array(self.getFeaturesCol(), "float32").alias("x"), F.col(self.getLabelCol()).cast("double").alias("label"),
                           F.col(self.row).cast("long").alias("row"))
        bins, count = learned_bins(rows)
        trees = (self._in_one_task if count <= ROWS_PER_BLOCK else self._in_blocks)(rows, bins, count)
        gains = np.zeros(len(bins.cuts))
        for tree in trees:
            gained = np.bincount(np.maximum(tree.feature, 0), tree.gain, len(gains))
            gains += gained / (gained.sum() or 1)
        # A node without a split sends every row to the left.
        text = json.dumps([[np.maximum(t.feature, 0).tolist(), [float(bins.cuts[f][b]) if f >= 0 else math.inf for f, b in zip(t.feature, t.last)],
                            t.leaves.tolist()] for t in trees])
        return BoostedTreesModel(text, (gains / (gains.sum() or 1)).tolist())._set(featuresCol=self.getFeaturesCol())

    def _in_one_task(self, rows: DataFrame, bins: Bins, count: int) -> list[Tree]:
        steps, share, seed = self.steps, self.rows_share, self.getSeed()

        def all_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(bins)(batches):
                def add(tree: Tree) -> None:
                    block.raw = block.after(bins, [tree]).raw
                trees = list(grow(bins, lambda tree: block.sums(bins, tree, share, seed), add, seed=seed, **steps))
                yield pa.RecordBatch.from_pydict({"trees": [pickle.dumps(trees)]})

        return pickle.loads(rows.repartition(1).mapInArrow(all_trees, "trees binary").first().trees)

    def _in_blocks(self, rows: DataFrame, bins: Bins, count: int) -> list[Tree]:
        share, seed, grown = self.rows_share, self.getSeed(), []
        cores = rows.sparkSession.sparkContext.defaultParallelism
        tasks = cores * math.ceil(count / (cores * ROWS_PER_BLOCK))

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(bins)(batches):
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

        first = rows.repartition(tasks).mapInArrow(packed, "block binary").rdd.map(lambda r: pickle.loads(r.block)).persist(StorageLevel.MEMORY_AND_DISK)
        kept = [first]

        def sums(tree: Tree) -> np.ndarray:
            found = kept[-1].map(lambda block: block.sums(bins, tree, share, seed)).reduce(np.add)
            while len(kept) > 2:  # the first blocks and the latest stay
                kept.pop(1).unpersist()
            return found

        def add(tree: Tree) -> None:
            grown.append(tree)
            since, trees = (first, list(grown)) if len(grown) % TREES_KEPT == 0 else (kept[-1], [tree])
            kept.append(since.map(lambda block: block.after(bins, trees)).persist(StorageLevel.MEMORY_AND_DISK))

        trees = list(grow(bins, sums, add, seed=seed, **self.steps))
        for blocks in kept:
            blocks.unpersist()
        return trees


def raw_scores(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """The sum of the leaves that each row of ``x`` reaches; of boosted trees, the log odds of class 1."""
    total, every = np.zeros(len(x)), np.arange(len(x))
    x = np.where(np.isnan(x), np.inf, x)
    for feature, cut, leaves in trees:
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < len(feature):
            node = node * 2 + 2 - (x[every, feature[node]] <= cut[node])
        total += leaves[node - len(feature)]
    return total


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees; adds ``probability``, a vector with the probabilities of class 0 and 1."""

    trees = Param(Params._dummy(), "trees", "each tree's features, cuts and leaves, level by level, as JSON", TypeConverters.toString)
    importances = Param(Params._dummy(), "importances", "each feature's share of the trees' gains", TypeConverters.toListFloat)

    def __init__(self, trees: str | None = None, importances: list[float] | None = None):
        super().__init__()
        if trees:
            self._set(trees=trees, importances=importances)

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("importances"))

    @staticmethod
    def chances(total: np.ndarray, trees: int) -> np.ndarray:
        """The probability of class 1, given the sum of a row's leaves and the number of trees."""
        return 1 / (1 + np.exp(-total))

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = [(np.array(f, np.int64), np.array(c, np.float64), np.array(v, np.float64)) for f, c, v in json.loads(self.getOrDefault("trees"))]
        chances = self.chances

        @F.pandas_udf("double")
        def chance(x: pd.Series) -> pd.Series:
            return pd.Series(chances(raw_scores(trees, np.stack(x.to_numpy())), len(trees)) if len(x) else [], dtype="float64")

        p = chance(vector_to_array(self.getFeaturesCol(), "float32"))
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))
