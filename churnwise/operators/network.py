"""A feed-forward network for binary labels, trained in mini-batches on all tasks at once.

In each epoch every task starts from the shared weights, goes through its own rows in
mini-batches, and the tasks' weights are then averaged, each by its number of rows.
So an epoch is one pass and one Spark job, whatever the table's size, and only the weights
reach the Spark driver. Averages are added up as whole numbers, which makes them equal in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 2.0**-28  # weights are summed as multiples of this


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of a flat array as each layer's matrix and offsets."""
    found, at = [], 0
    for rows, columns in zip(sizes, sizes[1:]):
        found.append((weights[at:at + rows * columns].reshape(rows, columns), weights[at + rows * columns:at + (rows + 1) * columns]))
        at += (rows + 1) * columns
    return found


def first_weights(sizes: list[int], seed: int) -> np.ndarray:
    """Weights drawn evenly within one over the root of a layer's inputs."""
    draw = np.random.default_rng(seed)
    return np.concatenate([draw.uniform(-1, 1, (rows + 1) * columns) / rows**0.5 for rows, columns in zip(sizes, sizes[1:])])


def probabilities(weights: np.ndarray, sizes: list[int], x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row of ``x``."""
    layers = _layers(weights, sizes)
    for matrix, offset in layers[:-1]:
        x = np.maximum(x @ matrix + offset, 0)
    return 1 / (1 + np.exp(-np.clip(x @ layers[-1][0] + layers[-1][1], -500, 500)[:, 0]))


def slopes(weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, masks: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """The gradient of the mean cross-entropy, and the loss summed over the rows. ``masks`` scale the hidden units."""
    layers, inputs = _layers(weights, sizes), [x]
    for (matrix, offset), mask in zip(layers, masks):
        inputs.append(np.maximum(inputs[-1] @ matrix + offset, 0) * mask)
    raw = (inputs[-1] @ layers[-1][0] + layers[-1][1])[:, 0]
    loss = float((np.logaddexp(0, raw) - y * raw).sum())
    gradient = np.empty_like(weights)
    parts = _layers(gradient, sizes)
    back = ((1 / (1 + np.exp(-np.clip(raw, -500, 500))) - y) / len(y))[:, None]
    for i in range(len(layers) - 1, -1, -1):
        parts[i][0][:], parts[i][1][:] = inputs[i].T @ back, back.sum(axis=0)
        if i:
            back = back @ layers[i][0].T * (inputs[i] > 0) * masks[i - 1]
    return gradient, loss


def _epoch(weights: np.ndarray, sizes: list[int], epoch: int, seed: int, batch: int, rate: float, dropout: float, decay: float):
    """One pass over a task's rows by Adam, whose running means start anew in each epoch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.float64)
        y, own = table["label"].to_numpy(), weights.copy()
        draw = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        order, mean, square, total = draw.permutation(len(y)), np.zeros_like(own), np.zeros_like(own), 0.0
        for step, at in enumerate(range(0, len(y), batch), 1):
            chosen = order[at:at + batch]
            masks = [(draw.random((len(chosen), units)) >= dropout) / (1 - dropout) for units in sizes[1:-1]]
            gradient, loss = slopes(own, sizes, x[chosen], y[chosen], masks)
            gradient += decay * own
            total += loss
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            own -= rate * (mean / (1 - 0.9**step)) / ((square / (1 - 0.999**step)) ** 0.5 + 1e-8)
        parts = np.append(own * len(y), [total, len(y)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(parts)), "units": np.rint(parts / _UNIT).astype(np.int64)})
    return rows


class Network(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Hidden layers with ReLU and dropout, one output for class 1, trained by Adam on the cross-entropy.

    A task keeps its rows in memory, so deal them out in bounded parts.
    """

    def __init__(self, hidden=(64, 32), epochs=40, batch=64, rate=0.001, dropout=0.3, decay=1e-4, seed=42):
        super().__init__()
        self.hidden, self.epochs = tuple(hidden), epochs
        self.steps = {"batch": batch, "rate": rate, "dropout": dropout, "decay": decay}
        self._set(seed=seed)

    def setFeaturesCol(self, name: str) -> Network:
        return self._set(featuresCol=name)

    def setLabelCol(self, name: str) -> Network:
        return self._set(labelCol=name)

    def _fit(self, rows: DataFrame) -> NetworkModel:
        rows = rows.select(vector_to_array(self.getFeaturesCol(), "float32").alias("x"), F.col(self.getLabelCol()).cast("double").alias("label"))
        first, seed, losses = rows.first(), self.getSeed(), []
        if first is None:
            raise ValueError("there are no rows to learn from")
        sizes = [len(first.x), *self.hidden, 1]
        weights = first_weights(sizes, seed)
        for epoch in range(self.epochs):
            sums = (rows.mapInArrow(_epoch(weights, sizes, epoch, seed, **self.steps), "place long, units long")
                    .groupBy("place").agg(F.sum(F.col("units").cast("decimal(38,0)")).alias("units")).collect())
            *parts, loss, count = (float(r.units) * _UNIT for r in sorted(sums))
            weights = np.array(parts) / count
            losses.append(loss / count)
        return NetworkModel(sizes, weights.tolist(), losses)._set(featuresCol=self.getFeaturesCol())


class NetworkModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """A trained network; adds ``probability``, a vector with the probabilities of class 0 and 1."""

    sizes = Param(Params._dummy(), "sizes", "units of each layer", TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "all layers' weights", TypeConverters.toListFloat)
    losses = Param(Params._dummy(), "losses", "mean training loss of each epoch", TypeConverters.toListFloat)

    def __init__(self, sizes: list[int] | None = None, weights: list[float] | None = None, losses: list[float] | None = None):
        super().__init__()
        if sizes:
            self._set(sizes=sizes, weights=weights, losses=losses)

    def _transform(self, df: DataFrame) -> DataFrame:
        sizes, weights = self.getOrDefault("sizes"), np.array(self.getOrDefault("weights"))

        @F.pandas_udf("double")
        def chance(x: pd.Series) -> pd.Series:
            return pd.Series(probabilities(weights, sizes, np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

        p = chance(vector_to_array(self.getFeaturesCol()))
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))
