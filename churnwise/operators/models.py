"""Classifier training, scoring, storage and importance.

A trained model is one MLlib ``PipelineModel``: the learned layout, for the
network also the input scaling, and the classifier. Saving the pipeline
therefore saves the layout with the model, and every input - a batch, one row
or a stream - is encoded by the same stored stages.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.boosting import BoostedTrees
from churnwise.operators.features import Layout
from churnwise.operators.forest import RandomForest
from churnwise.operators.network import Network

LABEL = "Churn"
PROBABILITY = "churn_probability"

# Hyperparameters of the three classifiers.
BOOSTED_TREES = {"maxIter": 200, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.8,
                 "featureSubsetStrategy": "0.8", "seed": 42}
RANDOM_FOREST = {"numTrees": 300, "maxDepth": 8, "seed": 42}
NEURAL_NET_HIDDEN = (64, 32)
NEURAL_NET_EPOCHS = 40


def _prepare(train: DataFrame, layout: Layout, scaled: bool) -> list:
    """The fitted stages that turn clean rows into the layout's vector, z-scored if ``scaled``."""
    derived = [f"coalesce(CAST(`{c}` AS DOUBLE), {float(layout.fill.get(c, 0.0))!r}D) AS `_n_{c}`" for c in layout.numeric]
    levels = layout.levels()
    # MLlib names a vector's parts by their levels and refuses an empty name, so each level gets a prefix.
    derived += [f"concat('=', `{c}`) AS `_c_{c}`" for c in levels]
    stages = [SQLTransformer(statement=f"SELECT {', '.join(['*', *derived])} FROM __THIS__")]
    # The dropped first level, unseen levels and null share one last index, which the encoder leaves out.
    # Columns with as many levels share a stage, as each stage is stored and loaded by Spark jobs of its own.
    for size in sorted({len(found) for found in levels.values()}):
        alike = [c for c, found in levels.items() if len(found) == size]
        stages.append(StringIndexerModel.from_arrays_of_labels([[f"={level}" for level in levels[c]] for c in alike],
                                                               [f"_c_{c}" for c in alike], [f"_i_{c}" for c in alike], "keep"))
    one_hot = [f"_h_{c}" for c in levels]
    if levels:
        encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in levels], outputCols=one_hot, dropLast=True)
        stages.append(encoder.fit(PipelineModel(stages=stages).transform(train)))
    name = "_unscaled" if scaled else "features"
    stages.append(VectorAssembler(inputCols=[f"_n_{c}" for c in layout.numeric] + one_hot, outputCol=name, handleInvalid="keep"))
    if scaled:
        scaler = StandardScaler(withMean=True, withStd=True, inputCol=name, outputCol="_scaled")
        stages.append(scaler.fit(PipelineModel(stages=stages).transform(train)))
        # The scaler divides by the sample's deviation; this makes it the population's.
        rows = max(train.count(), 2)
        stages.append(ElementwiseProduct(scalingVec=Vectors.dense([(rows / (rows - 1)) ** 0.5] * len(layout.names)),
                                         inputCol="_scaled", outputCol="features"))
    return stages


def in_fixed_places(train: DataFrame, key: tuple[str, ...] = ("customerID", "exported_at"), rows_per_task: int = 200_000) -> DataFrame:
    """``train`` dealt out and ordered by its key alone.

    Up to 24 tasks get 25,000 rows and more each, and more tasks follow where one would get over ``rows_per_task``.
    Row sampling and float sums depend on which rows share a task. With fixed
    places, the same rows and seed give the same model wherever it is trained.
    """
    rows = train.count()
    tasks = max(1, min(24, rows // 25_000), -(-rows // rows_per_task))
    return train.repartition(tasks, *key).sortWithinPartitions(*key)


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def class_weights(train: DataFrame, label: str = LABEL, name: str = "class_weight") -> DataFrame:
    """Balanced weights N / (classes · n_class), so each class weighs the same in total."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    total = sum(counts.values())
    weight = F.lit(None).cast("double")
    for cls, n in counts.items():
        weight = F.when(F.col(label) == cls, F.lit(total / (len(counts) * n))).otherwise(weight)
    return train.withColumn(name, weight)


def fit_classifier(train: DataFrame, layout: Layout, estimator, label: str = LABEL,
                   weight_col: str | None = None, scaled: bool = False) -> PipelineModel:
    """Fit ``estimator`` on the encoded training rows; return the whole pipeline."""
    stages = _prepare(train, layout, scaled)
    row = F.xxhash64("customerID", "exported_at").alias("_row")
    kept = ["features", "label", row, *([weight_col] if weight_col else [])]
    prepared = PipelineModel(stages=stages).transform(_labelled(in_fixed_places(train), label)).select(*kept).persist()
    if weight_col:
        estimator = estimator.setWeightCol(weight_col)
    model = estimator.setFeaturesCol("features").setLabelCol("label").fit(prepared)
    prepared.unpersist()
    return PipelineModel(stages=[*stages, model])


def boosted_trees(**overrides) -> BoostedTrees:
    return BoostedTrees(**{**BOOSTED_TREES, **overrides})


def random_forest(**overrides) -> RandomForest:
    # With each row's nodes kept, a level costs one step down the trees and not the way from their roots.
    return RandomForest(**{**RANDOM_FOREST, "cacheNodeIds": True, **overrides})


def neural_net(hidden=NEURAL_NET_HIDDEN, epochs: int = NEURAL_NET_EPOCHS, seed: int = 42, **settings) -> Network:
    """Feed-forward network inputs → hidden… → class 1, trained in mini-batches."""
    return Network(hidden, epochs, seed=seed, **settings)


def score(df: DataFrame, model: PipelineModel, name: str = PROBABILITY) -> DataFrame:
    """Add the probability of class 1; the model's helper columns are dropped."""
    scored = model.transform(df)
    extra = [c for c in scored.columns if c not in df.columns]
    return scored.withColumn(name, vector_to_array("probability")[1]).drop(*extra)


def loss_history(model: PipelineModel) -> list[float]:
    """Mean training loss of a network in each epoch."""
    return model.stages[-1].getOrDefault("losses")


def feature_importance(model: PipelineModel, layout: Layout, k: int = 15) -> list[tuple[int, str, float]]:
    """The k most important layout features of a tree model, ties by position."""
    weights = model.stages[-1].featureImportances.toArray()
    ranked = sorted(range(len(weights)), key=lambda i: (-weights[i], i))[:k]
    names = layout.names
    return [(r + 1, names[i], float(weights[i])) for r, i in enumerate(ranked)]


def save_model(model: PipelineModel, layout: Layout, path: str) -> None:
    """Store the pipeline and, beside it, the layout's feature names."""
    model.write().overwrite().save(path)
    meta = {"features": layout.names, "numeric": layout.numeric,
            "indicators": [list(p) for p in layout.indicators], "fill": layout.fill}
    write_text(f"{path}/layout.json", json.dumps(meta))


def load_model(path: str) -> tuple[PipelineModel, Layout]:
    """The stored pipeline and its layout."""
    model = PipelineModel.load(path)
    meta = json.loads(read_text(f"{path}/layout.json"))
    layout = Layout(meta["numeric"], [tuple(p) for p in meta["indicators"]], meta["fill"])
    return model, layout


def _jvm_fs(path: str):
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()  # a new thread has no active session
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return spark, jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(path: str, text: str) -> None:
    spark, jpath, fs = _jvm_fs(path)
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_text(path: str) -> str:
    spark, jpath, fs = _jvm_fs(path)
    stream = fs.open(jpath)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def folder_names(path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    _, jpath, fs = _jvm_fs(path)
    return [found.getPath().getName() for found in fs.listStatus(jpath)] if fs.exists(jpath) else []


def path_exists(path: str) -> bool:
    _, jpath, fs = _jvm_fs(path)
    return bool(fs.exists(jpath))
