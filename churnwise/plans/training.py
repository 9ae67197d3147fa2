"""Feature, split and model jobs over the clean customer table.

The split is the seeded stratified 80/20 split of all clean rows; layouts
are learned from the training rows only. Trained models are stored under
the shared work folder under a name made from the rows' contents and the
parameters: the scoring jobs reuse them, and changed data is trained on anew.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.rounding import ratio_rounded
from churnwise.operators import features as FE
from churnwise.operators import metrics as M
from churnwise.operators import models as MO
from churnwise.session import checkpoint_dir, source_tag, work_path
from churnwise.sources.customers import read_customers

NUMERIC_INPUTS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
MODEL_KINDS = ("boosted_trees", "random_forest", "neural_net")
SEED = 42


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature column of the clean table with its role and position."""
    roles = FE.feature_roles(read_customers(spark, data_dir).schema)
    return spark.createDataFrame(roles, "column_name string, role string, position int")


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered layout of numerics and drop-first indicators, fitted on all clean rows."""
    return FE.layout_table(spark, FE.fit_layout(read_customers(spark, data_dir), with_fill=False))


def encode_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row as a feature array in the layout fitted on all rows."""
    customers = read_customers(spark, data_dir)
    return FE.encode(customers, FE.fit_layout(customers, with_fill=False))


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean rows with their ``split`` ('train' or 'test')."""
    return FE.stratified_split(read_customers(spark, data_dir), seed=SEED)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split that keeps each class's share exactly."""
    return split_customers(spark, data_dir).select("customerID", "exported_at", "Churn", "split")


def split_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and churn share of each split."""
    grouped = split_customers(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum("Churn").alias("_churned"))
    return grouped.select("split", "num_rows", ratio_rounded(F.col("_churned"), F.col("num_rows"), 3)
                          .alias("churn_mean")).orderBy(F.desc("split"))


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four numeric features, with the table's own statistics."""
    customers = read_customers(spark, data_dir)
    return FE.standardize(customers, customers, NUMERIC_INPUTS)


def _estimator(kind: str, layout: FE.Layout, params: dict | None = None):
    params = params or {}
    if kind == "boosted_trees":
        return MO.boosted_trees(**params)
    if kind == "random_forest":
        return MO.random_forest(**params)
    if kind == "neural_net":
        return MO.neural_net(**params)
    raise ValueError(kind)


def train_model(train: DataFrame, kind: str, params: dict | None = None):
    """Learn the layout on ``train`` and fit one model kind; (pipeline, layout)."""
    layout = FE.fit_layout(train)
    weight = None
    if kind == "random_forest":
        train = MO.class_weights(train)
        weight = "class_weight"
    model = MO.fit_classifier(train, layout, _estimator(kind, layout, params), weight_col=weight, scaled=kind == "neural_net")
    return model, layout


def contents_key(customers: DataFrame, settings) -> str:
    """A short name for these rows, in whatever order, and settings."""
    row = F.xxhash64(*customers.columns)
    contents = customers.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*contents, settings, SEED)).encode()).hexdigest()[:16]


def model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the model of one kind for the present rows and parameters is stored."""
    settings = {"boosted_trees": [MO.BOOSTED_TREES, "second derivatives"], "random_forest": [MO.RANDOM_FOREST, "whole sums"],
                "neural_net": [MO.NEURAL_NET_HIDDEN, MO.NEURAL_NET_EPOCHS, "mini-batches"]}[kind]
    return work_path(spark, "models", f"{kind}-{contents_key(read_customers(spark, data_dir), settings)}")


def _train_and_store(spark: SparkSession, data_dir: str, kind: str, path: str):
    model, layout = train_model(split_customers(spark, data_dir).where(F.col("split") == "train"), kind)
    extra = {"loss_history": MO.loss_history(model)} if kind == "neural_net" else {}
    MO.save_model(model, layout, path)
    MO.write_text(f"{path}/training.json", json.dumps(extra))
    return model, layout, extra


def trained_model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the model of one kind for these rows lies, trained and stored first if absent."""
    path = model_path(spark, data_dir, kind)
    if not MO.path_exists(f"{path}/training.json"):
        _train_and_store(spark, data_dir, kind, path)
    return path


def trained_model(spark: SparkSession, data_dir: str, kind: str):
    """The stored model of one kind for these rows, trained and stored first if absent: (pipeline, layout, extra metadata)."""
    path = model_path(spark, data_dir, kind)
    if not MO.path_exists(f"{path}/training.json"):
        return _train_and_store(spark, data_dir, kind, path)
    return *MO.load_model(path), json.loads(MO.read_text(f"{path}/training.json"))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test rows of the split."""
    return split_customers(spark, data_dir).where(F.col("split") == "test")


def _holdout_probabilities(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    scored = MO.score(holdout(spark, data_dir), trained_model(spark, data_dir, kind)[0])
    return scored.select("customerID", "exported_at", "Churn", "churn_probability")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities of the boosted-trees churn model (trained and stored once)."""
    return _holdout_probabilities(spark, data_dir, "boosted_trees")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities of the class-balanced random forest."""
    return _holdout_probabilities(spark, data_dir, "random_forest")


def fit_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities of the 64-32 network on standardised inputs."""
    return _holdout_probabilities(spark, data_dir, "neural_net")


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss of the network per epoch."""
    _, _, extra = trained_model(spark, data_dir, "neural_net")
    rows = [(i, float(v)) for i, v in enumerate(extra["loss_history"], 1)]
    return spark.createDataFrame(rows, "epoch int, mean_loss double")


def boosted_feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most important features of the boosted-trees model."""
    model, layout, _ = trained_model(spark, data_dir, "boosted_trees")
    return spark.createDataFrame(MO.feature_importance(model, layout, k), "rank int, feature string, importance double")


def model_reload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees, store them, and score the holdout with both the fitted and the stored model."""
    path = work_path(spark, "models", f"reload-{uuid.uuid4().hex}")
    model, _, _ = _train_and_store(spark, data_dir, "boosted_trees", path)
    reloaded, _ = MO.load_model(path)
    before = MO.score(holdout(spark, data_dir), model).withColumnRenamed("churn_probability", "probability_before")
    both = MO.score(before, reloaded).withColumnRenamed("churn_probability", "probability_after")
    return both.select("customerID", "exported_at", "probability_before", "probability_after")


def _metrics_row(scored: DataFrame, by: list[str]) -> DataFrame:
    cls = M.classification_metrics(scored, by)
    auc = M.roc_auc(scored, by).select(*by, "auc")
    return cls.join(auc, by).select(*by, "accuracy", "precision", "recall", "f1", "auc")


def train_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers on one split and compare them on the same holdout."""
    checkpoint_dir(spark)
    with ThreadPoolExecutor(len(MODEL_KINDS)) as pool:  # where one model has few tasks, the others use the free cores
        parts = list(pool.map(lambda kind: _holdout_probabilities(spark, data_dir, kind).withColumn("model", F.lit(kind)), MODEL_KINDS))
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return _metrics_row(scored, ["model"]).orderBy("model")


# The five tracked configurations: boosted trees (trees, depth, learning
# rate) without row or feature sampling, and random forests (trees, depth).
SWEEP = [
    ("xgb_n100_d3_lr0.1", "boosted_trees", {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1}),
    ("xgb_n200_d4_lr0.05", "boosted_trees", {"n_estimators": 200, "max_depth": 4, "learning_rate": 0.05}),
    ("xgb_n300_d6_lr0.03", "boosted_trees", {"n_estimators": 300, "max_depth": 6, "learning_rate": 0.03}),
    ("rf_n100_d6", "random_forest", {"n_estimators": 100, "max_depth": 6, "class_weight": "balanced"}),
    ("rf_n300_d8", "random_forest", {"n_estimators": 300, "max_depth": 8, "class_weight": "balanced"}),
]
SWEEP_EXPERIMENT = "churn-model-comparison"


def _fitter(model_type: str, params: dict):
    if model_type == "boosted_trees":
        spark_params = {"maxIter": params["n_estimators"], "maxDepth": params["max_depth"],
                        "stepSize": params["learning_rate"], "subsamplingRate": 1.0,
                        "featureSubsetStrategy": "all"}
    elif model_type == "random_forest":
        spark_params = {"numTrees": params["n_estimators"], "maxDepth": params["max_depth"]}
    else:
        raise ValueError(model_type)
    return lambda train: train_model(train, model_type, spark_params)


def run_store(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "runs", source_tag(spark, data_dir))


def tracked_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five listed configurations on one split and append a run for each."""
    from churnwise.operators.tracking import log_run
    split = split_customers(spark, data_dir)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    store = run_store(spark, data_dir)
    ids = []
    with ThreadPoolExecutor(len(SWEEP)) as pool:  # where one model has few tasks, the others use the free cores
        fitted = [pool.submit(_fitter(model_type, params), train) for _, model_type, params in SWEEP]
        for (name, model_type, params), model in zip(SWEEP, fitted):
            row = log_run(spark, store, SWEEP_EXPERIMENT, name, model_type, params, lambda _, model=model: model.result(), train, test)
            ids.append(row.first()["run_id"])
    runs = spark.read.parquet(f"{store}/runs").where(F.col("run_id").isin(ids))
    return runs.select("run_id", "run_name", "model_type", "params", "metrics", "artifact_uri")


def log_training_run(spark: SparkSession, data_dir: str, experiment: str = "churn-training", run_name: str = "rf_n100_d6",
                     classifier=None) -> DataFrame:
    """Fit a classifier on the split, evaluate it on the holdout and append the run.

    ``classifier`` is any MLlib classifier that gives probabilities; a class-balanced random forest by default.
    """
    from churnwise.operators.tracking import log_run
    if classifier is None:
        model_type, params = "random_forest", {"n_estimators": 100, "max_depth": 6, "class_weight": "balanced"}
        fit = _fitter(model_type, params)
    else:
        model_type, params = type(classifier).__name__, {p.name: v for p, v in classifier.extractParamMap().items()}

        def fit(train: DataFrame):
            layout = FE.fit_layout(train)
            return MO.fit_classifier(train, layout, classifier), layout
    split = split_customers(spark, data_dir)
    row = log_run(spark, run_store(spark, data_dir), experiment, run_name, model_type, params, fit,
                  split.where(F.col("split") == "train"), split.where(F.col("split") == "test"))
    return row.select("run_id", "experiment", "run_name", "params", "metrics", "artifact_uri")
