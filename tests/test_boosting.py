"""Boosted trees on made-up customers who leave by a rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import boosting
from churnwise.operators import models as MO
from churnwise.plans.training import train_model


@pytest.fixture(scope="module")
def people(spark):
    """Made up: new customers leave if they pay by check, old ones if they don't; one in ten does the opposite."""
    draw, rows = random.Random(5), []
    for i in range(3000):
        tenure, way = draw.randint(0, 70), draw.choice(["card", "check", "transfer"])
        rows.append((f"c{i}", tenure, draw.uniform(20, 120), way, int(((tenure < 30) == (way == "check")) != (draw.random() < 0.1))))
    return (spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, PaymentMethod string, Churn int")
            .withColumn("exported_at", F.lit("2025-01-01").cast("timestamp")))


def test_all_trees_grow_in_few_jobs_and_learn_the_rule(spark, people):
    sc = spark.sparkContext
    sc.setJobGroup("boosting", "")
    model, layout = train_model(people, "boosted_trees", {"maxIter": 60})
    jobs = len(sc.statusTracker().getJobIdsForGroup("boosting"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 30
    right = MO.score(people, model).select(F.avg(((F.col("churn_probability") >= 0.5) == (F.col("Churn") == 1)).cast("int"))).first()[0]
    assert right > 0.88
    assert {name for _, name, _ in MO.feature_importance(model, layout, 2)} == {"tenure", "PaymentMethod_check"}


def test_trees_do_not_depend_on_how_many_blocks_the_rows_form(people, monkeypatch):
    alone, _ = train_model(people, "boosted_trees", {"maxIter": 8})
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 900)
    monkeypatch.setattr(boosting, "TREES_KEPT", 3)
    together, _ = train_model(people.repartition(7), "boosted_trees", {"maxIter": 8})
    assert together.stages[-1].getOrDefault("trees") == alone.stages[-1].getOrDefault("trees")


def test_below_the_root_only_some_rows_are_added_up(monkeypatch):
    draw, added = np.random.default_rng(3), []
    x = draw.integers(0, 40, (5000, 4)).astype(np.float32)  # made up
    label = (x[:, 0] + x[:, 1] > 30).astype(float)
    bins = boosting.Bins([boosting.split_points(*np.unique(column, return_counts=True)) for column in x.T])
    whole = boosting.Bins.sums
    monkeypatch.setattr(boosting.Bins, "sums", lambda self, packed, node, *rest: added.append(len(node)) or whole(self, packed, node, *rest))
    block = boosting.Block(bins.pack(x), label, np.arange(5000, dtype=np.uint64), np.zeros(5000))
    list(boosting.grow(bins, lambda tree: block.sums(bins, tree, 1.0, 1), lambda tree: None, trees=1, depth=4, rate=0.1, features_share=1.0, seed=1))
    assert added[0] == 5000 and len(added) == 4 and max(added[1:]) < 3500


def test_columns_with_as_many_levels_share_a_stage(people):
    more = people.withColumns({"Partner": F.col("PaymentMethod"), "Contract": F.col("PaymentMethod")})
    model, _ = train_model(more, "boosted_trees", {"maxIter": 2})
    assert sum(type(stage).__name__ == "StringIndexerModel" for stage in model.stages) == 1
