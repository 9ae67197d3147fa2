"""The random forest on made-up customers who leave by a rule."""

import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import forest
from churnwise.operators import models as MO
from churnwise.plans.training import train_model


@pytest.fixture(scope="module")
def people(spark):
    """Made up: new customers leave if they pay by check, old ones if they don't; one in ten does the opposite."""
    draw, rows = random.Random(7), []
    for i in range(3000):
        tenure, way = draw.randint(0, 70), draw.choice(["card", "check", "transfer"])
        rows.append((f"c{i}", tenure, draw.uniform(20, 120), way, int(((tenure < 30) == (way == "check")) != (draw.random() < 0.1))))
    return (spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, PaymentMethod string, Churn int")
            .withColumn("exported_at", F.lit("2025-01-01").cast("timestamp")))


def test_a_level_of_all_trees_is_one_job_and_the_rule_is_learned(spark, people, tmp_path):
    sc = spark.sparkContext
    sc.setJobGroup("forest", "")
    model, layout = train_model(people, "random_forest", {"numTrees": 40, "maxDepth": 6})
    jobs = len(sc.statusTracker().getJobIdsForGroup("forest"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 35
    right = MO.score(people, model).select(F.avg(((F.col("churn_probability") >= 0.5) == (F.col("Churn") == 1)).cast("int"))).first()[0]
    assert right > 0.86
    MO.save_model(model, layout, str(tmp_path / "forest"))
    both = MO.score(MO.score(people, model, "fitted"), MO.load_model(str(tmp_path / "forest"))[0], "stored")
    assert both.filter("fitted != stored or fitted not between 0 and 1").count() == 0


def test_the_forest_does_not_depend_on_how_many_blocks_the_rows_form(people, monkeypatch):
    settings = {"numTrees": 6, "maxDepth": 4}
    few, _ = train_model(people, "random_forest", settings)
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 300)
    many, _ = train_model(people.repartition(7), "random_forest", settings)
    assert many.stages[-1].getOrDefault("trees") == few.stages[-1].getOrDefault("trees")
