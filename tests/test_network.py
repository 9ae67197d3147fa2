"""The network's gradients, its training and its storage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.operators import models as MO
from churnwise.operators.network import first_weights, probabilities, slopes
from churnwise.plans.training import holdout, train_model, split_customers


def test_gradient_matches_small_steps():
    draw, sizes = np.random.default_rng(2), [5, 4, 3, 1]
    x, y, weights = draw.normal(size=(7, 5)), draw.integers(0, 2, 7).astype(float), first_weights(sizes, 1)
    masks = [draw.choice([0.0, 1.5], (7, n)) for n in (4, 3)]
    gradient, loss = slopes(weights, sizes, x, y, masks)
    step = 1e-6
    for i in range(len(weights)):
        moved = weights.copy()
        moved[i] += step
        assert (slopes(moved, sizes, x, y, masks)[1] - loss) / len(y) / step == pytest.approx(gradient[i], abs=1e-4)
    whole = [np.ones((7, n)) for n in (4, 3)]
    p = probabilities(weights, sizes, x)
    assert slopes(weights, sizes, x, y, whole)[1] == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).sum())


def test_network_learns_a_curved_border_on_several_tasks(spark, tmp_path, monkeypatch):
    """Points made up for the test, within or without a ring: no single weighted sum tells them apart."""
    place = MO.in_fixed_places
    monkeypatch.setattr(MO, "in_fixed_places", lambda rows: place(rows, rows_per_task=1500))
    angle = F.rand(1) * 6.283
    people = spark.range(6000).select(
        F.col("id").cast("string").alias("customerID"), F.lit(None).cast("timestamp").alias("exported_at"), (F.col("id") % 2).cast("int").alias("Churn"),
        (F.cos(angle) * (1 + F.col("id") % 2)).alias("east"), (F.sin(angle) * (1 + F.col("id") % 2)).alias("north"), F.lit("same").alias("plan")).persist()
    scores = []
    for rows in (people, people.repartition(7)):
        model, layout = train_model(rows, "neural_net", {"epochs": 15})
        scores.append({r.customerID: r.churn_probability for r in MO.score(people, model).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)  # the same rows and seed, dealt out differently
    losses = MO.loss_history(model)
    assert len(losses) == 15 and losses[-1] < 0.5 * losses[0]
    assert sum((p > 0.5) == int(i) % 2 for i, p in scores[0].items()) > 5700
    MO.save_model(model, layout, str(tmp_path / "model"))
    loaded, _ = MO.load_model(str(tmp_path / "model"))
    assert {r.customerID: r.churn_probability for r in MO.score(people, loaded).collect()} == scores[1]


def test_network_on_customers(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    model, _ = train_model(split_customers(spark, data_dir).filter("split = 'train'"), "neural_net")
    scored = MO.score(holdout(spark, data_dir), model).withColumn("all", F.lit(1))
    assert M.roc_auc(scored, ["all"]).first().auc >= 0.7 and len(MO.loss_history(model)) == 40
