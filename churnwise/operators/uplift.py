"""Where an offer works: the difference between a trial's arms in groups of similar customers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.experiments import CONTROL, TREATMENT
from churnwise.operators.models import in_fixed_places

LEAST_CUSTOMERS, MOST_SPLITS = 500, 4


def expected_reduction(trial: DataFrame, customers: DataFrame, features: list[str], least_customers: int = LEAST_CUSTOMERS,
                       most_splits: int = MOST_SPLITS) -> DataFrame:
    """``customers`` with ``expected_reduction``: by how much the offer lowers their probability of leaving.

    ``trial`` has one row per ``customerID`` with ``arm``, ``churned`` and the features. A
    regression tree cuts the features where the offer's effect changes: each customer's
    outcome, counted against the offer in its arm and for it in the other and divided by
    the arm's share, has the effect as its mean. A group has at least ``least_customers``
    trial customers; its effect is the plain difference of its arms' churn rates.
    Without one of the arms, and for customers that lack a feature, it is null.
    """
    sizes = {r["arm"]: r["count"] for r in trial.groupBy("arm").count().collect()}  # two arms
    if not (sizes.get(TREATMENT) and sizes.get(CONTROL)):
        return customers.withColumn("expected_reduction", F.lit(None).cast("double"))
    total, treated = sum(sizes.values()), F.col("arm") == TREATMENT
    known = trial.dropna(subset=features).withColumn(
        "effect", F.col("churned") * F.when(treated, F.lit(-total / sizes[TREATMENT])).otherwise(F.lit(total / sizes[CONTROL])))
    tree = DecisionTreeRegressor(labelCol="effect", featuresCol="_features", predictionCol="_mean", leafCol="_group", maxBins=128,
                                 maxDepth=most_splits, minInstancesPerNode=least_customers, seed=42)
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"), tree]).fit(
        in_fixed_places(known, ("customerID",)))
    rate = lambda arm: F.avg(F.when(F.col("arm") == arm, F.col("churned")))
    overall = trial.agg((rate(CONTROL) - rate(TREATMENT)).alias("reduction")).first()[0]
    groups = model.transform(known).groupBy("_group").agg(F.coalesce(rate(CONTROL) - rate(TREATMENT), F.lit(overall)).alias("_reduction"))
    complete = F.lit(True)
    for name in features:
        complete = complete & F.col(name).isNotNull()
    found = model.transform(customers).join(F.broadcast(groups), "_group", "left")  # at most 2 ** most_splits groups
    return found.withColumn("expected_reduction", F.when(complete, F.col("_reduction"))).select(*customers.columns, "expected_reduction")
