"""Jobs that watch the model at work: whether those it scores still look like those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.drift import population_stability
from churnwise.operators.features import feature_roles
from churnwise.plans.requests import validated_requests
from churnwise.sources.customers import read_customers


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of each of the 19 features, by month of the scoring requests' arrival."""
    customers = read_customers(spark, data_dir)
    roles = feature_roles(customers.schema)
    requests = validated_requests(spark, data_dir).filter("valid").withColumn("month", F.trunc("received_at", "month"))
    moved = population_stability(customers, requests, "month", [c for c, role, _ in roles if role == "categorical"],
                                 [c for c, role, _ in roles if role == "numeric"])
    return moved.select("month", "feature", F.col("num_rows").alias("num_requests"), "psi").orderBy("month", "feature")
