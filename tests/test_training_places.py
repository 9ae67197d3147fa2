"""How training rows are dealt out to tasks."""

from pyspark.sql import functions as F

from churnwise.operators import models as MO


def test_a_table_below_one_full_task_is_trained_on_by_several(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("customerID"), F.lit("2025-01-01").alias("exported_at"))
    assert MO.in_fixed_places(rows).rdd.getNumPartitions() == 4
    assert MO.in_fixed_places(rows, rows_per_task=2000).rdd.getNumPartitions() == 50
    assert MO.in_fixed_places(rows.limit(1000)).rdd.getNumPartitions() == 1


def test_a_forest_keeps_the_nodes_of_its_rows(spark):
    assert MO.random_forest().getCacheNodeIds()
