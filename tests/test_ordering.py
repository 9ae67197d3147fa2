"""Range-partitioned running totals against Spark's native windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators.ordering import global_positions, running_totals, tile_of_position


def _skewed(spark, n=5000):
    # One key holds about a third of the rows.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") * 7919) % 101).alias("k"),
        ((F.col("id") * 104729) % 1000).alias("v"), F.col("id").alias("id"))


def test_running_totals_match_window(spark):
    df = _skewed(spark)
    order = [F.asc("k"), F.asc("v"), F.asc("id")]
    got = running_totals(df, order, {"x": F.col("v")}, num_partitions=6)
    native = df.withColumn("expected", F.coalesce(F.sum("v").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = got.join(native, "id")
    assert joined.where(F.col("x_before") != F.col("expected")).count() == 0
    assert joined.count() == 5000


def test_tiles_match_ntile(spark):
    for n in [1, 2, 3, 5, 7, 100, 1001]:
        df = spark.range(n).select(((F.col("id") * 31) % 17).alias("k"), F.col("id"))
        order = [F.asc("k"), F.asc("id")]
        positioned = global_positions(df, order, "pos", num_partitions=3)
        got = positioned.withColumn("tile", tile_of_position(F.col("pos"), F.lit(n).cast("long"), 4))
        native = df.withColumn("expected", F.ntile(4).over(Window.orderBy(*order)))
        assert got.join(native, "id").where(F.col("tile") != F.col("expected")).count() == 0
