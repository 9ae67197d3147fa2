"""Global running totals without a single-partition window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
``running_totals`` instead range-partitions the rows on the ordering (the
range partitioner splits any hot key range over several tasks), takes running
sums inside each partition, and adds the totals of all earlier partitions,
which is one small row per partition. It is the building block for tiles,
global positions, stratified cuts and exact ROC areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import checkpoint_dir, default_partitions


def running_totals(df: DataFrame, order_by: list[Column], values: dict[str, Column],
                   num_partitions: int | None = None, suffix: str = "_before") -> DataFrame:
    """Add ``<name><suffix>``: the sum of each value over all rows strictly before the row.

    Rows are taken in the total order ``order_by``; rows with equal ordering
    keys are taken in an arbitrary order, so give a key that makes rows
    distinct unless such rows are interchangeable.
    """
    spark = df.sparkSession
    n = num_partitions or default_partitions(spark)
    names = list(values)
    checkpoint_dir(spark)
    # The range bounds are sampled per plan, so the rows are materialised once
    # (a reliable checkpoint in the shared folder): the running sums and the
    # partition totals must see the very same partitions. An explicit
    # partition count also keeps adaptive execution from merging ranges.
    ranged = (df.withColumns(values)
              .repartitionByRange(n, *order_by)
              .withColumn("_range_part", F.spark_partition_id()))
    local_frame = (Window.partitionBy("_range_part").orderBy(*order_by)
                   .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumns({
        f"_local_{c}": F.coalesce(F.sum(c).over(local_frame), F.lit(0).cast("long")) for c in names
    }).checkpoint(eager=True)
    totals = local.groupBy("_range_part").agg(*[F.sum(c).alias(f"_total_{c}") for c in names])
    earlier = Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range_part",
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0).cast("long")).alias(f"_offset_{c}")
          for c in names],
    )
    # One row per range partition: a size bounded by ``n``, safe to broadcast.
    joined = local.join(F.broadcast(offsets), "_range_part")
    out = joined.withColumns({f"{c}{suffix}": F.col(f"_offset_{c}") + F.col(f"_local_{c}") for c in names})
    return out.drop("_range_part", *[f"_local_{c}" for c in names], *[f"_offset_{c}" for c in names])


def global_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``."""
    out = running_totals(df, order_by, {"_one": F.lit(1).cast("long")}, num_partitions)
    return out.withColumn(name, F.col("_one_before") + 1).drop("_one", "_one_before")


def tile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile of a 1-based position among ``total`` rows.

    With q = total div tiles and m = total mod tiles, the first m tiles hold
    q+1 rows and the rest q rows, as SQL ``ntile`` assigns them.
    """
    q = F.call_function("div", total, F.lit(tiles))
    m = F.pmod(total, F.lit(tiles))
    big = m * (q + 1)
    return F.when(position <= big, F.call_function("div", position - 1, q + 1) + 1).otherwise(
        m + F.call_function("div", position - big - 1, F.greatest(q, F.lit(1))) + 1
    ).cast("int")
