"""The history of every customer: successive states with the period in which each was valid.

The stored table has two kinds of rows. A row that opens a state holds all its
columns; each later export that found the same state leaves only the customer and the
time. These sightings are needed when an export arrives late and its state falls
between two of them: the old state then ends there and begins again at the next
sighting. Reports read the opening rows alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import source_tag, work_path
from churnwise.sources.customers import (CUSTOMER_COLUMNS, EXPORT_TIME, KEY, clean_schema, current_version, next_version,
                                         read_customers)

STATE_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in (KEY, EXPORT_TIME)]


def placed_exports(exports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """All sightings of each customer, told which of them open a state, from new exports and those stored before.

    Columns: the customer, ``exported_at``, ``opens``, and the state's columns, null where ``opens`` is false.
    Copies of an export count once. They are dropped before the customers' rows are
    brought together, so a customer costs one row for each time of export.
    """
    state = F.struct(*STATE_COLUMNS).alias("state")
    seen = exports.dropDuplicates([KEY, EXPORT_TIME]).select(KEY, EXPORT_TIME, state, F.lit(False).alias("kept"))
    if stored is not None:
        seen = seen.unionByName(stored.select(KEY, EXPORT_TIME, F.when(F.col("opens"), F.struct(*STATE_COLUMNS)).alias("state"),
                                              F.lit(True).alias("kept")))
    times = Window.partitionBy(KEY).orderBy(EXPORT_TIME, F.desc("kept"))
    # A stored sighting has the state of the last stored row that opened one, whatever arrived in between.
    known = F.last(F.when(F.col("kept"), F.col("state")), ignorenulls=True).over(times)
    seen = seen.withColumn("state", F.coalesce("state", known))
    before = F.lag(F.struct("state", EXPORT_TIME)).over(times)
    seen = seen.withColumn("before", before).filter(~F.col(f"before.{EXPORT_TIME}").eqNullSafe(F.col(EXPORT_TIME)))
    seen = seen.withColumn("opens", F.col("before").isNull() | (F.col("before.state") != F.col("state")))
    return seen.select(KEY, EXPORT_TIME, "opens", *[F.when(F.col("opens"), F.col(f"state.{c}")).alias(c) for c in STATE_COLUMNS])


def merge_history(spark: SparkSession, exports: DataFrame, table_path: str) -> DataFrame:
    """Merge clean exports into the stored history and return it, one row for each state.

    Exports can come in any batches and order, and more than once. A merge writes a
    new version of the table, so readers keep a whole one and a failed merge changes nothing.
    """
    version = current_version(spark, table_path)
    # The kind of row is a folder's name, which Spark would take for text.
    stored = lambda path: spark.read.schema(clean_schema().add("opens", "boolean")).parquet(path)
    placed = placed_exports(exports, None if version is None else stored(version))
    target = next_version(table_path, version)
    placed.write.mode("overwrite").partitionBy("opens").parquet(target)
    return periods(stored(target))


def periods(sightings: DataFrame) -> DataFrame:
    """The states with ``valid_from`` and ``valid_to``, which is null for the present one."""
    following = F.lead(EXPORT_TIME).over(Window.partitionBy(KEY).orderBy(EXPORT_TIME))
    return sightings.filter("opens").select(KEY, *STATE_COLUMNS, F.col(EXPORT_TIME).alias("valid_from"), following.alias("valid_to"))


def customers_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The customer table as it was at ``moment``, in the columns that every report takes."""
    at = F.lit(moment)
    return (history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .withColumnRenamed("valid_from", EXPORT_TIME).select(CUSTOMER_COLUMNS))


def build_customer_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the snapshot's exports into the stored history of this input and return it."""
    path = table_path or work_path(spark, "tables", source_tag(spark, data_dir), "customer_history")
    return merge_history(spark, read_customers(spark, data_dir), path)
