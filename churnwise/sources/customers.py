"""The clean customer table: load, store, export and keep current.

``clean_customers`` is one projection over the raw snapshot, so every report
that starts from it still gets column pruning and filter pushdown at the
Parquet scan. ``load_customer_snapshot`` writes that projection as the
stored ``customers`` table; ``merge_latest`` keeps one current row per
customer across exports.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.cleaning import binarize_label, coerce_numeric, trim_headers
from churnwise.session import source_tag, work_path
from churnwise.sources.export import read_csv_extract
from churnwise.sources.tables import FEATURE_NAMES, SUBSCRIBERS, read_table

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ["customerID", *FEATURE_NAMES, "Churn", "exported_at"]
KEY = "customerID"
LABEL = "Churn"
EXPORT_TIME = "exported_at"


def clean_customers(raw: DataFrame, label: str = LABEL, positive: str = "Yes") -> DataFrame:
    """Repair a raw snapshot: TotalCharges to a double (invalid text → 0), Churn to 0/1.

    Every other column keeps its name and value; column names lose surrounding
    white space. One output row per input row, repeats included.
    """
    df = trim_headers(raw)
    exprs = []
    for name in CUSTOMER_COLUMNS:
        if name == "TotalCharges":
            exprs.append(coerce_numeric(F.col(name).cast("string")).alias(name))
        elif name == label:
            exprs.append(binarize_label(F.col(name).cast("string"), positive).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customer rows of ``<data_dir>/subscribers.parquet`` (lazy)."""
    return clean_customers(read_table(spark, data_dir, "subscribers"))


def import_customer_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Clean the customer extract in the CSV files at ``path`` and store it as the ``customers`` table.

    Columns are found by their header, without surrounding white space and in any order.
    """
    target = output or work_path(spark, "tables", source_tag(spark, path), "customers")
    write_table(clean_customers(read_csv_extract(spark, path, SUBSCRIBERS)), target, name="customers")
    return spark.read.schema(clean_schema()).parquet(target)


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``customers`` table of this input, stored first if no session has done so."""
    path = work_path(spark, "tables", source_tag(spark, data_dir), "customers")
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return load_customer_snapshot(spark, data_dir)
    return spark.read.schema(clean_schema()).parquet(path)


def write_table(df: DataFrame, path: str, name: str | None = None, partition_by=None) -> int:
    """Replace the table at ``path`` with ``df`` and return the number of rows written.

    The count is read from the written files' Parquet footers, so the data is
    not scanned again. With ``name`` the stored table is also registered as a
    temporary view.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    rows = stored.count()
    if name:
        stored.createOrReplaceTempView(name)
    log.info("wrote %d rows to %s", rows, path)
    return rows


def load_customer_snapshot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw snapshot and store it as the ``customers`` table.

    Re-running over the same input replaces the table with the same rows.
    Returns the stored table read back; the row count is logged.
    """
    path = output or work_path(spark, "tables", source_tag(spark, data_dir), "customers")
    write_table(read_customers(spark, data_dir), path, name="customers")
    return spark.read.schema(clean_schema()).parquet(path)


def clean_schema():
    from pyspark.sql import types as T
    fields = []
    for field in SUBSCRIBERS.fields:
        dtype = field.dataType
        if field.name == "TotalCharges":
            dtype = T.DoubleType()
        elif field.name == LABEL:
            dtype = T.IntegerType()
        fields.append(T.StructField(field.name, dtype, True))
    return T.StructType(fields)


def latest_per_key(df: DataFrame, key: str = KEY, order: str = EXPORT_TIME) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    An aggregation, not a window, so a key holding a large share of the rows is
    reduced map-side before the shuffle instead of landing whole in one task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def merge_latest(spark: SparkSession, batch: DataFrame, table_path: str,
                 key: str = KEY, order: str = EXPORT_TIME) -> DataFrame:
    """Merge a batch of exports into the stored current table; the later export wins.

    The table is a folder of numbered versions; each merge writes the next
    version from the current one plus the batch, so a reader never sees a
    half-written table and a failed merge leaves the current version intact.
    Merging is idempotent and order-independent (a maximum per key).
    """
    current = current_version(spark, table_path)
    merged = batch.select(*batch.columns)
    if current is not None:
        merged = spark.read.parquet(current).select(*batch.columns).unionByName(merged)
    latest = latest_per_key(merged, key, order)
    target = next_version(table_path, current)
    latest.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def next_version(table_path: str, current: str | None) -> str:
    """Where the version after ``current`` goes."""
    number = 1 if current is None else int(os.path.basename(current).split("=")[1]) + 1
    return os.path.join(table_path, f"version={number:06d}")


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest whole version of a table that is kept as numbered versions, if there is one."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = sorted(
        status.getPath().getName() for status in fs.listStatus(jvm_path)
        if status.getPath().getName().startswith("version=")
        and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )
    return os.path.join(table_path, versions[-1]) if versions else None


def upsert_latest_customers(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the clean snapshot into the current-customer table and return it."""
    path = table_path or work_path(spark, "tables", source_tag(spark, data_dir), "current_customers")
    return merge_latest(spark, read_customers(spark, data_dir), path)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every customer, computed from the snapshot (lazy)."""
    return latest_per_key(read_customers(spark, data_dir))
