"""Reading the corpus tables and keeping intermediate results.

Intermediate tables go to the shared folder that the cluster names in
``spark.checkpoint.dir``, so a lost executor costs a re-read, never a result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Parquet keeps at least a hundred rows in memory before it writes any, and reads
    thousands at once. Rows of many megabytes need small files: set ``rows_per_file``.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Latest:
    """Keeps the latest of successive intermediate tables of a run and removes the one that it replaces."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the table before it, and read it back."""
        before, self.path = self.path, shared_folder(self.spark, self.name)
        df.write.parquet(self.path)
        if before:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(self.path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
