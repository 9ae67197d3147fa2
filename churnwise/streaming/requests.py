"""Validate (and optionally score) scoring requests as they arrive.

The stream reads request files in arrival order, drops redelivered copies
of a request_id however late they come, validates each body with the same expressions as the batch job and appends to one Parquet
file sink partitioned by ``valid``: ``valid=true`` is the accepted sink and
``valid=false`` the quarantine with its errors. The file sink and the
checkpoint make output exactly-once: a stopped query restarted from its
checkpoint neither loses nor repeats a request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.validation import validate_records
from churnwise.session import settings
from churnwise.sources.tables import SCORE_REQUESTS

# The ids seen so far lie in RocksDB on the executors' disks, with one bounded cache for all tasks of an
# executor. Checkpoints hold what changed since the last one.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
REQUEST_KEYS = ("request_id", "customerID", "channel", "received_at")


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                        base_path: str | None = None) -> DataFrame:
    """Request files at ``path`` (a folder, a file or a glob) as a stream, oldest first.

    ``base_path`` names the folder the files sit in when ``path`` is not one.
    """
    reader = spark.readStream.schema(SCORE_REQUESTS).option("latestFirst", False)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def validated_stream(stream: DataFrame) -> DataFrame:
    """Deduplicated, validated requests of a request stream.

    The ids of all requests are kept as state on disk, spread over the tasks. A watermark
    would bound that state, but it drops requests that arrive late for the first time.
    """
    unique = stream.dropDuplicates(["request_id"])
    return validate_records(unique, keep=REQUEST_KEYS)


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, partition_by=("valid",),
                available_now: bool = True, query_name: str | None = None):
    """Append a stream to a Parquet sink with a checkpoint.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the handle is returned.
    """
    writer = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append").partitionBy(*partition_by))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings(df.sparkSession, STATE_ON_DISK):  # a query keeps the settings that it was started with
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def validate_request_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            transform: Callable[[DataFrame], DataFrame] | None = None,
                            files_per_batch: int | None = None, base_path: str | None = None) -> DataFrame:
    """Run the validating stream over ``source`` until caught up; return the sink's rows."""
    validated = validated_stream(read_request_stream(spark, source, files_per_batch, base_path))
    if transform is not None:
        validated = transform(validated)
    run_to_sink(validated, sink, checkpoint)
    return read_sink(spark, sink, validated.schema)


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The committed rows of a partitioned file sink, with the stream's column types
    (partition values come back as text)."""
    stored = spark.read.parquet(sink)
    return stored.select(*[F.col(f.name).cast("boolean").alias(f.name) if f.name == "valid" else F.col(f.name)
                           for f in schema.fields])
