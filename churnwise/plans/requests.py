"""Scoring-request jobs: validation, the valid and rejected tables, and
rejection rates per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.rounding import pct_rounded
from churnwise.operators.validation import validate_records
from churnwise.session import source_tag, work_path
from churnwise.sources.tables import read_table

REQUEST_KEYS = ("request_id", "customerID", "channel", "received_at")


def validated_requests(spark: SparkSession, data_dir: str, sent: tuple[str, ...] = ()) -> DataFrame:
    """One validated row per distinct request_id.

    Redelivered rows are copies, so they are dropped after validation: the bodies are not shuffled.
    """
    requests = read_table(spark, data_dir, "score_requests")
    return validate_records(requests, keep=REQUEST_KEYS, sent=sent).dropDuplicates(["request_id"])


def validate_score_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate every request and store the valid and rejected tables.

    One write, partitioned by ``valid``: ``valid=true`` is the table of
    requests to score, ``valid=false`` the rejected table with its errors.
    Returns both, read back.
    """
    path = output or work_path(spark, "tables", source_tag(spark, data_dir), "validated_requests")
    validated = validated_requests(spark, data_dir)
    validated.write.mode("overwrite").partitionBy("valid").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(c).cast("boolean").alias(c) if c == "valid" else F.col(c)
                           for c in validated.columns])


def rejection_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejected requests and the rejection rate per channel."""
    validated = validated_requests(spark, data_dir)
    grouped = validated.groupBy("channel").agg(F.count(F.lit(1)).alias("num_requests"),
                                               F.count_if(~F.col("valid")).alias("num_rejected"))
    return grouped.withColumn("reject_rate_pct", pct_rounded(F.col("num_rejected"), F.col("num_requests"))) \
        .orderBy(F.desc("reject_rate_pct"), "channel")


def stream_validate_score_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate requests as a stream into accepted and quarantine sinks; resumes from its checkpoint.

    A re-run with the same input finds nothing new and returns the same rows.
    """
    from churnwise.streaming.requests import validate_request_stream
    base = output or work_path(spark, "streams", source_tag(spark, data_dir), "validated_requests")
    return validate_request_stream(spark, stream_source(data_dir, "score_requests"),
                                   f"{base}/sink", f"{base}/checkpoint")


def stream_source(data_dir: str, name: str) -> str:
    """A glob naming one table's files, for the file stream source.

    The source needs a folder or a glob; a glob also admits a table stored as
    a single Parquet file. In a table stored as a folder, new files are picked
    up as they arrive.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def rejection_reasons_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests failing on each request field (or on an unreadable body), with
    their share of all distinct requests, most frequent first."""
    validated = validated_requests(spark, data_dir).select("request_id", "errors")
    # Each request also counts once under null, which gives the total in the same pass.
    counted = (validated.select(F.explode(F.array_append("errors", F.lit(None).cast("string"))).alias("field"))
               .groupBy("field").agg(F.count(F.lit(1)).alias("num_requests")))
    total = F.max(F.when(F.col("field").isNull(), F.col("num_requests"))).over(Window.partitionBy())
    return (counted.withColumn("_total", total).where("field is not null")
            .select("field", "num_requests", pct_rounded(F.col("num_requests"), F.col("_total")).alias("share_pct"))
            .orderBy(F.desc("num_requests"), "field"))


def churn_by_channel_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejected requests and the rejection rate per calling channel and contract named in the request.

    The contract counts as sent, also in requests rejected for other fields; null if it cannot be read.
    """
    sent = validated_requests(spark, data_dir, ("Contract",)).select("channel", F.col("sent_Contract").alias("Contract"), "valid")
    grouped = sent.groupBy("channel", "Contract").agg(F.count(F.lit(1)).alias("num_requests"),
                                                      F.count_if(~F.col("valid")).alias("num_rejected"))
    return (grouped.withColumn("reject_rate_pct", pct_rounded(F.col("num_rejected"), F.col("num_requests")))
            .orderBy("channel", "Contract"))
